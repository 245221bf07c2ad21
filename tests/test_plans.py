"""Physical-plan properties: pushed filters, single scans, group limits and
no Python in the paths that do not need it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.codec import shortest_decimal
from tallyloom.plans import cell_jobs as CJ
from tallyloom.plans import text_jobs as XJ
from tallyloom.plans import traffic_jobs as TJ
from tallyloom.plans.common import stored_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PURE = [TJ.traffic_stats, TJ.traffic_stats_by_hour, TJ.traffic_stats_by_file, TJ.top_ips_per_hour,
        TJ.late_log_lines, XJ.word_count, XJ.top_words, CJ.multi_get, CJ.preference_report,
        CJ.backup_diff, CJ.encode_cell_table, CJ.decode_cell_table, CJ.family_stats]


@pytest.mark.parametrize("job", PURE, ids=[j.__name__ for j in PURE])
def test_no_python_in_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [TJ.traffic_stats, TJ.traffic_stats_by_hour, TJ.distinct_count])
def test_one_scan(spark, sf_dir, job):
    assert _plan(job(spark, sf_dir)).count("FileScan") == 1


def test_hourly_job_pushes_file_filter(spark, sf_dir):
    plan = _plan(TJ.hourly_traffic_job(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,2025-06-15/20.txt)]" in plan


def test_day_job_pushes_prefix(spark, sf_dir):
    assert "StringStartsWith(file_name,2025-06-15/)" in _plan(TJ.day_traffic_all_hours_job(spark, sf_dir))


def test_group_limit_before_shuffle(spark, sf_dir):
    for df in (CJ.latest_cell_versions(spark, sf_dir), CJ.cell_versions_by_policy(spark, sf_dir),
               TJ.top_ips_per_hour(spark, sf_dir)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_range_scan_pushes_key_range(spark, sf_dir):
    plan = _plan(CJ.wide_table_range_scan(spark, sf_dir))
    assert "GreaterThanOrEqual(row_key,uid000000100)" in plan and "LessThan(row_key,uid000000200)" in plan


def test_family_is_a_partition_filter(spark, sf_dir):
    table = stored_table(spark, sf_dir, "plan_family")
    plan = _plan(table.visible(1751328000000, ["favor"]))
    assert "PartitionFilters: [isnotnull(family" in plan and "(family#" in plan


def test_shortest_decimal(spark):
    vals = [3.5, 1.0, 8.43, 1e7, 1.5e-5, 1e-4, 123456789.0, 1.2345678e10, -2.5e-7, -0.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(shortest_decimal("v")).collect()]
    assert got == ["3.5", "1.0", "8.43", "10000000.0", "0.000015", "0.0001", "123456789.0",
                   "12345678000.0", "-0.00000025", "-0.0", "null"]
    for text, v in zip(got[:-1], vals[:-1]):
        assert float(text) == v
