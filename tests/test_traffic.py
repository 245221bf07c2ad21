"""Traffic jobs against reference SQL, plus edge cases on hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import traffic as T
from tallyloom.plans import traffic_jobs as TJ
from comparing import assert_same, rows_of

CASES = [
    ("traffic_stats", TJ.traffic_stats, TJ.TRAFFIC_STATS_SQL),
    ("traffic_stats_two_level", TJ.traffic_stats_two_level, TJ.TRAFFIC_STATS_SQL),
    ("traffic_stats_sql", TJ.traffic_stats_sql, TJ.TRAFFIC_STATS_SQL),
    ("traffic_stats_by_hour", TJ.traffic_stats_by_hour, TJ.TRAFFIC_STATS_BY_HOUR_SQL),
    ("traffic_stats_by_day", TJ.traffic_stats_by_day, TJ.TRAFFIC_STATS_BY_DAY_SQL),
    ("traffic_stats_by_file", TJ.traffic_stats_by_file, TJ.TRAFFIC_STATS_BY_FILE_SQL),
    ("page_views_per_ip", TJ.page_views_per_ip, TJ.PAGE_VIEWS_PER_IP_SQL),
    ("distinct_count", TJ.distinct_count, TJ.DISTINCT_COUNT_SQL),
    ("visitors_per_ip", TJ.visitors_per_ip, TJ.VISITORS_PER_IP_SQL),
    ("ips_per_visitor", TJ.ips_per_visitor, TJ.IPS_PER_VISITOR_SQL),
    ("top_ips_per_hour", TJ.top_ips_per_hour, TJ.TOP_IPS_PER_HOUR_SQL),
    ("new_visitors_per_day", TJ.new_visitors_per_day, TJ.NEW_VISITORS_PER_DAY_SQL),
    ("rejected_log_lines", TJ.rejected_log_lines, TJ.REJECTED_LOG_LINES_SQL),
    ("rejected_line_rate_by_file", TJ.rejected_line_rate_by_file, TJ.REJECTED_LINE_RATE_BY_FILE_SQL),
    ("duplicate_log_lines", TJ.duplicate_log_lines, TJ.DUPLICATE_LOG_LINES_SQL),
    ("late_log_lines", TJ.late_log_lines, TJ.LATE_LOG_LINES_SQL),
    ("hourly_traffic_job", TJ.hourly_traffic_job, TJ.HOURLY_TRAFFIC_SQL),
    ("hourly_traffic_sql_job", TJ.hourly_traffic_sql_job, TJ.HOURLY_TRAFFIC_SQL),
    ("day_traffic_all_hours_job", TJ.day_traffic_all_hours_job, TJ.DAY_TRAFFIC_ALL_HOURS_SQL),
    ("access_log_ingest_job", TJ.access_log_ingest_job, TJ.ACCESS_LOG_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir, ["access_log"])


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd, ["access_log"])


def _log(spark, lines, file_name="2025-06-01/07.txt"):
    rows = [(i, file_name, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


# Hand-made log lines covering the splitting rules.
EDGE_LINES = [
    "t\t10.0.0.1\tu1",
    "t\t10.0.0.1\tu1",
    "t\t10.0.0.1\tu2",
    "t\t10.0.0.2\tu1\textra",
    "\t10.0.0.2\tu1 ",
    "t\t\tu3",
    "t\t10.0.0.3\t\textra",
    "t\t10.0.0.4\t",
    "t\t10.0.0.5",
    "",
    "\t\t",
]


def test_edge_lines(spark):
    log = _log(spark, EDGE_LINES)
    visits = T.parse_access_log(log)
    assert [tuple(r) for r in visits.orderBy("line_id").select("ip", "uid").collect()] == [
        ("10.0.0.1", "u1"), ("10.0.0.1", "u1"), ("10.0.0.1", "u2"), ("10.0.0.2", "u1"),
        ("10.0.0.2", "u1 "), ("", "u3"), ("10.0.0.3", ""),
    ]
    want = [(7, 4, 5)]
    assert rows_of(T.traffic_stats(visits)) == want
    assert rows_of(T.traffic_stats_two_level(visits)) == want
    assert rows_of(T.traffic_stats_sql(spark, visits, "edge_visits")) == want
    rej = {r["line"]: r["fields"] for r in T.rejected_lines(log).collect()}
    assert rej == {"t\t10.0.0.4\t": 2, "t\t10.0.0.5": 2, "": 1, "\t\t": 0}


def test_empty_input_gives_zeros(spark):
    visits = T.parse_access_log(_log(spark, ["", "a\tb"]))
    assert rows_of(T.traffic_stats(visits)) == [(0, 0, 0)]
    assert rows_of(T.traffic_stats_two_level(visits)) == [(0, 0, 0)]
    by_hour = T.traffic_stats_by_hour(spark, visits.withColumn("hour", F.lit("07")))
    assert by_hour.count() == 24 and by_hour.where("pv > 0").count() == 0


def test_missing_hourly_file_fails(spark, sf_dir):
    with pytest.raises(FileNotFoundError):
        TJ.hourly_traffic_job(spark, sf_dir, "2031-01-01/00.txt")


def test_plans_agree(spark, sf_dir):
    a = rows_of(TJ.hourly_traffic_job(spark, sf_dir, plan="direct"))
    b = rows_of(TJ.hourly_traffic_job(spark, sf_dir, plan="two_level"))
    assert a == b


def test_ingest_rerun_replaces(spark, sf_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = TJ.access_log_ingest_job(spark, sf_dir, out).count()
    second = TJ.access_log_ingest_job(spark, sf_dir, out).count()
    rejected = TJ.read_ingested_log(spark, out).where("fields IS NOT NULL").count()
    total = spark.read.parquet(f"{sf_dir}/access_log.parquet").count()
    assert first == second and first + rejected == total


def test_ingest_of_a_corrected_hour_drops_its_rejected_lines(spark, tmp_path):
    out = str(tmp_path / "ingest")
    # Made-up log lines: the second delivery of the hour has no bad line any more.
    for n, lines in enumerate((["t\t1.1.1.1\tu1", "t\t1.1.1.2"], ["t\t1.1.1.1\tu1", "t\t1.1.1.2\tu2"])):
        rows = [(i, "2025-06-01/07.txt", line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "line_id long, file_name string, line string").write.parquet(f"{tmp_path}/{n}/access_log.parquet")
        visits = TJ.access_log_ingest_job(spark, f"{tmp_path}/{n}", out)
        kept = rows_of(TJ.read_ingested_log(spark, out).select("line_id", "line", "fields"))
        assert visits.count() == n + 1
        assert kept == ([(0, None, None), (1, "t\t1.1.1.2", 2)] if n == 0 else [(0, None, None), (1, None, None)])


def test_scan_reads_two_columns_only(spark, sf_dir):
    plan = TJ.traffic_stats_by_hour(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "line_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_heavy_hitters_within_bounds(spark, sf_dir):
    exact = {r["ip"]: r["pv"] for r in TJ.page_views_per_ip(spark, sf_dir).collect()}
    n = sum(exact.values())
    got = {r["ip"]: r["pv_est"] for r in TJ.heavy_hitter_ips(spark, sf_dir).collect()}
    for ip, pv in exact.items():
        if pv >= 0.01 * n:
            assert ip in got
        if pv < 0.009 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - exact[ip]) <= 0.001 * n


def test_heavy_hitters_small_summary(spark):
    # Few counters on a skewed column: the hot value survives every merge.
    rows = [("hot",)] * 400 + [(f"v{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "ip string").repartition(4)
    from tallyloom.operators.sketches import frequent_items
    summary, n = frequent_items(df, "ip", 9)
    est = {r["item"]: r["est"] for r in summary.collect()}
    assert n == 1000 and 400 - 100 <= est["hot"] <= 400


def test_approx_traffic_within_bounds(spark, sf_dir):
    exact = TJ.traffic_stats(spark, sf_dir).first()
    est = TJ.approx_traffic_stats(spark, sf_dir).first()
    assert est["pv"] == exact["pv"]
    assert abs(est["ip"] - exact["ip"]) <= 0.05 * exact["ip"]
    assert abs(est["uv"] - exact["uv"]) <= 0.05 * exact["uv"]
    by_hour = {r["hour"]: r for r in TJ.traffic_stats_by_hour(spark, sf_dir).collect()}
    for r in TJ.approx_uv_by_hour(spark, sf_dir).collect():
        e = by_hour[r["hour"]]
        assert r["pv"] == e["pv"] and abs(r["uv"] - e["uv"]) <= 0.05 * e["uv"]


def test_hourly_log_scan_reads_named_files(spark, tmp_path):
    from tallyloom.sources.textfiles import hourly_log_scan

    day = tmp_path / "2025-06-01"
    day.mkdir()
    # Made-up log lines for the test.
    (day / "07.txt").write_bytes(b"2025-06-01 07:00:00\t1.1.1.1\tu1\r\n\r\nt\t2.2.2.2\tu\xff2\n")
    (day / "08.txt").write_text("t\t3.3.3.3\tu3\n")
    rows = hourly_log_scan(spark, str(day), ["07"]).collect()
    assert [(r["day"], r["hour"]) for r in rows] == [("2025-06-01", "07")] * 3
    assert rows[1]["line"] == "" and rows[2]["line"] == "t\t2.2.2.2\tu�2"
    with pytest.raises(Exception):
        hourly_log_scan(spark, str(day), ["09"]).collect()


def test_sketch_rollup_within_bounds(spark, sf_dir):
    exact = {r["day"]: r for r in TJ.traffic_stats_by_day(spark, sf_dir).collect()}
    got = TJ.traffic_by_day_from_sketches(spark, sf_dir).collect()
    assert {r["day"] for r in got} == {d for d, r in exact.items() if r["pv"] > 0}
    for r in got:
        e = exact[r["day"]]
        assert r["pv"] == e["pv"]
        assert abs(r["ip"] - e["ip"]) <= 0.05 * e["ip"] and abs(r["uv"] - e["uv"]) <= 0.05 * e["uv"]


def test_visits_are_told_without_a_pattern(spark):
    """Three fields make a visit, wherever tabs, line ends and empty fields stand; no pattern runs over a line."""
    # Made-up lines for the test.
    lines = ["a\tb\tc", "a\tb\t", "a\tb", "\t\tc", "\t\t\t", "", None, "a\n\tb\n\tc\n", "a\tb\t\t\td\t", "a\t\t", "游\t戏\tx"]
    frame = spark.createDataFrame([(line,) for line in lines], "line string").select("line", T.is_visit().alias("ok"))
    want = [line and len(line.rstrip("\t").split("\t")) >= 3 for line in lines]
    assert [r["ok"] for r in frame.collect()] == [None if line is None else bool(ok) for line, ok in zip(lines, want)]
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "LIKE" not in plan.upper()
