"""Laws between jobs: round trips, idempotence and partitions of the keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyloom.operators import cells as C
from tallyloom.plans import AS_OF
from tallyloom.plans import cell_jobs as CJ
from tallyloom.plans import text_jobs as XJ
from tallyloom.plans import traffic_jobs as TJ
from tallyloom.plans.common import stored_table
from comparing import rows_of


def test_scan_flatten_scan_round_trip(spark, sf_dir):
    rows = CJ.wide_table_scan(spark, sf_dir)
    again = C.cells_to_rows(C.rows_to_cells(rows))
    assert rows_of(again) == rows_of(rows)


def test_compaction_twice_equals_once(spark, sf_dir):
    table = stored_table(spark, sf_dir, "compact_twice")
    before = rows_of(table.visible(AS_OF).select(*C.CELL_COLS))
    table.compact(AS_OF)
    once = rows_of(table.stored())
    table.compact(AS_OF)
    assert rows_of(table.stored()) == once
    assert rows_of(table.visible(AS_OF).select(*C.CELL_COLS)) == before


def test_expired_and_live_keys_partition_all_keys(spark, sf_dir):
    expired = {r[0] for r in CJ.expired_row_keys(spark, sf_dir).select("row_key").collect()}
    live = {r[0] for r in CJ.expire_cells_ttl(spark, sf_dir).select("row_key").distinct().collect()}
    everything = {r[0] for r in spark.read.parquet(f"{sf_dir}/cell_store.parquet").select("row_key").distinct().collect()}
    assert not (expired & live) and expired | live == everything
    assert CJ.wide_table_row_count_job(spark, sf_dir).first()[0] == len(live)


def test_latest_equals_policy_with_one_version(spark, sf_dir):
    latest = CJ.latest_cell_versions(spark, sf_dir).where(F.col("family") == "favor")
    policy = CJ.cell_versions_by_policy(spark, sf_dir).where(F.col("family") == "favor")
    assert rows_of(latest) == rows_of(policy)


def test_cells_as_of_now_is_current(spark, sf_dir):
    now = CJ.cells_as_of_time(spark, sf_dir, at=AS_OF + 10 ** 12)
    current = CJ.visible_cells(spark, sf_dir, as_of=AS_OF + 10 ** 12)
    assert rows_of(now) == rows_of(current)


def test_page_views_laws(spark, sf_dir):
    per_ip = TJ.page_views_per_ip(spark, sf_dir)
    stats = TJ.traffic_stats(spark, sf_dir).first()
    assert per_ip.agg(F.sum("pv")).first()[0] == stats["pv"] and per_ip.count() == stats["ip"]
    by_hour = TJ.traffic_stats_by_hour(spark, sf_dir)
    assert by_hour.agg(F.sum("pv")).first()[0] == stats["pv"]
    new = TJ.new_visitors_per_day(spark, sf_dir)
    assert new.agg(F.sum("new_uv")).first()[0] == stats["uv"]


def test_word_laws(spark, sf_dir):
    wc = XJ.word_count(spark, sf_dir)
    by_file = XJ.word_count_by_file(spark, sf_dir).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    assert rows_of(by_file) == rows_of(wc)
    df = XJ.word_document_frequency(spark, sf_dir)
    assert df.where(F.col("files") > F.col("cnt")).count() == 0
