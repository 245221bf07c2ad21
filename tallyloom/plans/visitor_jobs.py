"""Jobs on visitors over time, over the ``access_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import traffic as T
from tallyloom.operators import visitors as V
from tallyloom.plans.common import access_log
from tallyloom.plans.traffic_jobs import PARSED_LOG_SQL
from tallyloom.session import scratch_path

SKETCHES = "file_name STRING, stored BIGINT, pv BIGINT, ip_sketch BINARY, uv_sketch BINARY"


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``uid, session_start, session_end, pv, ips``: views of a visitor with no more than thirty minutes between them."""
    return V.sessions(access_log(spark, data_dir))


def peak_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hour_start, peak, peak_at``: most visitors active in one second of each hour."""
    # A view keeps its visitor active for 1,800 seconds, so views up to 1,800 seconds apart leave no gap.
    return V.peak_active(V.sessions(access_log(spark, data_dir)))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_day, days_later, visitors``: how many of each day's new visitors come back on each later day."""
    return V.retention(V.visitor_days(access_log(spark, data_dir)))


def store_sketches(log: DataFrame, path: str, lg_k: int = 14) -> None:
    """Add the page views and sketches of every file in ``log`` to the table at ``path``.

    A file without visits has zeros.  Nothing is overwritten: of a file stored
    again, readers take the row stored last.
    """
    rows = T.visit_rows(log, ["file_name"]).groupBy("file_name").agg(
        F.count_if("ok").alias("pv"), F.hll_sketch_agg("ip", lg_k).alias("ip_sketch"), F.hll_sketch_agg("uid", lg_k).alias("uv_sketch")
    )
    rows.select("file_name", F.unix_micros(F.current_timestamp()).alias("stored"), "pv", "ip_sketch", "uv_sketch").write.mode("append").parquet(path)


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """``month, pv, ip, uv`` from the sketches at ``path``; no log line is read."""
    table = spark.read.schema(SKETCHES).parquet(path)
    last = table.groupBy("file_name").agg(F.max("stored").alias("stored"))
    sketches = table.join(last, ["file_name", "stored"]).dropDuplicates(["file_name"])
    return T.rollup_sketches(sketches.withColumn("month", F.substring("file_name", 1, 7)), "month")


def monthly_traffic_from_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``month, pv, ip, uv`` per month, merged from one stored sketch for each hourly file; distinct counts are estimates."""
    out_dir = out_dir or scratch_path(spark, "file-sketches")
    store_sketches(access_log(spark, data_dir), out_dir)
    return stored_months(spark, out_dir)


# Reference SQL (DuckDB dialect) over the raw ``access_log`` table.
TIMED_VISITS_SQL = PARSED_LOG_SQL + """
, timed AS (
  SELECT f[2] AS ip, f[3] AS uid,
         CASE WHEN regexp_full_match(f[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN epoch(try_strptime(f[1], '%Y-%m-%d %H:%M:%S'))::BIGINT END AS t
  FROM parsed WHERE len(f) >= 3),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY uid ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS opens
  FROM timed WHERE t IS NOT NULL),
sessions AS (
  SELECT uid, min(t) AS first, max(t) AS last, count(*) AS pv, count(DISTINCT ip) AS ips
  FROM (SELECT *, sum(opens) OVER (PARTITION BY uid ORDER BY t RANGE UNBOUNDED PRECEDING) AS number FROM marked)
  GROUP BY uid, number)
"""

VISITOR_SESSIONS_SQL = TIMED_VISITS_SQL + """
SELECT uid, to_timestamp(first)::TIMESTAMP AS session_start, to_timestamp(last)::TIMESTAMP AS session_end, pv, ips FROM sessions"""

VISITOR_RETENTION_SQL = PARSED_LOG_SQL + """
, days AS (SELECT DISTINCT uid, day FROM visits), firsts AS (SELECT uid, min(day) AS first_day FROM days GROUP BY uid)
SELECT first_day, CAST(date_diff('day', CAST(first_day AS DATE), CAST(day AS DATE)) AS INTEGER) AS days_later, count(*) AS visitors
FROM days JOIN firsts USING (uid) GROUP BY first_day, days_later"""
