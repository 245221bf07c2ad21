"""Traffic jobs over the ``access_log`` table (``line_id, file_name, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import traffic as T
from tallyloom.operators.graph import connected_components, visit_edges
from tallyloom.operators.sketches import frequent_items
from tallyloom.plans.common import access_log
from tallyloom.session import scratch_path

VISIT_KEEP = ("line_id", "file_name")


def _visits(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    v = T.parse_access_log(access_log(spark, data_dir), VISIT_KEEP)
    return v.withColumn("day", T.day_of()).withColumn("hour", T.hour_of())


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, file_name, day, hour, ip, uid`` for every visit line."""
    return _visits(spark, data_dir).select("line_id", "file_name", "day", "hour", "ip", "uid")


def traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pv, ip, uv`` over all files."""
    return T.traffic_stats(_visits(spark, data_dir))


def traffic_stats_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pv, ip, uv`` over all files from per-address and per-visitor counts."""
    return T.traffic_stats_two_level(_visits(spark, data_dir))


def traffic_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pv, ip, uv`` over all files from one SQL statement over a ``visits`` view."""
    return T.traffic_stats_sql(spark, _visits(spark, data_dir), "visits")


def traffic_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hour, pv, ip, uv`` for the 24 hours, over all days."""
    return T.traffic_stats_by_hour(spark, _visits(spark, data_dir))


def traffic_stats_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, pv, ip, uv`` per day having file rows; distinct over the whole day."""
    log = access_log(spark, data_dir).withColumn("day", T.day_of())
    return T.grouped_figures(T.visit_rows(log, ["day"]), ["day"])


def traffic_stats_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, hour, pv, ip, uv`` for every file present."""
    return T.traffic_stats_by_file(access_log(spark, data_dir))


def page_views_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ip, pv``: visits per address over all files."""
    return T.page_views_per_ip(_visits(spark, data_dir))


def distinct_count(spark: SparkSession, data_dir: str, columns=("ip", "uid")) -> DataFrame:
    """``column, n``: distinct values of each requested visit column."""
    return T.distinct_count(_visits(spark, data_dir), columns)


def visitors_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ip, pv, uv``: visits and distinct visitors behind each address."""
    return T.visitors_per_ip(_visits(spark, data_dir))


def ips_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """``uid, pv, ips, hours``: visits, distinct addresses and files per visitor."""
    return T.ips_per_visitor(_visits(spark, data_dir))


def top_ips_per_hour(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``hour, rank, ip, pv``: the ``k`` busiest addresses of each hour of the day."""
    return T.top_ips_per_hour(_visits(spark, data_dir), k)


def new_visitors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, uv, new_uv``: visitors per day and those seen for the first time."""
    return T.new_visitors_per_day(_visits(spark, data_dir))


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, file_name, line, fields`` of every line that is not a visit."""
    return T.rejected_lines(access_log(spark, data_dir))


def rejected_line_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, lines, rejected, blank, rate`` per file."""
    return T.rejected_line_rate(access_log(spark, data_dir))


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, line, copies`` of lines repeated within a file."""
    return T.duplicate_lines(access_log(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, file_name, event_time, late_s`` of visits timed before their file's hour."""
    return T.late_visits(access_log(spark, data_dir))


def _require_file(log: DataFrame, file_name: str) -> None:
    if log.where(F.col("file_name") == file_name).limit(1).count() == 0:
        raise FileNotFoundError(f"no access-log file {file_name!r}")


def hourly_traffic_job(
    spark: SparkSession, data_dir: str, file_name: str = "2025-06-15/20.txt", plan: str = "direct"
) -> DataFrame:
    """``hour, pv, ip, uv`` of one hourly file; only that file is read.

    ``plan`` is ``direct`` (one aggregate with distinct counts) or
    ``two_level`` (per-address counts summed); both give the same row.
    """
    log = access_log(spark, data_dir).where(F.col("file_name") == file_name)
    _require_file(log, file_name)
    visits = T.parse_access_log(log, ())
    if plan == "direct":
        stats = T.traffic_stats(visits)
    elif plan == "two_level":
        stats = T.traffic_stats_two_level(visits)
    else:
        raise ValueError(f"unknown plan {plan!r}")
    return stats.select(T.hour_of(F.lit(file_name)).alias("hour"), "pv", "ip", "uv")


def hourly_traffic_sql_job(
    spark: SparkSession, data_dir: str, file_name: str = "2025-06-15/20.txt"
) -> DataFrame:
    """The hourly figures from one SQL statement over a ``visits`` view."""
    log = access_log(spark, data_dir).where(F.col("file_name") == file_name)
    _require_file(log, file_name)
    stats = T.traffic_stats_sql(spark, T.parse_access_log(log, ()), "visits")
    return stats.select(T.hour_of(F.lit(file_name)).alias("hour"), "pv", "ip", "uv")


def day_traffic_all_hours_job(spark: SparkSession, data_dir: str, day: str = "2025-06-15") -> DataFrame:
    """``hour, pv, ip, uv`` for the 24 files of one day, in one scan; zeros for
    an hour without visits."""
    log = access_log(spark, data_dir).where(F.col("file_name").startswith(day + "/"))
    visits = T.parse_access_log(log, ("file_name",)).withColumn("hour", T.hour_of())
    return T.traffic_stats_by_hour(spark, visits)


def access_log_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every raw line into the folder ``out_dir``, partitioned by day and hour.

    Visits have ``ip`` and ``uid``; lines that are none keep their file name,
    their text and the number of their ``fields`` (null for visits).  Partitions are
    overwritten dynamically, so an hour that is ingested again has its visits
    and its rejected lines replaced together.  Returns the visits read back:
    ``line_id, day, hour, ip, uid``.
    """
    out_dir = out_dir or scratch_path(spark, "access-log-ingest")
    log = access_log(spark, data_dir)
    lines = T.parse_access_log(log, VISIT_KEEP).unionByName(T.rejected_lines(log), allowMissingColumns=True)
    (
        lines.withColumns({"day": T.day_of(), "hour": T.hour_of()})
        .hint("rebalance", "day", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "hour")
        .parquet(out_dir)
    )
    return read_ingested_log(spark, out_dir).where("fields IS NULL").select("line_id", "day", "hour", "ip", "uid")


def read_ingested_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line that :func:`access_log_ingest_job` keeps in ``out_dir``."""
    schema = "line_id BIGINT, file_name STRING, ip STRING, uid STRING, line STRING, fields INT, day STRING, hour STRING"
    return spark.read.schema(schema).parquet(out_dir)


def visitor_address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``uid, component, size``: visitors linked through shared addresses."""
    return connected_components(visit_edges(_visits(spark, data_dir)))


def append_hourly_traffic(spark: SparkSession, log: DataFrame, out_dir: str) -> None:
    """Upsert ``day, hour, pv, ip, uv`` of the files in ``log`` into the
    folder ``out_dir`` (partitioned by day and hour).  A file processed again
    replaces its row; files not in ``log`` keep theirs."""
    (
        T.traffic_stats_by_file(log)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "hour")
        .parquet(out_dir)
    )


def read_hourly_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("pv BIGINT, ip BIGINT, uv BIGINT, day STRING, hour STRING").parquet(
        out_dir
    ).select("day", "hour", "pv", "ip", "uv")


def traffic_by_day_from_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``day, pv, ip, uv`` per day, merged from hourly sketches written to
    ``out_dir`` (partitioned by day); distinct counts are estimates."""
    out_dir = out_dir or scratch_path(spark, "hourly-sketches")
    T.hourly_sketches(_visits(spark, data_dir)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(out_dir)
    stored = spark.read.schema(
        "hour STRING, pv BIGINT, ip_sketch BINARY, uv_sketch BINARY, day STRING"
    ).parquet(out_dir)
    return T.rollup_sketches(stored, "day")


def approx_traffic_stats(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """``pv`` exact; ``ip`` and ``uv`` HyperLogLog++ estimates (rsd 1 %)."""
    v = _visits(spark, data_dir)
    return v.agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("ip", rsd).cast("bigint").alias("ip"),
        F.approx_count_distinct("uid", rsd).cast("bigint").alias("uv"),
    )


def approx_uv_by_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """``hour, pv, ip, uv`` per hour with visits; distinct counts estimated."""
    v = _visits(spark, data_dir)
    return v.groupBy("hour").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("ip", rsd).cast("bigint").alias("ip"),
        F.approx_count_distinct("uid", rsd).cast("bigint").alias("uv"),
    )


def heavy_hitter_ips(
    spark: SparkSession, data_dir: str, share: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """``ip, pv_est`` for addresses with at least ``share`` of all visits.

    One pass of per-task Misra-Gries summaries with ``1/error`` counters: each
    estimate is at most ``error * N`` below the true count, so reporting
    estimates from ``(share - error) * N`` finds every heavy address and none
    below ``(share - 2 * error) * N``.
    """
    k = int(1 / error)
    summary, n = frequent_items(_visits(spark, data_dir), "ip", k)
    cut = (share - 1.0 / (k + 1)) * n
    return summary.where(F.col("est") >= F.lit(cut)).select(
        F.col("item").alias("ip"), F.col("est").alias("pv_est")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# raw ``access_log`` table.  ``parsed`` applies the String.split rules.
PARSED_LOG_SQL = """
WITH parsed AS (
  SELECT line_id, file_name, line, substr(file_name, 1, 10) AS day, substr(file_name, 12, 2) AS hour,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM access_log),
visits AS (
  SELECT line_id, file_name, day, hour, f[2] AS ip, f[3] AS uid FROM parsed WHERE len(f) >= 3)
"""

TRAFFIC_STATS_SQL = PARSED_LOG_SQL + """
SELECT count(*) AS pv, count(DISTINCT ip) AS ip, count(DISTINCT uid) AS uv FROM visits"""

TRAFFIC_STATS_BY_HOUR_SQL = PARSED_LOG_SQL + """
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT h.hour, count(v.line_id) AS pv, count(DISTINCT v.ip) AS ip, count(DISTINCT v.uid) AS uv
FROM hours h LEFT JOIN visits v ON v.hour = h.hour GROUP BY h.hour"""

TRAFFIC_STATS_BY_DAY_SQL = PARSED_LOG_SQL + """
SELECT p.day, count(v.line_id) AS pv, count(DISTINCT v.ip) AS ip, count(DISTINCT v.uid) AS uv
FROM (SELECT DISTINCT day FROM parsed) p LEFT JOIN visits v ON v.day = p.day GROUP BY p.day"""

TRAFFIC_STATS_BY_FILE_SQL = PARSED_LOG_SQL + """
SELECT p.day, p.hour, count(v.line_id) AS pv, count(DISTINCT v.ip) AS ip, count(DISTINCT v.uid) AS uv
FROM (SELECT DISTINCT file_name, day, hour FROM parsed) p
LEFT JOIN visits v ON v.file_name = p.file_name GROUP BY p.file_name, p.day, p.hour"""

PAGE_VIEWS_PER_IP_SQL = PARSED_LOG_SQL + """
SELECT ip, count(*) AS pv FROM visits GROUP BY ip"""

DISTINCT_COUNT_SQL = PARSED_LOG_SQL + """
SELECT 'ip' AS "column", count(DISTINCT ip) AS n FROM visits
UNION ALL SELECT 'uid', count(DISTINCT uid) FROM visits"""

VISITORS_PER_IP_SQL = PARSED_LOG_SQL + """
SELECT ip, count(*) AS pv, count(DISTINCT uid) AS uv FROM visits GROUP BY ip"""

IPS_PER_VISITOR_SQL = PARSED_LOG_SQL + """
SELECT uid, count(*) AS pv, count(DISTINCT ip) AS ips, count(DISTINCT file_name) AS hours
FROM visits GROUP BY uid"""

TOP_IPS_PER_HOUR_SQL = PARSED_LOG_SQL + """
SELECT hour, CAST(rank AS INTEGER) AS rank, ip, pv FROM (
  SELECT hour, ip, pv, row_number() OVER (PARTITION BY hour ORDER BY pv DESC, ip ASC) AS rank
  FROM (SELECT hour, ip, count(*) AS pv FROM visits GROUP BY hour, ip)) WHERE rank <= 10"""

NEW_VISITORS_PER_DAY_SQL = PARSED_LOG_SQL + """
, firsts AS (SELECT uid, min(day) AS first_day FROM visits GROUP BY uid)
SELECT d.day, d.uv, coalesce(n.new_uv, 0) AS new_uv
FROM (SELECT day, count(DISTINCT uid) AS uv FROM visits GROUP BY day) d
LEFT JOIN (SELECT first_day AS day, count(*) AS new_uv FROM firsts GROUP BY first_day) n USING (day)"""

REJECTED_LOG_LINES_SQL = PARSED_LOG_SQL + """
SELECT line_id, file_name, line, CAST(len(f) AS INTEGER) AS fields FROM parsed WHERE len(f) < 3"""

REJECTED_LINE_RATE_BY_FILE_SQL = PARSED_LOG_SQL + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE len(f) < 3) AS rejected,
       count(*) FILTER (WHERE line = '') AS blank,
       CAST(count(*) FILTER (WHERE len(f) < 3) AS DOUBLE) / count(*) AS rate
FROM parsed GROUP BY file_name"""

DUPLICATE_LOG_LINES_SQL = """
SELECT file_name, line, count(*) AS copies FROM access_log GROUP BY file_name, line HAVING count(*) >= 2"""

LATE_LOG_LINES_SQL = PARSED_LOG_SQL + """
, timed AS (
  SELECT line_id, file_name, day, hour,
         CASE WHEN regexp_full_match(f[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM parsed WHERE len(f) >= 3)
SELECT line_id, file_name, event_time,
       CAST(epoch(strptime(day || ' ' || hour, '%Y-%m-%d %H')) - epoch(event_time) AS BIGINT) AS late_s
FROM timed WHERE event_time < strptime(day || ' ' || hour, '%Y-%m-%d %H')"""

HOURLY_TRAFFIC_SQL = PARSED_LOG_SQL + """
SELECT '20' AS hour, count(*) AS pv, count(DISTINCT ip) AS ip, count(DISTINCT uid) AS uv
FROM visits WHERE file_name = '2025-06-15/20.txt'"""

DAY_TRAFFIC_ALL_HOURS_SQL = PARSED_LOG_SQL + """
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT h.hour, count(v.line_id) AS pv, count(DISTINCT v.ip) AS ip, count(DISTINCT v.uid) AS uv
FROM hours h LEFT JOIN (SELECT * FROM visits WHERE day = '2025-06-15') v ON v.hour = h.hour
GROUP BY h.hour"""

ACCESS_LOG_INGEST_SQL = PARSED_LOG_SQL + """
SELECT line_id, day, hour, ip, uid FROM visits"""
