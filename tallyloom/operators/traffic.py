"""Access-log traffic: parsing raw lines into visits and counting page views
(PV), distinct addresses (IP) and distinct visitors (UV).

A raw line is tab-separated ``time, ip, uid[, extra...]``.  Fields follow
``String.split`` rules (see :mod:`tallyloom.functions.splitting`); a line with
at least three fields is a visit, with ``ip`` = field 2 and ``uid`` = field 3,
untrimmed and case-sensitive, the empty string being a value.  The hour and
day of a visit come from its file name ``YYYY-MM-DD/HH.txt``, never from the
time inside the line.

All figures are exact aggregates planned by Catalyst: distinct counts run as
one ``Expand`` plus partial/final aggregates, so a hot address or visitor is
collapsed map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.splitting import nth_field, split_like_java

HOURS = [f"{h:02d}" for h in range(24)]


def fields_of(line) -> Column:
    """Fields of a log line, capped at four elements (enough for ip and uid;
    the count is exact below three)."""
    return split_like_java(line, "\t", 4)


def day_of(file_name="file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring(c, 1, 10)


def hour_of(file_name="file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring(c, 12, 2)


def is_visit(line="line") -> Column:
    """True when a line has at least three fields: two tabs remain once the
    trailing tabs are trimmed, so something is cut at the second one.  This
    needs no array and no pattern (``LIKE`` goes back over the line for each
    tab), and keeping the split out of the filter stops Catalyst from
    computing it twice."""
    c = F.rtrim(F.col(line) if isinstance(line, str) else line, F.lit("\t"))
    return F.substring_index(c, "\t", 2) != c


def parse_access_log(log: DataFrame, keep: Iterable[str] = ("line_id", "file_name")) -> DataFrame:
    """Visits of raw log rows: the given ``keep`` columns plus ``ip`` and ``uid``.

    Lines with fewer than three fields are dropped; repeated lines stay.
    """
    keep = [k for k in keep if k in log.columns]
    return log.where(is_visit()).select(
        *keep, nth_field("line", "\t", 2).alias("ip"), nth_field("line", "\t", 3).alias("uid")
    )


def rejected_lines(log: DataFrame) -> DataFrame:
    """Raw rows that are not visits, with their exact field count ``fields``."""
    f = fields_of(F.col("line"))
    return log.where(~is_visit()).select(
        "line_id", "file_name", "line", F.size(f).cast("int").alias("fields")
    )


def _figures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct(F.col("ip")).alias("ip"),
        F.count_distinct(F.col("uid")).alias("uv"),
    ]


def traffic_stats(visits: DataFrame) -> DataFrame:
    """One row ``pv, ip, uv`` over all visits; empty input gives zeros."""
    return visits.agg(*_figures())


def traffic_stats_two_level(visits: DataFrame) -> DataFrame:
    """The same row computed from per-group counts: PV is the sum and IP the
    number of per-address counts, UV the number of per-visitor groups."""
    per_ip = visits.groupBy("ip").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(True).alias("is_ip"), "n"
    )
    per_uid = visits.groupBy("uid").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(False).alias("is_ip"), "n"
    )
    both = per_ip.unionByName(per_uid)
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("is_ip"), F.col("n"))), F.lit(0)).cast("bigint").alias("pv"),
        F.count(F.when(F.col("is_ip"), F.lit(1))).alias("ip"),
        F.count(F.when(~F.col("is_ip"), F.lit(1))).alias("uv"),
    )


TRAFFIC_STATS_SQL = """
SELECT count(*) AS pv, count(DISTINCT ip) AS ip, count(DISTINCT uid) AS uv
FROM {view}
"""


def traffic_stats_sql(spark: SparkSession, visits: DataFrame, view: str = "visits") -> DataFrame:
    """The same row from one SQL statement over ``visits`` registered as a view."""
    visits.createOrReplaceTempView(view)
    return spark.sql(TRAFFIC_STATS_SQL.format(view=view))


def traffic_stats_by(visits: DataFrame, *keys: str) -> DataFrame:
    """``keys`` plus ``pv, ip, uv`` per group."""
    return grouped_figures(visits.withColumn("ok", F.lit(True)), list(keys))


def grouped_figures(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, pv, ip, uv`` from rows holding ``keys``, ``ok`` (is a visit),
    ``ip`` and ``uid``.

    Two-level and without distinct aggregates: values are counted first
    (:func:`value_counts`), then each group's figures are plain counts.  A row
    with ``ok`` false only makes its group exist, with zeros.
    """
    return figures_of_counts(value_counts(rows, keys), keys)


def value_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, is_ip, value, n``: each visit becomes an address row and a
    visitor row, counted per value (map-side partial counts fold hot values);
    ``is_ip`` is null for rows that are no visits."""
    pair = F.when(
        F.col("ok"),
        F.array(
            F.struct(F.lit(True).alias("is_ip"), F.col("ip").alias("value")),
            F.struct(F.lit(False).alias("is_ip"), F.col("uid").alias("value")),
        ),
    ).otherwise(
        F.array(F.struct(F.lit(None).cast("boolean").alias("is_ip"), F.lit(None).cast("string").alias("value")))
    )
    return rows.select(*keys, F.inline(pair)).groupBy(*keys, "is_ip", "value").agg(F.count(F.lit(1)).alias("n"))


def figures_of_counts(per_value: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, pv, ip, uv`` from :func:`value_counts`, one row per value."""
    return per_value.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("is_ip"), F.col("n"))), F.lit(0)).cast("bigint").alias("pv"),
        F.count(F.when(F.col("is_ip"), F.lit(1))).alias("ip"),
        F.count(F.when(~F.col("is_ip"), F.lit(1))).alias("uv"),
    )


def hour_frame(spark: SparkSession) -> DataFrame:
    """The 24 hours ``00``-``23`` as a one-column frame (a fixed, tiny input)."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def traffic_stats_by_hour(spark: SparkSession, visits: DataFrame) -> DataFrame:
    """``hour, pv, ip, uv`` for all 24 hours of the day; ``visits`` needs ``hour``.

    The 24 hours enter the same aggregation as placeholder rows, so an hour
    without visits gets zeros without a join or an extra stage.
    """
    rows = visits.where(F.col("hour").isin(HOURS)).select(
        "hour", F.lit(True).alias("ok"), "ip", "uid"
    )
    placeholders = hour_frame(spark).select(
        "hour", F.lit(False).alias("ok"), F.lit(None).cast("string").alias("ip"),
        F.lit(None).cast("string").alias("uid"),
    )
    return grouped_figures(rows.unionByName(placeholders), ["hour"])


def visit_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Every raw row as ``keys, ok, ip, uid``; ip and uid are null when the
    line is not a visit, so its group still exists."""
    ok = is_visit()
    return log.select(
        *keys,
        ok.alias("ok"),
        F.when(ok, nth_field("line", "\t", 2)).alias("ip"),
        F.when(ok, nth_field("line", "\t", 3)).alias("uid"),
    )


def traffic_stats_by_file(log: DataFrame) -> DataFrame:
    """``day, hour, pv, ip, uv`` per file present; a file without visits has zeros."""
    per_file = grouped_figures(visit_rows(log, ["file_name"]), ["file_name"])
    return per_file.select(
        day_of().alias("day"), hour_of().alias("hour"), "pv", "ip", "uv"
    )


def hourly_sketches(visits: DataFrame, lg_k: int = 14) -> DataFrame:
    """``day, hour, pv, ip_sketch, uv_sketch`` per file: page views and
    HyperLogLog sketches (DataSketches, 2^lg_k buckets) of addresses and
    visitors.  Stored once per hour, they merge into any coarser period."""
    return visits.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_agg("ip", lg_k).alias("ip_sketch"),
        F.hll_sketch_agg("uid", lg_k).alias("uv_sketch"),
    )


def rollup_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """``keys, pv, ip, uv`` from hourly sketches: page views add up, distinct
    counts come from the union of the sketches (not from summing hours)."""
    return sketches.groupBy(*keys).agg(
        F.sum("pv").cast("bigint").alias("pv"),
        F.hll_sketch_estimate(F.hll_union_agg("ip_sketch")).alias("ip"),
        F.hll_sketch_estimate(F.hll_union_agg("uv_sketch")).alias("uv"),
    )


def page_views_per_ip(visits: DataFrame) -> DataFrame:
    """``ip, pv``: visits per address."""
    return visits.groupBy("ip").agg(F.count(F.lit(1)).alias("pv"))


def distinct_count(visits: DataFrame, columns: Iterable[str] = ("ip", "uid")) -> DataFrame:
    """``column, n``: number of distinct values of each requested column."""
    columns = list(columns)
    if not columns:
        raise ValueError("no column requested")
    for c in columns:
        if c not in ("ip", "uid"):
            raise ValueError(f"unknown visit column {c!r}")
    row = visits.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column, n)"))


def visitors_per_ip(visits: DataFrame) -> DataFrame:
    """``ip, pv, uv``: page views and distinct visitors behind each address."""
    return visits.groupBy("ip").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("uid").alias("uv")
    )


def ips_per_visitor(visits: DataFrame) -> DataFrame:
    """``uid, pv, ips, hours``: visits, distinct addresses and distinct files per visitor."""
    return visits.groupBy("uid").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("ip").alias("ips"),
        F.count_distinct("file_name").alias("hours"),
    )


def top_ips_per_hour(visits: DataFrame, k: int = 10) -> DataFrame:
    """``hour, rank, ip, pv``: the ``k`` addresses with most visits per hour,
    ties broken by address in byte order."""
    per = visits.groupBy("hour", "ip").agg(F.count(F.lit(1)).alias("pv"))
    w = Window.partitionBy("hour").orderBy(F.desc("pv"), F.asc("ip"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour", F.col("rank").cast("int"), "ip", "pv")
    )


def new_visitors_per_day(visits: DataFrame) -> DataFrame:
    """``day, uv, new_uv``: distinct visitors per day and those seen first that day."""
    per = visits.select("uid", "day").distinct()
    first = per.groupBy("uid").agg(F.min("day").alias("first_day"))
    daily = per.groupBy("day").agg(F.count(F.lit(1)).alias("uv"))
    new = first.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_uv"))
    return daily.join(new, "day", "left").select(
        "day", "uv", F.coalesce("new_uv", F.lit(0)).cast("bigint").alias("new_uv")
    )


def late_visits(log: DataFrame) -> DataFrame:
    """``line_id, file_name, event_time, late_s`` for visits timed before their file's hour.

    A visit's time is field 1 when it is exactly ``YYYY-MM-DD HH:MM:SS`` and a
    valid UTC time; other visits are skipped.
    """
    rows = log.where(is_visit()).select("line_id", "file_name", nth_field("line", "\t", 1).alias("_t"))
    event_time = visit_time(F.col("_t"))
    start = _utc_instant(F.concat(day_of(), F.lit(" "), hour_of(), F.lit(":00:00")))
    out = rows.select(
        "line_id",
        "file_name",
        event_time.alias("event_time"),
        start.alias("_start"),
    ).where(F.col("event_time").isNotNull() & (F.col("event_time") < F.col("_start")))
    return out.select(
        "line_id",
        "file_name",
        "event_time",
        (F.unix_seconds("_start") - F.unix_seconds("event_time")).alias("late_s"),
    )


def visit_time(field: Column) -> Column:
    """Instant of a visit's first field; null unless it is exactly ``YYYY-MM-DD HH:MM:SS`` and a valid UTC time."""
    return F.when(field.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), _utc_instant(field))


def _utc_instant(text: Column) -> Column:
    """Instant of ``YYYY-MM-DD HH:MM:SS`` read as UTC whatever the session zone;
    null when it is not a valid time."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssXX"))


def duplicate_lines(log: DataFrame) -> DataFrame:
    """``file_name, line, copies`` for raw lines repeated within one file.

    One scan; every task folds its own repeats before the shuffle, so a line
    that fills a file costs one row per task.
    """
    return log.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")


def rejected_line_rate(log: DataFrame) -> DataFrame:
    """``file_name, lines, rejected, blank, rate`` per file, one scan."""
    return (
        log.select("file_name", "line", is_visit().alias("ok"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(~F.col("ok"), F.lit(1))).alias("rejected"),
            F.count(F.when(F.col("line") == "", F.lit(1))).alias("blank"),
        )
        .withColumn("rate", (F.col("rejected") / F.col("lines")).cast("double"))
    )
