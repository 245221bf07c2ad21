"""Visitors over time: sessions, returns on later days, and how many are active at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.splitting import nth_field
from tallyloom.operators.traffic import day_of, is_visit, visit_time
from tallyloom.session import stored

#: Time slices in which a visitor's views are first put together, in seconds.
SLICE = 3600


def timed_visits(log: DataFrame) -> DataFrame:
    """``uid, ip, t, pv``: page views of each visitor and address in each second; lines without a valid time are left out."""
    t = F.unix_seconds(visit_time(nth_field("line", "\t", 1)))
    visits = log.where(is_visit()).select(nth_field("line", "\t", 3).alias("uid"), nth_field("line", "\t", 2).alias("ip"), t.alias("t"))
    return visits.where("t IS NOT NULL").groupBy("uid", "ip", "t").agg(F.count(F.lit(1)).alias("pv"))


def sessions(log: DataFrame, gap: int = 1800) -> DataFrame:
    """``uid, session_start, session_end, pv, ips``: a session ends with the last view before more than ``gap`` seconds without one.

    A visitor's views are put together within hours first, so that a visitor
    with a large part of all views is spread over tasks.  What reaches the
    second step is at most one piece for each ``gap`` of an hour, and pieces
    that lie close enough are joined at their edges.
    """
    within = Window.partitionBy("uid", "slice").orderBy("t")
    sliced = timed_visits(log).withColumn("slice", F.floor(F.col("t") / SLICE))
    starts = F.when(F.coalesce(F.col("t") - F.lag("t").over(within) <= gap, F.lit(False)), None).otherwise(F.col("t"))
    placed = sliced.withColumn("starts", starts).withColumn("piece", F.last("starts", ignorenulls=True).over(within))
    pieces = stored(placed.groupBy("uid", "piece", "ip").agg(F.max("t").alias("end"), F.sum("pv").alias("pv")), "session-pieces")

    across = Window.partitionBy("uid").orderBy("piece")
    edges = pieces.groupBy("uid", "piece").agg(F.max("end").alias("end"))
    opens = F.when(F.coalesce(F.col("piece") - F.lag("end").over(across) <= gap, F.lit(False)), None).otherwise(F.col("piece"))
    joined = edges.withColumn("opens", opens).select("uid", "piece", F.last("opens", ignorenulls=True).over(across).alias("start"))
    per_ip = pieces.join(joined, ["uid", "piece"]).groupBy("uid", "start", "ip").agg(F.max("end").alias("end"), F.sum("pv").alias("pv"))
    return per_ip.groupBy("uid", "start").agg(F.max("end").alias("end"), F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("ips")).select(
        "uid", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"), "pv", "ips"
    )


def peak_active(visits: DataFrame, active: int = 1800) -> DataFrame:
    """``hour_start, peak, peak_at``: the largest number of visitors active in one second of each hour, and the first such second.

    ``visits`` are sessions whose gap is ``active``: a visitor is active from
    the first view of a session until ``active`` seconds after the last.  Hours
    are summed first, so each hour is worked out by itself from the number of
    visitors that it begins with.
    """
    start, end = F.unix_seconds("session_start"), F.unix_seconds("session_end") + active
    changes = visits.select(F.explode(F.array(F.struct(start.alias("t"), F.lit(1).alias("n")), F.struct(end.alias("t"), F.lit(-1).alias("n")))).alias("c"))
    seconds = changes.groupBy("c.t").agg(F.sum("c.n").alias("n"))
    hour = (F.floor(F.col("t") / 3600) * 3600).alias("hour")
    # One row for each hour between the first and the last view.
    net = seconds.groupBy(hour).agg(F.sum("n").alias("n"))
    span = net.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence("first", "last", F.lit(3600).cast("long"))).alias("hour")).join(net, "hour", "left")
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begins = hours.select("hour", F.col("hour").alias("t"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"))
    moments = begins.unionByName(seconds.select(hour, "t", "n")).groupBy("hour", "t").agg(F.sum("n").alias("n"))
    level = F.sum("n").over(Window.partitionBy("hour").orderBy("t"))
    top = moments.withColumn("level", level).groupBy("hour").agg(F.max(F.struct("level", (-F.col("t")).alias("early"))).alias("top")).where("top.level > 0")
    return top.select(F.timestamp_seconds("hour").alias("hour_start"), F.col("top.level").alias("peak"), F.timestamp_seconds(-F.col("top.early")).alias("peak_at"))


def retention(visits: DataFrame) -> DataFrame:
    """``first_day, days_later, visitors``: of the visitors first seen on a day, how many came on each later day.

    ``visits(uid, day)``: each visitor's set of days is merged from tasks; it
    has one entry for each day at most, however often the visitor came.
    """
    days = visits.groupBy("uid").agg(F.collect_set("day").alias("days")).select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    later = F.date_diff(F.to_date("day"), F.to_date("first_day"))
    return days.groupBy("first_day", later.alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))


def visitor_days(log: DataFrame) -> DataFrame:
    return log.where(is_visit()).select(nth_field("line", "\t", 3).alias("uid"), day_of().alias("day"))
