"""Preference puts: validation and conversion to favor cells.

A put is one request ``put_id, uid, favors, written_at`` where ``favors`` is a
list of ``(label, weight)``.  Rows sharing a ``put_id`` are redeliveries of one
put.  A put is rejected whole for the first reason that applies:
``null_uid``, ``null_favors``, ``null_label``, ``null_weight``.  Otherwise it
writes one cell per distinct label (the last repeat of a label wins), with
``row_key = uid``, ``qualifier = label``, ``value = weight`` and
``ts = written_at`` in epoch milliseconds.  Keys and labels are byte-exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.tables import epoch_millis

FAVOR = "favor"


def distinct_puts(puts: DataFrame) -> DataFrame:
    """One row per ``put_id`` (redelivered copies are identical)."""
    return puts.dropDuplicates(["put_id"])


def reject_reason() -> Column:
    """First reason a put cannot be written, or null."""
    fav = F.col("favors")
    return (
        F.when(F.col("uid").isNull(), F.lit("null_uid"))
        .when(fav.isNull(), F.lit("null_favors"))
        .when(F.exists(fav, lambda x: x["label"].isNull()), F.lit("null_label"))
        .when(F.exists(fav, lambda x: x["weight"].isNull()), F.lit("null_weight"))
    )


def rejected_puts(puts: DataFrame) -> DataFrame:
    """``put_id, uid, reason`` for every put that cannot be written."""
    return (
        distinct_puts(puts)
        .select("put_id", "uid", reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _last_per_label(favors: Column) -> Column:
    """The list with only the last pair of each label, in label order.

    Pairs are tagged with their negated position and sorted, so the first
    element of each label run is its last occurrence; no shuffle is needed.
    """
    tagged = F.transform(
        favors,
        lambda x, i: F.struct(x["label"].alias("label"), (-i).alias("neg_pos"), x["weight"].alias("weight")),
    )

    def last_of_runs(srt: Column) -> Column:
        return F.filter(srt, lambda x, i: (i == 0) | (F.element_at(srt, i)["label"] != x["label"]))

    # The sorted list is bound once, as the element of a list; named twice, it would be sorted again for every pair.
    return F.transform(F.array(F.array_sort(tagged)), last_of_runs)[0]


def puts_to_cells(puts: DataFrame, family: str = FAVOR) -> DataFrame:
    """``put_id, row_key, family, qualifier, ts, value, written_at`` for every
    valid put (rejected puts and empty lists give no cells)."""
    valid = distinct_puts(puts).where(reject_reason().isNull())
    ts = epoch_millis(puts, "written_at")
    return valid.select(
        "put_id",
        F.col("uid").alias("row_key"),
        F.lit(family).alias("family"),
        ts.alias("ts"),
        "written_at",
        F.inline(_last_per_label(F.col("favors"))),
    ).select(
        "put_id",
        "row_key",
        "family",
        F.col("label").alias("qualifier"),
        "ts",
        F.col("weight").alias("value"),
        "written_at",
    )


def preferences_to_cells(puts: DataFrame, family: str = FAVOR) -> DataFrame:
    """``put_id, row_key, family, qualifier, ts, value`` for every valid put."""
    return puts_to_cells(puts, family).drop("written_at")


def written_or_rejected(puts: DataFrame, family: str = FAVOR) -> DataFrame:
    """What a stream of puts has written so far: one row per cell version or rejected put.

    ``row_key, family, qualifier, ts, value`` is the later write of a cell's
    millisecond (later ``written_at``, then larger ``put_id``), whichever
    batch it came in.  A rejected put has its ``reason``, its ``put_id`` and
    its uid as ``row_key``.  ``puts`` holds each ``put_id`` once.
    """
    reason = reject_reason()
    none = F.lit(None)
    rejected = F.array(F.struct(none.cast("string").alias("label"), none.cast("int").alias("neg_pos"), none.cast("double").alias("weight")))
    rows = puts.withColumn("reason", reason).select(
        F.col("uid").alias("row_key"),
        F.when(F.col("reason").isNull(), epoch_millis(puts, "written_at")).alias("ts"),
        F.when(F.col("reason").isNotNull(), F.col("put_id")).alias("rejected_id"),
        "reason", "put_id", "written_at",
        F.inline(F.when(F.col("reason").isNull(), _last_per_label(F.col("favors"))).otherwise(rejected)),
    )
    last = rows.groupBy("row_key", F.col("label").alias("qualifier"), "ts", F.col("rejected_id").alias("put_id"), "reason").agg(
        F.max(F.struct("written_at", "put_id", F.col("weight").alias("value"))).alias("last")
    )
    return last.select("row_key", F.lit(family).alias("family"), "qualifier", "ts", "last.value", "put_id", "reason")


def collapse_write_batch(cells: DataFrame) -> DataFrame:
    """Cells of one write batch with one version per ``(row_key, family,
    qualifier, ts)``: the later write (later ``written_at``, then larger
    ``put_id``) wins.  Partial aggregation keeps hot keys map-side."""
    order = F.struct("written_at", "put_id")
    return cells.groupBy("row_key", "family", "qualifier", "ts").agg(
        F.max_by("value", order).alias("value"), F.max(order).alias("_order")
    ).select("row_key", "family", "qualifier", "ts", "value")
