"""Running totals over all rows of a table in one global order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root


def running_totals(df: DataFrame, order: list[Column], size: str) -> DataFrame:
    """``df`` with ``before`` (sum of ``size`` over all earlier rows) and ``rank`` (their number).

    Rows are dealt to range partitions, each partition is summed, and a row's
    total is that of the partitions before it plus that of the rows before it
    in its own.  Rows that tie on ``order`` are spread by their place in the
    input, so that no value, however frequent, has to fit in one partition.
    """
    checkpoint_root(df.sparkSession)
    names = df.columns
    keys = [F.col(f"_order{i}").asc_nulls_last() for i in range(len(order) + 1)]
    ordered = df.select("*", *(c.alias(f"_order{i}") for i, c in enumerate([*order, F.monotonically_increasing_id()])))
    placed = ordered.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row for each partition.
    parts = placed.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rank"),
    )
    inside = Window.partitionBy("_part").orderBy(*keys)
    return (
        placed.withColumn("_sum", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_row", F.row_number().over(inside))
        .join(F.broadcast(offsets), "_part")
        .select(
            *names,
            (F.col("_before") + F.col("_sum") - F.col(size)).alias("before"),
            (F.col("_rank") + F.col("_row") - 1).alias("rank"),
        )
    )
