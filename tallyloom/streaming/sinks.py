"""Idempotent micro-batch sinks for Parquet folders.

Spark replays a micro-batch with the same id and the same data after a
failure, so each sink overwrites exactly what that batch id owns:

- :func:`partition_upsert` overwrites the partitions named by the batch rows
  (dynamic partition overwrite).  When the partition columns identify a row,
  this is an upsert of that row.
- :func:`versioned_upsert` appends the batch under ``batch_id=<id>``
  (overwritten on replay); :func:`read_latest` resolves each key to the row
  of its largest batch id.  No old row is read or rewritten by a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def partition_upsert(path: str, partition_cols: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # One writer per output partition.  The number is given, or AQE would
        # let a single task write the files of many small partitions.
        (
            batch.repartition(batch.sparkSession.sparkContext.defaultParallelism, *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )

    return write


def versioned_upsert(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .hint("rebalance")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def read_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of a :func:`versioned_upsert` folder: per key, the row of
    the largest batch id.  ``schema`` lists the data columns (without
    ``batch_id``)."""
    raw = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)
    cols = [c for c in raw.columns if c != "batch_id"]
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)
