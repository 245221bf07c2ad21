"""Session helpers: scratch folders under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so the
    folder must be visible to every executor (HDFS, S3, a shared mount).
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside delete their shuffle files when they end.

    For the steps of iterative jobs, each of which ends in a checkpoint: their
    shuffle files would otherwise pile up until the session's next garbage
    collection.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_join_parts(spark: SparkSession) -> Iterator[None]:
    """Joins run inside split what one key brings to a task from 64 MB on.

    Spark's own limit of 256 MB counts compressed bytes: links of one node
    repeat it and take little, so that a task would sort well over ten million
    of them.  A limit that the session sets itself stays.
    """
    name = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, "64m")
    try:
        yield
    finally:
        spark.conf.unset(name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint root and read back.

    Cuts the lineage of an intermediate table that later steps read more than
    once; a lost executor costs a reread of shared files, not a recomputation.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
