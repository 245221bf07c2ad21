"""Shared helpers of the jobs: table readers and scratch catalog databases."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import scratch_path
from tallyloom.sources.tables import read_policies, read_table, table_path
from tallyloom.sources.widetable import WideTable


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_store")


def policies(spark: SparkSession, data_dir: str):
    return read_policies(spark, data_dir)


def scratch_database(spark: SparkSession, label: str) -> str:
    """A new catalog database whose tables live below the checkpoint folder."""
    name = "tl_" + "".join(ch if ch.isalnum() else "_" for ch in label) + "_" + uuid.uuid4().hex[:10]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_path(spark, label)}'")
    return name


def stored_table(spark: SparkSession, data_dir: str, label: str) -> WideTable:
    """A writable wide table in a new database, loaded with ``cell_store``
    and the policy of ``column_families``."""
    db = scratch_database(spark, label)
    return WideTable.load(spark, f"{db}.cells", cell_store(spark, data_dir), policies(spark, data_dir))


def layered_table(spark: SparkSession, data_dir: str, label: str, stored: str = "cell_store", **options) -> WideTable:
    """A writable wide table in a new database over the versions in table
    ``stored``, which are read where they are and never changed."""
    db = scratch_database(spark, label)
    return WideTable.over(spark, f"{db}.cells", table_path(data_dir, stored), policies(spark, data_dir), **options)


def registered_table(spark: SparkSession, data_dir: str, label: str) -> WideTable:
    """The ``cell_store`` Parquet registered in the catalog as a wide table
    without copying it (for read-only jobs)."""
    db = scratch_database(spark, label)
    return WideTable.register(
        spark, f"{db}.cells", table_path(data_dir, "cell_store"), policies(spark, data_dir)
    )
