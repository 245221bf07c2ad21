"""Named Parquet tables under a data folder, and the column-family policy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Upper bound on the number of declared column families.  The policy is read to
# the driver to turn it into literal predicates that reach the Parquet scan.
MAX_FAMILIES = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def epoch_micros(df: DataFrame, column: str) -> Column:
    """Epoch microseconds of a timestamp column, zone-free for TIMESTAMP_NTZ
    and UTC-based for TIMESTAMP."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.unix_micros(c)


def epoch_millis(df: DataFrame, column: str) -> Column:
    """Whole epoch milliseconds (truncated) of a timestamp column."""
    return F.floor(epoch_micros(df, column) / F.lit(1000)).cast("bigint")


@dataclass(frozen=True)
class FamilyPolicy:
    """Retention rules of one column family: ``ttl_seconds`` (None = forever)
    and the number of newest versions kept per cell."""

    family: str
    ttl_seconds: int | None
    max_versions: int


def family_policies(families: DataFrame) -> dict[str, FamilyPolicy]:
    """Collect a column-family policy table (family, ttl_seconds, max_versions).

    The table is checked to hold at most :data:`MAX_FAMILIES` rows first, so
    only a small, bounded amount of data reaches the driver.
    """
    rows = families.select("family", "ttl_seconds", "max_versions").limit(MAX_FAMILIES + 1).collect()
    if len(rows) > MAX_FAMILIES:
        raise ValueError(f"more than {MAX_FAMILIES} column families declared")
    out: dict[str, FamilyPolicy] = {}
    for r in rows:
        if r["family"] in out:
            raise ValueError(f"column family {r['family']!r} declared twice")
        mv = r["max_versions"]
        if mv is None or mv < 1:
            raise ValueError(f"column family {r['family']!r} has no valid max_versions")
        ttl = r["ttl_seconds"]
        out[r["family"]] = FamilyPolicy(r["family"], None if ttl is None else int(ttl), int(mv))
    return out


def read_policies(spark: SparkSession, data_dir: str, name: str = "column_families") -> dict[str, FamilyPolicy]:
    return family_policies(read_table(spark, data_dir, name))
