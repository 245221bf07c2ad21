"""Preference-put jobs over ``favor_puts`` (``put_id, uid, favors, written_at``)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import cells as C
from tallyloom.operators import puts as P
from tallyloom.plans import AS_OF
from tallyloom.plans.common import layered_table, policies, read_table, scratch_database
from tallyloom.session import scratch_path
from tallyloom.sources.tables import FamilyPolicy
from tallyloom.sources.widetable import WideTable


def favor_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "favor_puts")


def preferences_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``put_id, row_key, family, qualifier, ts, value`` of every valid put."""
    return P.preferences_to_cells(favor_puts(spark, data_dir))


def rejected_favor_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``put_id, uid, reason`` of every put that cannot be written."""
    return P.rejected_puts(favor_puts(spark, data_dir))


def save_puts(
    table: WideTable, puts: DataFrame, rejected_dir: str | None = None, rejected_mode: str = "errorifexists"
) -> int:
    """Write valid puts into ``table`` as one write; rejected puts go to
    ``rejected_dir`` with their reason (an existing folder is an error unless
    another ``rejected_mode`` is given).  A table without the family of the
    puts is an error, whatever the puts hold.  Returns the write number used."""
    if P.FAVOR not in table.policies:
        raise ValueError(f"column family not declared: {P.FAVOR}")
    if rejected_dir is not None:
        P.rejected_puts(puts).write.mode(rejected_mode).parquet(rejected_dir)
    batch = P.collapse_write_batch(P.puts_to_cells(puts))
    return table.append(batch)


def rebuild_from_puts(
    spark: SparkSession, name: str, policies: Mapping[str, FamilyPolicy], puts: DataFrame
) -> WideTable:
    """Full refresh: drop ``name`` if it exists, recreate it with the given
    families, then load the valid puts.

    The put cells are checkpointed to the shared checkpoint folder before the
    drop, so the load never depends on the table being replaced.
    """
    staged = P.collapse_write_batch(P.puts_to_cells(puts)).checkpoint(eager=True)
    table = WideTable.create(spark, name, policies, drop_existing=True)
    table.append(staged)
    return table


def preference_save_job(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Upsert the valid puts into a table over the stored one, whose files stay
    as they are; returns every visible cell afterwards.  Rejected puts are set
    aside next to it."""
    table = layered_table(spark, data_dir, "save")
    save_puts(table, favor_puts(spark, data_dir), scratch_path(spark, "rejected-puts"))
    return table.visible(as_of).select(*C.CELL_COLS)


def wide_table_rebuild(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Recreate the preference table from the puts; returns its visible cells."""
    db = scratch_database(spark, "rebuild")
    table = rebuild_from_puts(spark, f"{db}.prefs", policies(spark, data_dir), favor_puts(spark, data_dir))
    return table.visible(as_of).select(*C.CELL_COLS)


def preference_lookup_report_job(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Rebuild the preference table (family favor: TTL 2,160,000 s, one
    version) from the puts, then report each requested key once."""
    db = scratch_database(spark, "lookup")
    favor = {"favor": FamilyPolicy("favor", 2_160_000, 1)}
    table = rebuild_from_puts(spark, f"{db}.prefs", favor, favor_puts(spark, data_dir))
    found = C.multi_get(table.stored(), read_table(spark, data_dir, "lookup_keys"), favor, as_of)
    return C.preference_report(found)


# Reference SQL (DuckDB dialect) over the raw tables.
PUT_CELLS_SQL = """
WITH p AS (SELECT * FROM favor_puts QUALIFY row_number() OVER (PARTITION BY put_id) = 1),
valid AS (
  SELECT * FROM p WHERE uid IS NOT NULL AND favors IS NOT NULL
    AND NOT coalesce(list_bool_or(list_transform(favors, lambda x: x.label IS NULL)), false)
    AND NOT coalesce(list_bool_or(list_transform(favors, lambda x: x.weight IS NULL)), false)),
pairs AS (
  SELECT put_id, uid, written_at, unnest(favors) AS f, unnest(generate_series(1, len(favors))) AS pos
  FROM valid WHERE len(favors) > 0),
put_cells AS (
  SELECT put_id, uid AS row_key, 'favor' AS family, f.label AS qualifier,
         epoch_us(written_at) // 1000 AS ts, f.weight AS value, written_at
  FROM pairs QUALIFY row_number() OVER (PARTITION BY put_id, f.label ORDER BY pos DESC) = 1)
"""

PREFERENCES_TO_CELLS_SQL = PUT_CELLS_SQL + """
SELECT put_id, row_key, family, qualifier, ts, value FROM put_cells"""

REJECTED_FAVOR_PUTS_SQL = """
WITH p AS (SELECT * FROM favor_puts QUALIFY row_number() OVER (PARTITION BY put_id) = 1)
SELECT put_id, uid, CASE WHEN uid IS NULL THEN 'null_uid'
                         WHEN favors IS NULL THEN 'null_favors'
                         WHEN list_bool_or(list_transform(favors, lambda x: x.label IS NULL)) THEN 'null_label'
                         WHEN list_bool_or(list_transform(favors, lambda x: x.weight IS NULL)) THEN 'null_weight'
                    END AS reason
FROM p WHERE reason IS NOT NULL"""

PREFERENCE_SAVE_SQL = PUT_CELLS_SQL + """
, all_cells AS (
  SELECT row_key, family, qualifier, ts, value, seq FROM cell_store
  UNION ALL
  SELECT row_key, family, qualifier, ts, value,
         (SELECT max(seq) FROM cell_store) + row_number() OVER (ORDER BY written_at, put_id) AS seq
  FROM put_cells),
collapsed AS (
  SELECT * FROM all_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) = 1),
live AS (
  SELECT c.*, f.max_versions FROM collapsed c JOIN column_families f USING (family)
  WHERE f.ttl_seconds IS NULL OR c.ts >= 1751328000000 - f.ttl_seconds * 1000)
SELECT row_key, family, qualifier, ts, value FROM live
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= max_versions"""

WIDE_TABLE_REBUILD_SQL = PUT_CELLS_SQL + """
SELECT row_key, family, qualifier, ts, value FROM put_cells
WHERE ts >= 1751328000000 - 2160000000
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, written_at DESC, put_id DESC) = 1"""

PREFERENCE_LOOKUP_REPORT_SQL = PUT_CELLS_SQL + """
, vis AS (
  SELECT * FROM put_cells WHERE ts >= 1751328000000 - 2160000000
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC, written_at DESC, put_id DESC) = 1),
keys AS (SELECT DISTINCT row_key FROM lookup_keys WHERE row_key IS NOT NULL)
SELECT k.row_key,
       CASE WHEN count(v.qualifier) > 0
            THEN printf('uid [%s] 的偏好信息 {%s}', k.row_key,
                        string_agg(v.qualifier || ':' || CAST(v.value AS VARCHAR), ',' ORDER BY v.qualifier))
            ELSE printf('uid[%s]不存在', k.row_key) END AS report
FROM keys k LEFT JOIN vis v USING (row_key) GROUP BY k.row_key"""
