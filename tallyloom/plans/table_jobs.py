"""Jobs that change, move or look into whole wide tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import cells as C
from tallyloom.operators.traffic import day_of, parse_access_log
from tallyloom.plans import AS_OF
from tallyloom.plans.cell_jobs import _visible_sql
from tallyloom.plans.common import access_log, cell_store, layered_table, policies, read_table, scratch_database
from tallyloom.plans.put_jobs import PUT_CELLS_SQL, favor_puts, save_puts
from tallyloom.session import scratch_path
from tallyloom.sources.widetable import WideTable

log = logging.getLogger(__name__)


def erase_users_job(spark: SparkSession, data_dir: str, record_dir: str | None = None) -> DataFrame:
    """Erase every version of the row keys in ``lookup_keys`` from a table that
    begins as ``cell_store``; returns the versions that remain.  One record for
    each requested key goes to ``record_dir``."""
    table = layered_table(spark, data_dir, "erase")
    table.erase(read_table(spark, data_dir, "lookup_keys"), record_dir or scratch_path(spark, "erased"))
    return table.stored().distinct()


def incremental_export_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, then: int = 1750550400000,
    then_seq: int | None = None, now: int = AS_OF,
) -> DataFrame:
    """Export the cells that became visible or invisible since the backup taken
    at ``then``, when versions up to ``then_seq`` were written (by default nine
    tenths of all write numbers); returns the changes read back."""
    table = layered_table(spark, data_dir, "changes")
    if then_seq is None:
        then_seq = (table.stored().agg(F.max("seq")).first()[0] or 0) * 9 // 10
    out_dir = out_dir or scratch_path(spark, "changes")
    table.export_changes(out_dir, then, then_seq, now)
    schema = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value DOUBLE, change STRING"
    return spark.read.schema(schema).parquet(out_dir).select(*C.CELL_COLS, "change")


def move_cells(source: WideTable, target: WideTable, backup_dir: str, as_of: int) -> dict[str, int]:
    """Back up the visible cells of ``source``, merge them into ``target`` and
    delete the backup files; both tables must exist.  Returns the number of
    row keys with visible cells in each table.  A failed import leaves the
    backup as it is."""
    source.require()
    target.require()
    target.import_backup(source.export(backup_dir, as_of), use_up=True)
    rows = {t.name: t.row_count(as_of).first()[0] for t in (source, target)}
    log.info("row keys with visible cells: %s", rows)
    return rows


def raw_table_backup_restore_job(
    spark: SparkSession, data_dir: str, backup_dir: str | None = None, as_of: int = AS_OF
) -> DataFrame:
    """Move the visible cells of ``raw_cells``, a table of plain bytes, through
    a backup into an empty table; returns what that shows."""
    source = layered_table(spark, data_dir, "raw", "raw_cells", plain_bytes=True)
    target = WideTable.create(spark, f"{scratch_database(spark, 'restored')}.cells", source.policies, plain_bytes=True)
    move_cells(source, target, backup_dir or scratch_path(spark, "raw-backup"), as_of)
    return target.visible(as_of).select(*C.CELL_COLS)


def put_into(spark: SparkSession, name: str, puts: DataFrame, rejected_dir: str) -> None:
    """Write the valid puts into the existing table ``name``; the others go to ``rejected_dir`` with a reason."""
    save_puts(WideTable(spark, name).require(), puts, rejected_dir)


def get_from(spark: SparkSession, name: str, keys: DataFrame, as_of: int) -> DataFrame:
    """Visible cells of ``keys(row_key)`` in the existing table ``name``, in all families, with ``found``."""
    table = WideTable(spark, name).require()
    return C.multi_get(table.stored(), keys, table.policies, as_of, families=())


def named_table_put_get_job(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Put ``favor_puts`` into a named table that holds ``cell_backup``, then
    look the keys of ``lookup_keys`` up in it by its name alone."""
    name = layered_table(spark, data_dir, "named", "cell_backup").name
    put_into(spark, name, favor_puts(spark, data_dir), scratch_path(spark, "rejected-puts"))
    return get_from(spark, name, read_table(spark, data_dir, "lookup_keys"), as_of)


def qualifier_prefix_scan(spark: SparkSession, data_dir: str, prefix: str = "p", as_of: int = AS_OF) -> DataFrame:
    """Visible cells whose qualifier starts with ``prefix``, byte for byte; the prefix reaches the scan."""
    scoped = cell_store(spark, data_dir).where(F.col("qualifier").startswith(prefix))
    return C.visible_cells(scoped, policies(spark, data_dir), as_of).select(*C.CELL_COLS)


def load_visitor_counters(table: WideTable, log_lines: DataFrame, day: str, family: str = "hist") -> None:
    """Add one cell for each visitor of ``day`` to ``table``: ``pv_1d``, the
    visitor's page views, dated at the end of the day.  Loading a day again
    writes the same cells, which then count once."""
    if family not in table.policies:
        raise ValueError(f"column family not declared: {family}")
    visits = parse_access_log(log_lines.where(F.col("file_name").startswith(f"{day}/"))).where("uid <> ''")
    end = F.unix_millis(F.to_timestamp(F.lit(f"{day} 00:00:00+00:00"))) + 86_400_000
    table.append(
        visits.groupBy(F.col("uid").alias("row_key")).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            "row_key", F.lit(family).alias("family"), F.lit("pv_1d").alias("qualifier"), end.alias("ts"), "value"
        )
    )


def visitor_counters_load_job(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Load the page views of each visitor and day of ``access_log`` into a table
    over ``cell_store``, one day at a time; returns every visible cell."""
    lines, table = access_log(spark, data_dir), layered_table(spark, data_dir, "counters")
    for row in lines.select(day_of().alias("day")).distinct().orderBy("day").toLocalIterator():
        load_visitor_counters(table, lines, row["day"])
    return table.visible(as_of).select(*C.CELL_COLS)


# Reference SQL (DuckDB dialect) over the raw tables.
ERASE_USERS_SQL = """
SELECT DISTINCT row_key, family, qualifier, ts, value, seq FROM cell_store
WHERE row_key NOT IN (SELECT row_key FROM lookup_keys WHERE row_key IS NOT NULL)"""

_OLD_STATE = _visible_sql(1750550400000, "(SELECT * FROM cell_store WHERE seq <= (SELECT max(seq) * 9 // 10 FROM cell_store))")
INCREMENTAL_EXPORT_SQL = f"""
SELECT row_key, family, qualifier, ts, value, min(change) AS change FROM (
  SELECT *, 'remove' AS change FROM ({_OLD_STATE} SELECT row_key, family, qualifier, ts, value FROM visible)
  UNION ALL
  SELECT *, 'add' AS change FROM ({_visible_sql()} SELECT row_key, family, qualifier, ts, value FROM visible))
GROUP BY row_key, family, qualifier, ts, value HAVING count(*) = 1"""

RAW_TABLE_RESTORE_SQL = (
    _visible_sql(AS_OF, "(SELECT *, 0 AS seq FROM raw_cells)") + "SELECT row_key, family, qualifier, ts, value FROM visible"
)

NAMED_TABLE_PUT_GET_SQL = PUT_CELLS_SQL + """
, written AS (
  SELECT row_key, family, qualifier, ts, value, 0 AS seq FROM cell_backup
  UNION ALL
  SELECT row_key, family, qualifier, ts, value, row_number() OVER (ORDER BY written_at, put_id) FROM put_cells),
collapsed AS (
  SELECT * FROM written QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) = 1),
visible AS (
  SELECT c.* FROM collapsed c JOIN column_families f USING (family)
  WHERE f.ttl_seconds IS NULL OR c.ts >= 1751328000000 - f.ttl_seconds * 1000
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= f.max_versions),
keys AS (SELECT DISTINCT row_key FROM lookup_keys WHERE row_key IS NOT NULL)
SELECT k.row_key, v.family, v.qualifier, v.ts, v.value, v.qualifier IS NOT NULL AS found
FROM keys k LEFT JOIN visible v USING (row_key)"""

QUALIFIER_PREFIX_SCAN_SQL = _visible_sql() + """
SELECT row_key, family, qualifier, ts, value FROM visible WHERE starts_with(qualifier, 'p')"""

VISITOR_COUNTERS_SQL = _visible_sql(AS_OF, """(
  SELECT row_key, family, qualifier, ts, value, seq FROM cell_store
  UNION ALL
  SELECT f[3], 'hist', 'pv_1d', epoch_ms(strptime(day, '%Y-%m-%d') + INTERVAL 1 DAY), count(*), (SELECT max(seq) + 1 FROM cell_store)
  FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f, substr(file_name, 1, 10) AS day FROM access_log)
  WHERE len(f) >= 3 AND f[3] <> '' GROUP BY f[3], day)""") + "SELECT row_key, family, qualifier, ts, value FROM visible"
