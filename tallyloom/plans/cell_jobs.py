"""Wide-table jobs over ``cell_store`` (stored versions) and ``column_families``
(the family policy).  Read-only analyses read the Parquet directly; jobs that
change a table work on a catalog table (see :mod:`tallyloom.sources.widetable`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import cells as C
from tallyloom.operators import preference_model as PM
from tallyloom.operators.similar import most_similar
from tallyloom.plans import AS_OF
from tallyloom.plans.common import (
    cell_store,
    layered_table,
    policies,
    read_table,
    registered_table,
)
from tallyloom.session import scratch_path
from tallyloom.sources.widetable import BACKUP_SCHEMA
from tallyloom.sources.tables import table_path


def _visible(spark: SparkSession, data_dir: str, as_of: int = AS_OF, families=()) -> DataFrame:
    return C.visible_cells(cell_store(spark, data_dir), policies(spark, data_dir), as_of, families)


def select_family(spark: SparkSession, data_dir: str, families=("favor",)) -> DataFrame:
    """Stored versions of the requested families, all columns, repeats kept."""
    return C.select_family(cell_store(spark, data_dir), families).select(*C.STORED_COLS)


def expire_cells_ttl(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Live stored versions at ``as_of``; repeats kept, versions unresolved."""
    return C.expire_cells(cell_store(spark, data_dir), policies(spark, data_dir), as_of).select(
        *C.STORED_COLS
    )


def latest_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every cell (no TTL)."""
    return C.latest_versions(cell_store(spark, data_dir)).select(*C.STORED_COLS)


def cell_versions_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's ``max_versions`` newest versions (no TTL)."""
    return C.versions_by_policy(cell_store(spark, data_dir), policies(spark, data_dir)).select(
        *C.STORED_COLS
    )


def cells_as_of_time(spark: SparkSession, data_dir: str, at: int = 1748736000000) -> DataFrame:
    """Visible cells as they were at ``at`` (default 2025-06-01 00:00 UTC)."""
    return C.cells_as_of(cell_store(spark, data_dir), policies(spark, data_dir), at)


def wide_table_scan(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``row_key, n_cells, cells``: one record per row with visible cells."""
    return C.cells_to_rows(_visible(spark, data_dir, as_of))


def rows_to_cells(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """The wide rows of :func:`wide_table_scan` flattened to one record per cell."""
    return C.rows_to_cells(wide_table_scan(spark, data_dir, as_of))


def visible_cells(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    return _visible(spark, data_dir, as_of).select(*C.CELL_COLS)


def wide_table_row_count_job(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``row_count`` of the stored table registered in the catalog; a missing
    table is an error."""
    return registered_table(spark, data_dir, "row-count").row_count(as_of)


def approx_row_count(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``row_count`` of keys with a live version, estimated by HyperLogLog++."""
    return C.approx_row_count(cell_store(spark, data_dir), policies(spark, data_dir), as_of)


def expired_row_keys(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``row_key, versions, last_ts`` of keys none of whose versions is live."""
    return C.expired_row_keys(cell_store(spark, data_dir), policies(spark, data_dir), as_of)


def family_stats(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Per declared family: versions, cells, expired, visible, rows, min_ts, max_ts."""
    return C.family_stats(spark, cell_store(spark, data_dir), policies(spark, data_dir), as_of)


def wide_row_sizes(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, order=("favor", "meta", "hist")
) -> DataFrame:
    """``row_key, <family>_cells..., total``; family columns follow ``order``,
    then any other declared family in name order."""
    pol = policies(spark, data_dir)
    families = [f for f in order if f in pol] + sorted(f for f in pol if f not in order)
    return C.wide_row_sizes(C.visible_cells(cell_store(spark, data_dir), pol, as_of), families)


def wide_table_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: str = "uid000000100",
    stop: str = "uid000000200",
    as_of: int = AS_OF,
) -> DataFrame:
    """Visible cells of keys in ``[start, stop)``; the key range reaches the scan."""
    scoped = C.range_scan(cell_store(spark, data_dir), start, stop)
    return C.visible_cells(scoped, policies(spark, data_dir), as_of).select(*C.CELL_COLS)


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that differ between ``cell_backup`` and the newest stored versions, with a status."""
    return C.backup_diff(cell_store(spark, data_dir), read_table(spark, data_dir, "cell_backup"))


def multi_get(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Visible favor cells of the keys in ``lookup_keys``, with ``found``."""
    return C.multi_get(
        cell_store(spark, data_dir),
        read_table(spark, data_dir, "lookup_keys"),
        policies(spark, data_dir),
        as_of,
    )


def preference_report(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``row_key, report``: one preference line per requested key."""
    return C.preference_report(multi_get(spark, data_dir, as_of))


def preference_map_per_user(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``row_key, favors, labels``: each key's visible favor cells as a map."""
    return C.preference_map(_visible(spark, data_dir, as_of, ("favor",)))


def preference_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table ``row_key, label, weight, valid_from, valid_to`` of all
    preferences to ``out_dir``: which weight held from when until when; returns
    it read back."""
    out_dir = out_dir or scratch_path(spark, "preference-history")
    cells = C.select_family(cell_store(spark, data_dir), ("favor",))
    C.preference_history(cells, policies(spark, data_dir)["favor"].ttl_seconds).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def label_popularity(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``label, users, avg_weight, max_weight`` over visible favor cells."""
    return C.label_popularity(_visible(spark, data_dir, as_of, ("favor",)))


def user_top_labels(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``row_key, rank, label, weight``: each key's three largest visible weights."""
    return C.user_top_labels(_visible(spark, data_dir, as_of, ("favor",)))


def label_cooccurrence(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``label_a, label_b, users``: keys holding both labels."""
    return C.label_cooccurrence(_visible(spark, data_dir, as_of, ("favor",)))


def approx_weight_quantiles(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """``label, n, p50, p90``: approximate quantiles of visible favor weights."""
    return C.weight_quantiles(_visible(spark, data_dir, as_of, ("favor",)))


def preference_weight_model(
    spark: SparkSession, data_dir: str, learned_at: int = 1750723200000, as_of: int = AS_OF, shrinkage: float = 5.0
) -> DataFrame:
    """``row_key, label, weight, predicted`` for the preferences of ``taste_store``
    that are visible at ``as_of`` and new since ``learned_at``, predicted by a
    model of those visible at that time."""
    cells, pol = read_table(spark, data_dir, "taste_store"), policies(spark, data_dir)
    known = C.visible_cells(cells.where(F.col("ts") <= learned_at), pol, learned_at, ("favor",))
    now = C.visible_cells(cells, pol, as_of, ("favor",)).where(F.col("ts") > learned_at)
    fresh = now.join(known.select("row_key", "qualifier"), ["row_key", "qualifier"], "left_anti")
    model = PM.fit(PM.training_cells(known), shrinkage, rank=4)
    return model.predict(PM.training_cells(fresh)).select("row_key", "label", "weight", "predicted")


def label_recommendations(spark: SparkSession, data_dir: str, as_of: int = AS_OF, k: int = 5) -> DataFrame:
    """``row_key, rank, label, score``: per user, the ``k`` labels not yet held
    that the fitted preference model rates highest."""
    cells = PM.training_cells(_visible(spark, data_dir, as_of, ("favor",)))
    lam = PM.choose_lambda(cells, F.substring(F.col("row_key"), -1, 1))
    model = PM.fit(cells, lam)
    held = _visible(spark, data_dir, as_of, ("favor",)).select("row_key", F.col("qualifier").alias("label"))
    return PM.recommend(model, held, k)


def similar_users(spark: SparkSession, data_dir: str, as_of: int = AS_OF, k: int = 5) -> DataFrame:
    """``row_key, rank, other, similarity``: the ``k`` users with the most similar visible weights."""
    held = _visible(spark, data_dir, as_of, ("favor",)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return most_similar(held.select("row_key", F.col("qualifier").alias("label"), F.col("value").alias("weight")), k)


def encode_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored cells as raw byte cells."""
    return C.encode_cells(C.latest_versions(cell_store(spark, data_dir)))


def decode_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cells of the ``raw_cells`` dump; values not 8 bytes long are left out."""
    decoded, _ = C.decode_cells(read_table(spark, data_dir, "raw_cells"))
    return decoded


def decode_cell_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode ``raw_cells`` into ``<out_dir>/cells`` and set the rows with a
    bad value aside, with the reason, in ``<out_dir>/rejected``."""
    out_dir = out_dir or scratch_path(spark, "decode-cells")
    decoded, rejected = C.decode_cells(read_table(spark, data_dir, "raw_cells"))
    rejected.write.parquet(f"{out_dir}/rejected")
    decoded.write.parquet(f"{out_dir}/cells")
    return spark.read.parquet(f"{out_dir}/cells")


def wide_table_export_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: int = AS_OF
) -> DataFrame:
    """Back up the visible cells of the stored table into ``out_dir``
    (partitioned by family); returns the backup read back."""
    out_dir = out_dir or scratch_path(spark, "export")
    table = registered_table(spark, data_dir, "export")
    table.export(out_dir, as_of)
    return spark.read.schema(BACKUP_SCHEMA).parquet(out_dir).select(*C.CELL_COLS)


def wide_table_import_job(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Merge ``cell_backup`` into a table over the stored one; returns the
    visible cells afterwards.  Both are only read."""
    table = layered_table(spark, data_dir, "import")
    table.import_backup(table_path(data_dir, "cell_backup"))
    return table.visible(as_of).select(*C.CELL_COLS)


def wide_table_compaction(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Compact a table over the stored one to its visible versions; returns the
    table afterwards, ``seq`` included."""
    table = layered_table(spark, data_dir, "compaction")
    table.compact(as_of)
    return table.stored()


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# raw ``cell_store`` and ``column_families`` tables at as_of 1751328000000.
def _visible_sql(as_of: int = AS_OF, source: str = "cell_store") -> str:
    return f"""
WITH collapsed AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) = 1),
live AS (
  SELECT c.*, f.max_versions FROM collapsed c JOIN column_families f USING (family)
  WHERE f.ttl_seconds IS NULL OR c.ts >= {as_of} - f.ttl_seconds * 1000),
visible AS (
  SELECT row_key, family, qualifier, ts, value, seq FROM live
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= max_versions)
"""


VISIBLE_SQL = _visible_sql()

SELECT_FAMILY_SQL = "SELECT * FROM cell_store WHERE family IN ('favor')"

EXPIRE_CELLS_TTL_SQL = """
SELECT c.row_key, c.family, c.qualifier, c.ts, c.value, c.seq
FROM cell_store c JOIN column_families f USING (family)
WHERE f.ttl_seconds IS NULL OR c.ts >= 1751328000000 - f.ttl_seconds * 1000"""

LATEST_CELL_VERSIONS_SQL = """
SELECT * FROM cell_store
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) = 1"""

CELL_VERSIONS_BY_POLICY_SQL = """
WITH collapsed AS (
  SELECT * FROM cell_store
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) = 1)
SELECT c.row_key, c.family, c.qualifier, c.ts, c.value, c.seq
FROM collapsed c JOIN column_families f USING (family)
QUALIFY row_number() OVER (PARTITION BY c.row_key, c.family, c.qualifier ORDER BY c.ts DESC) <= f.max_versions"""

CELLS_AS_OF_TIME_SQL = _visible_sql(1748736000000, "(SELECT * FROM cell_store WHERE ts <= 1748736000000)") + """
SELECT row_key, family, qualifier, ts, value FROM visible"""

ROWS_TO_CELLS_SQL = VISIBLE_SQL + "SELECT row_key, family, qualifier, ts, value FROM visible"

WIDE_TABLE_EXPORT_SQL = ROWS_TO_CELLS_SQL

WIDE_TABLE_ROW_COUNT_SQL = """
SELECT count(DISTINCT c.row_key) AS row_count
FROM cell_store c JOIN column_families f USING (family)
WHERE f.ttl_seconds IS NULL OR c.ts >= 1751328000000 - f.ttl_seconds * 1000"""

EXPIRED_ROW_KEYS_SQL = """
SELECT row_key, count(*) AS versions, max(ts) AS last_ts
FROM (SELECT DISTINCT c.row_key, c.family, c.qualifier, c.ts, c.seq,
             (f.ttl_seconds IS NULL OR c.ts >= 1751328000000 - f.ttl_seconds * 1000) AS live
      FROM cell_store c JOIN column_families f USING (family))
GROUP BY row_key HAVING NOT bool_or(live)"""

FAMILY_STATS_SQL = VISIBLE_SQL + """
, stored AS (SELECT DISTINCT row_key, family, qualifier, ts, seq FROM cell_store),
base AS (
  SELECT s.family, count(*) AS versions, count(DISTINCT (s.row_key, s.qualifier)) AS cells,
         count(*) FILTER (WHERE f.ttl_seconds IS NOT NULL
                          AND s.ts < 1751328000000 - f.ttl_seconds * 1000) AS expired,
         min(s.ts) AS min_ts, max(s.ts) AS max_ts
  FROM stored s JOIN column_families f USING (family) GROUP BY s.family),
vis AS (SELECT family, count(*) AS visible, count(DISTINCT row_key) AS rows FROM visible GROUP BY family)
SELECT f.family, coalesce(b.versions, 0) AS versions, coalesce(b.cells, 0) AS cells,
       coalesce(b.expired, 0) AS expired, coalesce(v.visible, 0) AS visible, coalesce(v.rows, 0) AS rows,
       b.min_ts, b.max_ts
FROM column_families f LEFT JOIN base b USING (family) LEFT JOIN vis v USING (family)"""

WIDE_ROW_SIZES_SQL = VISIBLE_SQL + """
SELECT row_key, count(*) FILTER (WHERE family = 'favor') AS favor_cells,
       count(*) FILTER (WHERE family = 'meta') AS meta_cells,
       count(*) FILTER (WHERE family = 'hist') AS hist_cells, count(*) AS total
FROM visible GROUP BY row_key"""

WIDE_TABLE_RANGE_SCAN_SQL = VISIBLE_SQL + """
SELECT row_key, family, qualifier, ts, value FROM visible
WHERE row_key >= 'uid000000100' AND row_key < 'uid000000200'"""

BACKUP_DIFF_SQL = """
WITH t AS (
  SELECT row_key, family, qualifier, ts AS table_ts, value AS t_value FROM cell_store
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) = 1),
b AS (SELECT DISTINCT row_key, family, qualifier, ts AS backup_ts, value AS b_value FROM cell_backup),
j AS (
  SELECT coalesce(b.row_key, t.row_key) AS row_key, coalesce(b.family, t.family) AS family,
         coalesce(b.qualifier, t.qualifier) AS qualifier, b.backup_ts, t.table_ts,
         CASE WHEN t.table_ts IS NULL THEN 'only_backup'
              WHEN b.backup_ts IS NULL THEN 'only_table'
              WHEN b.backup_ts > t.table_ts THEN 'newer_in_backup'
              WHEN b.backup_ts < t.table_ts THEN 'newer_in_table'
              WHEN b.b_value IS DISTINCT FROM t.t_value
                   AND NOT (isnan(b.b_value) AND isnan(t.t_value)) THEN 'value_differs' END AS status
  FROM b FULL OUTER JOIN t ON b.row_key = t.row_key AND b.family = t.family AND b.qualifier = t.qualifier)
SELECT row_key, family, qualifier, status, backup_ts, table_ts FROM j WHERE status IS NOT NULL"""

MULTI_GET_SQL = VISIBLE_SQL + """
, keys AS (SELECT DISTINCT row_key FROM lookup_keys WHERE row_key IS NOT NULL)
SELECT k.row_key, v.family, v.qualifier, v.ts, v.value, v.qualifier IS NOT NULL AS found
FROM keys k LEFT JOIN (SELECT * FROM visible WHERE family = 'favor') v USING (row_key)"""

PREFERENCE_REPORT_SQL = VISIBLE_SQL + """
, keys AS (SELECT DISTINCT row_key FROM lookup_keys WHERE row_key IS NOT NULL),
fav AS (SELECT * FROM visible WHERE family = 'favor')
SELECT k.row_key,
       CASE WHEN count(f.qualifier) > 0
            THEN printf('uid [%s] 的偏好信息 {%s}', k.row_key,
                        string_agg(f.qualifier || ':' || coalesce(CAST(f.value AS VARCHAR), 'null'), ','
                                   ORDER BY f.qualifier))
            ELSE printf('uid[%s]不存在', k.row_key) END AS report
FROM keys k LEFT JOIN fav f USING (row_key) GROUP BY k.row_key"""

LABEL_POPULARITY_SQL = VISIBLE_SQL + """
SELECT qualifier AS label, count(DISTINCT row_key) AS users, avg(value) AS avg_weight,
       max(value) AS max_weight
FROM visible WHERE family = 'favor' GROUP BY qualifier"""

USER_TOP_LABELS_SQL = VISIBLE_SQL + """
SELECT row_key, CAST(rank AS INTEGER) AS rank, label, weight FROM (
  SELECT row_key, qualifier AS label, value AS weight,
         row_number() OVER (PARTITION BY row_key ORDER BY value DESC, qualifier ASC) AS rank
  FROM visible WHERE family = 'favor' AND value IS NOT NULL) WHERE rank <= 3"""

LABEL_COOCCURRENCE_SQL = VISIBLE_SQL + """
, held AS (SELECT DISTINCT row_key, qualifier FROM visible WHERE family = 'favor')
SELECT a.qualifier AS label_a, b.qualifier AS label_b, count(*) AS users
FROM held a JOIN held b ON a.row_key = b.row_key AND a.qualifier < b.qualifier
GROUP BY a.qualifier, b.qualifier"""

DECODE_CELL_TABLE_SQL = """
SELECT CAST(row_key AS VARCHAR) AS row_key, family, CAST(qualifier AS VARCHAR) AS qualifier, ts,
       value AS value_bytes
FROM raw_cells WHERE octet_length(value) = 8"""

WIDE_TABLE_IMPORT_SQL = _visible_sql(
    AS_OF,
    "(SELECT row_key, family, qualifier, ts, value, seq FROM cell_store UNION ALL "
    "SELECT row_key, family, qualifier, ts, value, (SELECT max(seq) + 1 FROM cell_store) FROM cell_backup)",
) + "SELECT row_key, family, qualifier, ts, value FROM visible"

WIDE_TABLE_COMPACTION_SQL = VISIBLE_SQL + "SELECT * FROM visible"

PREFERENCE_HISTORY_SQL = """
WITH once AS (
  SELECT * FROM cell_store WHERE family = 'favor'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier, ts ORDER BY seq DESC) = 1),
held AS (
  SELECT row_key, qualifier, value, ts, least(lead(ts) OVER cell, ts + (SELECT ttl_seconds * 1000 + 1 FROM column_families WHERE family = 'favor')) AS until
  FROM once WINDOW cell AS (PARTITION BY row_key, qualifier ORDER BY ts)),
marked AS (
  SELECT *, CASE WHEN lag(until) OVER cell = ts AND lag(value) OVER cell IS NOT DISTINCT FROM value THEN 0 ELSE 1 END AS opens
  FROM held WINDOW cell AS (PARTITION BY row_key, qualifier ORDER BY ts)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY row_key, qualifier ORDER BY ts) AS number FROM marked)
SELECT row_key, qualifier AS label, first(value ORDER BY ts) AS weight, min(ts) AS valid_from, max(until) AS valid_to
FROM numbered GROUP BY row_key, qualifier, number"""
