"""Wide-table jobs against reference SQL, and cell-rule edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import cells as C
from tallyloom.plans import cell_jobs as CJ
from tallyloom.sources.tables import FamilyPolicy
from comparing import assert_same, duck_rows, rows_of

TABLES = ["cell_store", "column_families", "cell_backup", "lookup_keys", "raw_cells"]

CASES = [
    ("select_family", CJ.select_family, CJ.SELECT_FAMILY_SQL),
    ("expire_cells_ttl", CJ.expire_cells_ttl, CJ.EXPIRE_CELLS_TTL_SQL),
    ("latest_cell_versions", CJ.latest_cell_versions, CJ.LATEST_CELL_VERSIONS_SQL),
    ("cell_versions_by_policy", CJ.cell_versions_by_policy, CJ.CELL_VERSIONS_BY_POLICY_SQL),
    ("cells_as_of_time", CJ.cells_as_of_time, CJ.CELLS_AS_OF_TIME_SQL),
    ("rows_to_cells", CJ.rows_to_cells, CJ.ROWS_TO_CELLS_SQL),
    ("wide_table_row_count_job", CJ.wide_table_row_count_job, CJ.WIDE_TABLE_ROW_COUNT_SQL),
    ("expired_row_keys", CJ.expired_row_keys, CJ.EXPIRED_ROW_KEYS_SQL),
    ("family_stats", CJ.family_stats, CJ.FAMILY_STATS_SQL),
    ("wide_row_sizes", CJ.wide_row_sizes, CJ.WIDE_ROW_SIZES_SQL),
    ("wide_table_range_scan", CJ.wide_table_range_scan, CJ.WIDE_TABLE_RANGE_SCAN_SQL),
    ("backup_diff", CJ.backup_diff, CJ.BACKUP_DIFF_SQL),
    ("multi_get", CJ.multi_get, CJ.MULTI_GET_SQL),
    ("preference_report", CJ.preference_report, CJ.PREFERENCE_REPORT_SQL),
    ("label_popularity", CJ.label_popularity, CJ.LABEL_POPULARITY_SQL),
    ("user_top_labels", CJ.user_top_labels, CJ.USER_TOP_LABELS_SQL),
    ("label_cooccurrence", CJ.label_cooccurrence, CJ.LABEL_COOCCURRENCE_SQL),
    ("wide_table_export_job", CJ.wide_table_export_job, CJ.WIDE_TABLE_EXPORT_SQL),
    ("wide_table_import_job", CJ.wide_table_import_job, CJ.WIDE_TABLE_IMPORT_SQL),
    ("wide_table_compaction", CJ.wide_table_compaction, CJ.WIDE_TABLE_COMPACTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir, TABLES)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd, TABLES)


def test_wide_table_scan_rows(spark, sf_dir):
    sql = CJ.VISIBLE_SQL + """
    SELECT row_key, count(*) AS n_cells,
           list(struct_pack(family, qualifier, ts, value) ORDER BY family, qualifier, ts DESC) AS cells
    FROM visible GROUP BY row_key"""
    assert_same(CJ.wide_table_scan(spark, sf_dir), sql, sf_dir, TABLES)


def test_preference_map(spark, sf_dir):
    got = CJ.preference_map_per_user(spark, sf_dir).select(
        "row_key", F.array_sort(F.map_entries("favors")).alias("e"), "labels"
    )
    sql = CJ.VISIBLE_SQL + """
    SELECT row_key, list(struct_pack(k := qualifier, v := value) ORDER BY qualifier) AS e, count(*) AS labels
    FROM visible WHERE family = 'favor' GROUP BY row_key"""
    assert_same(got, sql, sf_dir, TABLES)


def test_quantiles_within_rank_error(spark, sf_dir):
    got = {r["label"]: r for r in CJ.approx_weight_quantiles(spark, sf_dir).collect()}
    sql = CJ.VISIBLE_SQL + """
    SELECT qualifier, list(value ORDER BY value) FROM visible
    WHERE family = 'favor' AND value IS NOT NULL AND NOT isnan(value) GROUP BY qualifier"""
    want = duck_rows(sql, sf_dir, TABLES)
    assert len(got) == len(want)
    for label, values in want:
        n = len(values)
        r = got[label]
        assert r["n"] == n
        for q, key in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[key]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_row_count(spark, sf_dir):
    exact = CJ.wide_table_row_count_job(spark, sf_dir).first()[0]
    est = CJ.approx_row_count(spark, sf_dir).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_encode_decode_round_trip(spark, sf_dir):
    enc = CJ.encode_cell_table(spark, sf_dir)
    decoded, rejected = C.decode_cells(enc.where(F.col("value").isNotNull()))
    assert rejected.count() == 0
    back = rows_of(decoded)
    latest = rows_of(CJ.latest_cell_versions(spark, sf_dir).where("value IS NOT NULL").drop("seq"))
    assert back == latest


def test_known_double_bytes(spark):
    df = spark.createDataFrame(
        [(3.5,), (8.43,), (-0.0,), (float("nan"),), (float("inf"),), (5e-324,), (None,)], "v double"
    )
    out = df.select(F.hex(C.double_to_bytes("v")).alias("h")).collect()
    assert [r["h"] for r in out] == [
        "400C000000000000", "4020DC28F5C28F5C", "8000000000000000", "7FF8000000000000",
        "7FF0000000000000", "0000000000000001", None,
    ]
    raw = df.select(
        F.lit(b"k").alias("row_key"), F.lit("favor").alias("family"), F.lit(b"q").alias("qualifier"),
        F.lit(1).cast("bigint").alias("ts"), C.double_to_bytes("v").alias("value"),
    )
    decoded, rejected = C.decode_cells(raw)
    vals = [r["value"] for r in decoded.collect()]
    assert vals[:3] == [3.5, 8.43, 0.0] and math.copysign(1, vals[2]) == -1
    assert math.isnan(vals[3]) and vals[4] == math.inf and vals[5] == 5e-324
    assert rejected.count() == 1


def test_decode_rejects_short_values(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/raw_cells.parquet")
    decoded, rejected = C.decode_cells(raw)
    n_bad = raw.where(F.octet_length("value") != 8).count()
    assert rejected.count() == n_bad and decoded.count() + n_bad == raw.count()
    keys = raw.where(F.octet_length("value") == 8).select(F.make_valid_utf8(F.col("row_key").cast("string")))
    assert sorted(r[0] for r in keys.collect()) == sorted(r["row_key"] for r in decoded.collect())


POL = {"favor": FamilyPolicy("favor", 2_160_000, 1), "hist": FamilyPolicy("hist", None, 2)}


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts bigint, value double, seq bigint")


def test_version_rules(spark):
    T = 1_000_000_000_000
    cells = _cells(spark, [
        ("u1", "favor", "a", T, 1.0, 1),
        ("u1", "favor", "a", T, 2.0, 2),        # same ts, later write wins
        ("u1", "favor", "a", T - 1, 9.0, 3),    # older ts loses even if written later
        ("u1", "hist", "h", T - 5, 1.0, 1),
        ("u1", "hist", "h", T - 4, 2.0, 2),
        ("u1", "hist", "h", T - 3, 3.0, 3),
        ("u1", "hist", "h", T - 3, 3.0, 3),     # identical copy
        ("u2", "favor", "b", T - 2_160_000_001, 5.0, 1),  # expired by one ms
        ("u3", "favor", "c", T - 2_160_000_000, 6.0, 1),  # boundary is live
    ])
    vis = rows_of(C.visible_cells(cells, POL, T).select(*C.CELL_COLS))
    assert vis == sorted([
        ("u1", "favor", "a", T, 2.0), ("u1", "hist", "h", T - 3, 3.0), ("u1", "hist", "h", T - 4, 2.0),
        ("u3", "favor", "c", T - 2_160_000_000, 6.0),
    ], key=repr)
    assert C.row_count(cells, POL, T).first()[0] == 2
    assert rows_of(C.expired_row_keys(cells, POL, T)) == [("u2", 1, T - 2_160_000_001)]


def test_undeclared_family_fails(spark):
    cells = _cells(spark, [("u1", "nope", "a", 1, 1.0, 1)])
    with pytest.raises(Exception, match="not declared"):
        C.expire_cells(cells, POL, 10).collect()


def test_expiry_reaches_scan(spark, sf_dir):
    plan = CJ.visible_cells(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan or "GreaterThanOrEqual(ts" in plan
    assert "WindowGroupLimit" in plan


def test_decode_job_sets_rows_aside(spark, sf_dir, tmp_path):
    out = str(tmp_path / "decoded")
    cells = CJ.decode_cell_table_job(spark, sf_dir, out)
    rejected = spark.read.parquet(f"{out}/rejected")
    raw = spark.read.parquet(f"{sf_dir}/raw_cells.parquet")
    assert cells.count() + rejected.count() == raw.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rows_of(cells) == rows_of(CJ.decode_cell_table(spark, sf_dir))
