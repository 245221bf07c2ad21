"""Preference puts: validation, conversion, save, rebuild and lookup report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import cells as C
from tallyloom.operators import puts as P
from tallyloom.plans import put_jobs as PJ
from tallyloom.plans.common import scratch_database
from tallyloom.sources.tables import FamilyPolicy
from tallyloom.sources.widetable import TableMissing, WideTable
from comparing import assert_same, rows_of

TABLES = ["favor_puts", "cell_store", "column_families", "lookup_keys"]

CASES = [
    ("preferences_to_cells", PJ.preferences_to_cells, PJ.PREFERENCES_TO_CELLS_SQL),
    ("rejected_favor_puts", PJ.rejected_favor_puts, PJ.REJECTED_FAVOR_PUTS_SQL),
    ("preference_save_job", PJ.preference_save_job, PJ.PREFERENCE_SAVE_SQL),
    ("wide_table_rebuild", PJ.wide_table_rebuild, PJ.WIDE_TABLE_REBUILD_SQL),
    ("preference_lookup_report_job", PJ.preference_lookup_report_job, PJ.PREFERENCE_LOOKUP_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir, TABLES)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd, TABLES)


PUT_SCHEMA = "put_id bigint, uid string, favors array<struct<label:string,weight:double>>, written_at timestamp_ntz"
T0 = dt.datetime(2025, 6, 1, 0, 0, 0)
T_MS = 1748736000000
FAVOR = {"favor": FamilyPolicy("favor", 2_160_000, 1)}

# Made-up users: one repeats a label, one has a single weight, one has labels that differ in case and an empty one.
SAMPLE = [
    ("ana", [("tea", 2.5), ("chess", 7.0), ("tea", 4.25)]),
    ("bo", [("rivers", 0.5)]),
    ("cy", [("maps", 10.0), ("chess", 7.0), ("", 1.0), ("Chess", 3.125)]),
]


def _puts(spark, rows):
    return spark.createDataFrame(rows, PUT_SCHEMA)


def _sample_table(spark):
    db = scratch_database(spark, "sample")
    puts = _puts(spark, [(i, u, f, T0) for i, (u, f) in enumerate(SAMPLE)])
    return PJ.rebuild_from_puts(spark, f"{db}.prefs", FAVOR, puts)


def _report(spark, table, keys, as_of):
    kdf = spark.createDataFrame([(k,) for k in keys], "row_key string")
    return {r["row_key"]: r["report"] for r in C.preference_report(
        C.multi_get(table.stored(), kdf, table.policies, as_of)).collect()}


def test_sample_report(spark):
    table = _sample_table(spark)
    assert _report(spark, table, ["cy", "ana", "dee", "ana"], T_MS) == {
        "ana": "uid [ana] 的偏好信息 {chess:7.0,tea:4.25}",
        "cy": "uid [cy] 的偏好信息 {:1.0,Chess:3.125,chess:7.0,maps:10.0}",
        "dee": "uid[dee]不存在",
    }


@pytest.mark.parametrize("delta,expected", [(1, "9.75"), (0, "9.75"), (-1, "4.25")])
def test_later_write_and_ties(spark, delta, expected):
    table = _sample_table(spark)
    put = _puts(spark, [(100, "ana", [("tea", 9.75)], T0 + dt.timedelta(milliseconds=delta))])
    PJ.save_puts(table, put)
    assert _report(spark, table, ["ana"], T_MS + 10_000)["ana"].endswith("{chess:7.0,tea:%s}" % expected)


def test_long_list_converts_in_one_pass(spark):
    favors = [(f"label{i % 8000:05d}", float(i)) for i in range(16_000)]
    found = P.preferences_to_cells(_puts(spark, [(1, "u", favors, T0)])).agg(F.count("value"), F.min("value")).first()
    assert tuple(found) == (8000, 8000.0)


class _Stopped(Exception):
    pass


@pytest.mark.parametrize("step", range(4))
def test_stopped_compaction_loses_nothing(spark, step, monkeypatch):
    table = _sample_table(spark)
    PJ.save_puts(table, _puts(spark, [(100, "ana", [("tea", 9.75)], T0)]))
    before = rows_of(table.visible(T_MS))
    rename, calls = WideTable._rename, []

    def stopping(self, old, new):
        calls.append(old)
        if len(calls) == step:
            raise _Stopped
        rename(self, old, new)

    with monkeypatch.context() as m:
        m.setattr(WideTable, "_rename", stopping)
        if step in (1, 2):
            with pytest.raises(_Stopped):
                table.compact(T_MS)
        else:
            table.compact(T_MS)
    again = WideTable(spark, table.name)
    assert rows_of(again.visible(T_MS)) == before
    again.compact(T_MS)
    assert rows_of(again.visible(T_MS)) == before and again.stored().count() == len(before)


def test_ttl_boundary(spark):
    table = _sample_table(spark)
    assert table.row_count(T_MS + 2_160_000_000).first()[0] == 3
    assert table.row_count(T_MS + 2_160_000_001).first()[0] == 0


def test_export_import_round_trip(spark, tmp_path):
    table = _sample_table(spark)
    path = str(tmp_path / "backup")
    table.export(path, T_MS)
    db = scratch_database(spark, "restore")
    other = WideTable.create(spark, f"{db}.prefs", FAVOR)
    other.import_backup(path)
    other.import_backup(path)
    assert rows_of(other.visible(T_MS).select(*C.CELL_COLS)) == rows_of(table.visible(T_MS).select(*C.CELL_COLS))
    assert spark.read.parquet(path).count() == 7


def test_undeclared_family_and_missing_table(spark):
    table = _sample_table(spark)
    bad = spark.createDataFrame([("u", "nope", "q", 1, 1.0)], "row_key string, family string, qualifier string, ts bigint, value double")
    before = table.stored().count()
    with pytest.raises(Exception, match="not declared"):
        table.append(bad)
    assert table.stored().count() == before
    with pytest.raises(TableMissing):
        WideTable(spark, "default.no_such_table").stored()


def test_last_label_wins_and_rejects(spark):
    puts = _puts(spark, [
        (1, "u1", [("a", 1.0), ("b", 2.0), ("a", 3.0)], T0),
        (1, "u1", [("a", 1.0), ("b", 2.0), ("a", 3.0)], T0),
        (2, None, [("a", 1.0)], T0),
        (3, "u3", None, T0),
        (4, "u4", [("a", None)], T0),
        (5, "u5", [(None, 1.0)], T0),
        (6, "u6", [], T0),
    ])
    cells = rows_of(P.preferences_to_cells(puts).select("put_id", "qualifier", "value"))
    assert cells == [(1, "a", 3.0), (1, "b", 2.0)]
    rej = rows_of(P.rejected_puts(puts).select("put_id", "reason"))
    assert rej == [(2, "null_uid"), (3, "null_favors"), (4, "null_weight"), (5, "null_label")]


def test_rebuild_with_no_puts_is_empty(spark):
    db = scratch_database(spark, "empty")
    table = PJ.rebuild_from_puts(spark, f"{db}.prefs", FAVOR, _puts(spark, []))
    assert table.visible(T_MS).count() == 0


def test_import_undeclared_family_writes_nothing(spark, tmp_path):
    table = _sample_table(spark)
    path = str(tmp_path / "foreign")
    spark.createDataFrame([("u9", "q", 1, 1.0, "other")],
                          "row_key string, qualifier string, ts bigint, value double, family string").write.partitionBy(
        "family").parquet(path)
    before = rows_of(table.stored())
    with pytest.raises(Exception, match="not declared"):
        table.import_backup(path)
    assert rows_of(table.stored()) == before


def test_empty_export_then_import(spark, tmp_path):
    db = scratch_database(spark, "empty_export")
    empty = WideTable.create(spark, f"{db}.prefs", FAVOR)
    path = str(tmp_path / "empty_backup")
    empty.export(path, T_MS)
    table = _sample_table(spark)
    before = rows_of(table.visible(T_MS))
    table.import_backup(path)
    assert rows_of(table.visible(T_MS)) == before


def test_export_files_sorted_within_family(spark, tmp_path):
    table = _sample_table(spark)
    path = str(tmp_path / "sorted_backup")
    table.export(path, T_MS)
    df = spark.read.schema("row_key string, qualifier string, ts bigint, value double, family string").parquet(path)
    rows = df.select(F.input_file_name().alias("f"), "row_key", "qualifier").collect()
    files = {}
    for r in rows:
        files.setdefault(r["f"], []).append((r["row_key"].encode(), r["qualifier"].encode()))
    for keys in files.values():
        assert keys == sorted(keys)
    ranges = sorted((min(k), max(k)) for k in files.values())
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_append_to_registered_table_keeps_columns(spark, sf_dir, tmp_path):
    # A copy of the stored versions in their own (unpartitioned) column order.
    path = str(tmp_path / "cells")
    spark.read.parquet(f"{sf_dir}/cell_store.parquet").write.parquet(path)
    db = scratch_database(spark, "registered")
    pol = {"favor": FamilyPolicy("favor", 2_160_000, 1), "meta": FamilyPolicy("meta", None, 1),
           "hist": FamilyPolicy("hist", 7_776_000, 3)}
    table = WideTable.register(spark, f"{db}.cells", path, pol)
    put = _puts(spark, [(1, "uidNEW", [("jazz", 2.5)], T0)])
    PJ.save_puts(table, put)
    got = table.stored().where(F.col("row_key") == "uidNEW").select("family", "qualifier", "value").collect()
    assert [tuple(r) for r in got] == [("favor", "jazz", 2.5)]
