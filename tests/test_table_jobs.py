"""Jobs on whole wide tables: reference SQL, laws and interrupted runs."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, rows_of
from tallyloom.operators import cells as C
from tallyloom.plans import AS_OF
from tallyloom.plans import cell_jobs as CJ
from tallyloom.plans import table_jobs as TB
from tallyloom.plans.common import layered_table, policies, scratch_database
from tallyloom.plans.put_jobs import favor_puts, save_puts
from tallyloom.sources.tables import FamilyPolicy
from tallyloom.sources.widetable import TableMissing, WideTable

TABLES = ["cell_store", "column_families", "lookup_keys", "raw_cells", "cell_backup", "favor_puts", "access_log"]
CASES = [
    (TB.erase_users_job, TB.ERASE_USERS_SQL),
    (TB.incremental_export_job, TB.INCREMENTAL_EXPORT_SQL),
    (TB.raw_table_backup_restore_job, TB.RAW_TABLE_RESTORE_SQL),
    (TB.named_table_put_get_job, TB.NAMED_TABLE_PUT_GET_SQL),
    (TB.qualifier_prefix_scan, TB.QUALIFIER_PREFIX_SCAN_SQL),
    (TB.visitor_counters_load_job, TB.VISITOR_COUNTERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_against_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), sql, data_dir, TABLES)


def test_old_backup_with_changes_is_the_new_backup(spark, sf_dir):
    cells, pol = spark.read.parquet(f"{sf_dir}/cell_store.parquet"), policies(spark, sf_dir)
    top = cells.agg(F.max("seq")).first()[0] * 9 // 10
    old = C.visible_cells(cells.where(F.col("seq") <= top), pol, 1750550400000).select(*C.CELL_COLS)
    changes = TB.incremental_export_job(spark, sf_dir)
    assert rows_of(C.with_changes(old, changes)) == rows_of(CJ.visible_cells(spark, sf_dir))


@pytest.fixture
def small(spark, tmp_path):
    """A table of three keys over a folder of older versions."""
    old = [("a", "favor", "x", 10, 1.0, 0), ("a", "hist", "y", 10, 2.0, 1), ("b", "favor", "x", 10, 3.0, 2), ("b", "favor", "x", 10, 3.0, 2)]
    spark.createDataFrame(old, "row_key string, family string, qualifier string, ts long, value double, seq long").write.parquet(f"{tmp_path}/old")
    pol = {f: FamilyPolicy(f, None, 1) for f in ("favor", "hist")}
    table = WideTable.over(spark, f"{scratch_database(spark, 'small')}.cells", f"{tmp_path}/old", pol)
    table.append(spark.createDataFrame([("a", "favor", "x", 10, 5.0), ("c", "favor", "z", 11, 6.0)], "row_key string, family string, qualifier string, ts long, value double"))
    return table


def test_writes_go_to_own_files_and_win(spark, small):
    assert spark.table(small.name).count() == 2
    seen = {(r["row_key"], r["family"]): r["value"] for r in small.visible(20).collect()}
    assert seen == {("a", "favor"): 5.0, ("a", "hist"): 2.0, ("b", "favor"): 3.0, ("c", "favor"): 6.0}


def test_a_put_writes_its_own_cells_only(spark, sf_dir):
    table = layered_table(spark, sf_dir, "own_cells")
    save_puts(table, favor_puts(spark, sf_dir))
    assert 0 < spark.table(table.name).count() <= TB.favor_puts(spark, sf_dir).select(F.explode("favors")).count()


@pytest.mark.parametrize("failing", ["write", "first rename", "second rename", "nothing"])
def test_erase_survives_a_failure_at_any_step(spark, small, tmp_path, monkeypatch, failing):
    keys = spark.createDataFrame([("a",), ("a",), ("A",), (None,), ("nobody",)], "row_key string")
    calls = {"first rename": 0, "second rename": 1}

    def fail(*_, **__):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        if failing == "write":
            patch.setattr(WideTable, "_in_table_order", fail)
        elif failing in calls:
            rename, done = WideTable._rename, []
            patch.setattr(WideTable, "_rename", lambda *a: fail() if len(done) == calls[failing] else (done.append(1), rename(*a)))
        if failing == "nothing":
            small.erase(keys, f"{tmp_path}/record")
        else:
            with pytest.raises(OSError):
                small.erase(keys, f"{tmp_path}/record")
    left = {r["row_key"] for r in small.stored().collect()}
    assert left == ({"a", "b", "c"} if failing in ("write", "first rename") else {"b", "c"})
    small.erase(keys, f"{tmp_path}/again")
    files = spark.table(small.name)
    assert {r["row_key"] for r in files.collect()} == {"b", "c"} == {r["row_key"] for r in small.stored().collect()}
    record = {r["row_key"]: r["versions"] for r in spark.read.parquet(f"{tmp_path}/record").collect()}
    assert record == {"a": 3, "A": 0, "nobody": 0}


def test_backup_is_used_up_only_after_success(spark, small, tmp_path):
    db = scratch_database(spark, "targets")
    lacking = WideTable.create(spark, f"{db}.lacking", {"favor": FamilyPolicy("favor", None, 1)})
    with pytest.raises(Exception, match="not declared"):
        TB.move_cells(small, lacking, f"{tmp_path}/kept", 20)
    assert spark.read.parquet(f"{tmp_path}/kept").count() == 4 and lacking.stored().count() == 0
    with pytest.raises(TableMissing):
        TB.move_cells(small, WideTable(spark, f"{db}.missing"), f"{tmp_path}/none", 20)
    full = WideTable.create(spark, f"{db}.full", small.policies)
    assert TB.move_cells(small, full, f"{tmp_path}/used", 20) == {small.name: 3, full.name: 3}
    assert [f for f in os.listdir(f"{tmp_path}/used") if not f.startswith(".")] == []
    with pytest.raises(ValueError, match="made in this run"):
        full.import_backup(f"{tmp_path}/kept", use_up=True)


def test_loading_a_day_again_changes_nothing(spark, small):
    lines = spark.createDataFrame([("2025-06-01/00.txt", "t\ti\tu"), ("2025-06-01/01.txt", "t\ti\tu"), ("2025-06-02/00.txt", "t\ti\tu")], "file_name string, line string")
    TB.load_visitor_counters(small, lines, "2025-06-01")
    once = rows_of(small.visible(20).select(*C.CELL_COLS))
    TB.load_visitor_counters(small, lines, "2025-06-01")
    assert rows_of(small.visible(20).select(*C.CELL_COLS)) == once and ("u", "hist", "pv_1d", 1748822400000, 2.0) in once


def test_lookup_ranks_the_stored_cells_once(spark, sf_dir):
    plan = CJ.multi_get(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bWindow \[", plan)) == 1
