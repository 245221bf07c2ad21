"""Streaming jobs on small hand-made inputs: results after a stop and restart
equal the batch results."""

from __future__ import annotations

from tallyloom.operators import text as X
from tallyloom.operators import traffic as T
from tallyloom.streaming import jobs as S
from comparing import rows_of

SCHEMA = "line_id bigint, file_name string, line string"


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)


def test_word_count_survives_restart(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    first = [(0, "f.txt", "the cat the"), (1, "f.txt", ""), (2, "f.txt", "   ")]
    second = [(3, "g.txt", "﻿the  dog"), (4, "g.txt", "a,b 游戏")]
    _write(spark, first, f"{src}/a")
    S.start_word_count(spark, f"{src}/*", ck, out).awaitTermination()
    _write(spark, second, f"{src}/b")
    S.start_word_count(spark, f"{src}/*", ck, out).awaitTermination()
    S.start_word_count(spark, f"{src}/*", ck, out).awaitTermination()
    batch = X.word_count(spark.createDataFrame(first + second, SCHEMA))
    assert rows_of(S.read_word_count(spark, out)) == rows_of(batch)


def test_file_traffic_survives_restart(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    # Made-up log lines for the test.
    first = [(0, "2025-06-01/07.txt", "t\t1.1.1.1\tu1"), (1, "2025-06-01/07.txt", "t\t1.1.1.1\tu2"),
             (2, "2025-06-01/08.txt", "bad line")]
    second = [(3, "2025-06-01/07.txt", "t\t1.1.1.1\tu1"), (4, "2025-06-01/07.txt", "t\t2.2.2.2\tu1\tx"),
              (5, "2025-06-02/00.txt", "t\t\t")]
    _write(spark, first, f"{src}/a")
    S.start_file_traffic(spark, f"{src}/*", ck, out).awaitTermination()
    _write(spark, second, f"{src}/b")
    S.start_file_traffic(spark, f"{src}/*", ck, out).awaitTermination()
    batch = T.traffic_stats_by_file(spark.createDataFrame(first + second, SCHEMA))
    assert rows_of(S.read_file_traffic(spark, out)) == rows_of(batch)
    assert ("2025-06-01", "07", 4, 2, 2) in rows_of(batch)


def test_file_traffic_holds_no_values_in_memory(spark, tmp_path, monkeypatch):
    """Seen addresses and visitors lie in files, and a batch done twice counts once."""
    monkeypatch.setattr(S, "VALUES_A_TASK", 2)
    src, ck, out = (str(tmp_path / name) for name in ("src", "ck", "out"))
    # Made-up log lines for the test.
    batches = [[(10 * i + j, f"2025-06-0{1 + j % 2}/0{j % 3}.txt", f"t\t{j % 4}.{i}.1.1\tu{j % 5}") for j in range(10)] for i in range(3)]
    batches[1] += [(90, None, "t\t1.1.1.1\tu1"), (91, "2025-07-01/00.txt", "bad line")]
    for i, rows in enumerate(batches):
        _write(spark, rows, f"{src}/{i}")
        query = S.start_file_traffic(spark, f"{src}/*", ck, out)
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] > 0 and not query.lastProgress["stateOperators"]
    batch = rows_of(T.traffic_stats_by_file(spark.createDataFrame(sum(batches, []), SCHEMA)))
    assert rows_of(S.read_file_traffic(spark, out)) == batch
    # As if the job had stopped after the last batch was written, before it was marked as done.
    for mark in (tmp_path / "ck" / "commits").glob("*2*"):
        mark.unlink()
    S.start_file_traffic(spark, f"{src}/*", ck, out).awaitTermination()
    assert (tmp_path / "ck" / "commits" / "2").exists()
    assert rows_of(S.read_file_traffic(spark, out)) == batch


def test_streamed_puts_order_ties_across_batches(spark, tmp_path):
    import datetime as dt

    from tallyloom.plans.common import scratch_database
    from tallyloom.sources.tables import FamilyPolicy
    from tallyloom.sources.widetable import WideTable

    db = scratch_database(spark, "stream_ties")
    table = WideTable.create(spark, f"{db}.prefs", {"favor": FamilyPolicy("favor", None, 1)})
    schema = "put_id bigint, uid string, favors array<struct<label:string,weight:double>>, written_at timestamp_ntz"
    t = dt.datetime(2025, 6, 1, 12, 0, 0)
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    rejected = str(tmp_path / "rejected")
    # Same millisecond: the first batch's put was written later (700 us > 300 us).
    spark.createDataFrame([(5, "u1", [("a", 1.0)], t + dt.timedelta(microseconds=700))], schema).write.parquet(f"{src}/1")
    S.start_preference_upsert(spark, f"{src}/*", ck, table, rejected).awaitTermination()
    spark.createDataFrame([(9, "u1", [("a", 2.0)], t + dt.timedelta(microseconds=300)),
                           (10, "u1", [("b", 3.0)], t)], schema).write.parquet(f"{src}/2")
    S.start_preference_upsert(spark, f"{src}/*", ck, table, rejected).awaitTermination()
    got = {r["qualifier"]: r["value"] for r in table.visible(10 ** 13).collect()}
    assert got == {"a": 1.0, "b": 3.0}


def test_streamed_puts_take_any_put_id(spark, tmp_path):
    import datetime as dt

    from tallyloom.plans.common import scratch_database
    from tallyloom.sources.tables import FamilyPolicy
    from tallyloom.sources.widetable import WideTable

    table = WideTable.create(spark, f"{scratch_database(spark, 'stream_ids')}.prefs", {"favor": FamilyPolicy("favor", None, 1)})
    schema = "put_id bigint, uid string, favors array<struct<label:string,weight:double>>, written_at timestamp_ntz"
    t = dt.datetime(2025, 6, 1, 12, 0, 0)
    src, ck, rejected = (str(tmp_path / name) for name in ("src", "ck", "rejected"))
    # Made-up puts of one moment: the largest id wins, though it comes first.
    batches = [[(2**62, "u1", [("a", 1.0)], t), (-5, "u2", [("b", 2.0)], t)], [(2**41, "u1", [("a", 3.0)], t), (-(2**63), None, [], t)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{src}/{i}")
        S.start_preference_upsert(spark, f"{src}/*", ck, table, rejected).awaitTermination()
    assert {(r["row_key"], r["qualifier"], r["value"]) for r in table.visible(10**13).collect()} == {("u1", "a", 1.0), ("u2", "b", 2.0)}
    assert [(r["put_id"], r["uid"], r["reason"]) for r in spark.read.parquet(rejected).collect()] == [(-(2**63), None, "null_uid")]
