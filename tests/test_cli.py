"""Command line over small hand-made files."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyloom.cli import main
from tallyloom.sources.textfiles import read_word_count_text


def test_wordcount_and_traffic(spark, tmp_path, capsys):
    text = tmp_path / "in.txt"
    text.write_text("the cat the\n\na,b 游戏\n")
    out = str(tmp_path / "wc")
    assert main(["wordcount", str(text), "--out", out]) == 0
    got = {r["word"]: r["cnt"] for r in read_word_count_text(spark, out).collect()}
    assert got == {"the": 2, "cat": 1, "": 1, "a,b": 1, "游戏": 1}

    logs = tmp_path / "logs"
    logs.mkdir()
    # Made-up log lines for the test.
    (logs / "07.txt").write_text("t\t10.0.0.1\tu1\nt\t10.0.0.1\tu1\nt\t10.0.0.2\tu2\nt\t10.0.0.5\n")
    for plan in ("direct", "two_level", "sql"):
        assert main(["traffic", str(logs), "--hours", "07", "--plan", plan]) == 0
    lines = [x for x in capsys.readouterr().out.splitlines() if x.startswith("07:")]
    assert lines == ["07: ip = 2, uv = 2, pv = 3"] * 3


def test_job_by_name(spark, sf_dir, tmp_path):
    out = str(tmp_path / "stats")
    assert main(["job", "traffic_stats", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_table_commands(spark, tmp_path, capsys):
    from tallyloom.plans.common import scratch_database
    from tallyloom.sources.tables import FamilyPolicy
    from tallyloom.sources.widetable import WideTable

    favor = {"favor": FamilyPolicy("favor", None, 1)}
    db = scratch_database(spark, "cli")
    table = WideTable.create(spark, f"{db}.prefs", favor)
    table.append(spark.createDataFrame(
        [("u1", "favor", "a", 1, 1.0), ("u2", "favor", "b", 2, 2.0)],
        "row_key string, family string, qualifier string, ts bigint, value double"))
    assert main(["table-count", f"{db}.prefs", "--as-of", "10"]) == 0
    assert capsys.readouterr().out.strip().splitlines()[-1] == "2"
    backup = str(tmp_path / "backup")
    assert main(["table-export", f"{db}.prefs", backup, "--as-of", "10"]) == 0
    other = WideTable.create(spark, f"{db}.restored", favor)
    assert main(["table-import", f"{db}.restored", backup]) == 0
    assert other.visible(10).count() == 2


def test_put_and_get_from_the_command_line(spark, tmp_path, capsys):
    from tallyloom.plans.common import scratch_database
    from tallyloom.sources.tables import FamilyPolicy
    from tallyloom.sources.widetable import WideTable

    db = scratch_database(spark, "cli_puts")
    WideTable.create(spark, f"{db}.prefs", {"favor": FamilyPolicy("favor", None, 1)})
    puts = str(tmp_path / "puts")
    # Made-up puts for the test.
    spark.createDataFrame(
        [(1, "kim", [("maps", 1.5), ("tea", 2.0)], dt.datetime(2025, 6, 1)), (2, None, [("tea", 1.0)], dt.datetime(2025, 6, 1))],
        "put_id bigint, uid string, favors array<struct<label:string,weight:double>>, written_at timestamp_ntz",
    ).write.parquet(puts)
    rejected = str(tmp_path / "rejected")
    assert main(["table-put", f"{db}.prefs", puts, "--rejected", rejected]) == 0
    assert [r["reason"] for r in spark.read.parquet(rejected).collect()] == ["null_uid"]
    capsys.readouterr()
    assert main(["table-get", f"{db}.prefs", "kim", "lou"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert "maps:1.5,tea:2.0" in lines[0] and "lou" in lines[1]
    WideTable.create(spark, f"{db}.other", {"meta": FamilyPolicy("meta", None, 1)})
    with pytest.raises(ValueError, match="not declared"):
        main(["table-put", f"{db}.other", puts])
