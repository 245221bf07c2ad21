"""Word-frequency jobs against reference SQL, and tokenizer edge cases."""

from __future__ import annotations

import pytest

from tallyloom.operators import text as X
from tallyloom.plans import text_jobs as XJ
from tallyloom.sources.textfiles import read_word_count_text, write_word_count_text
from comparing import assert_same, rows_of

CASES = [
    ("tokenize_words", XJ.tokenize_words, XJ.TOKENIZE_WORDS_SQL),
    ("word_count", XJ.word_count, XJ.WORD_COUNT_SQL),
    ("word_count_job", XJ.word_count_job, XJ.WORD_COUNT_SQL),
    ("word_count_text_sink", XJ.word_count_text_sink, XJ.WORD_COUNT_TEXT_SINK_SQL),
    ("top_words", XJ.top_words, XJ.TOP_WORDS_SQL),
    ("word_count_by_file", XJ.word_count_by_file, XJ.WORD_COUNT_BY_FILE_SQL),
    ("word_document_frequency", XJ.word_document_frequency, XJ.WORD_DOCUMENT_FREQUENCY_SQL),
    ("text_file_stats", XJ.text_file_stats, XJ.TEXT_FILE_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sql, sf_dir, ["text_lines"])


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd, ["text_lines"])


def _lines(spark, lines):
    return spark.createDataFrame(
        [(i, "shelf000/vol_00000.txt", s) for i, s in enumerate(lines)],
        "line_id bigint, file_name string, line string",
    )


EDGE = ["the cat the", "The cat.", " a  b", "a  ", "", "   ", "a\tb", "a,b 游戏", "﻿bom  x"]


def test_tokenizer_rules(spark):
    toks = X.tokenize_words(_lines(spark, EDGE)).orderBy("line_id", "pos").collect()
    by_line = {}
    for r in toks:
        by_line.setdefault(r["line_id"], []).append(r["word"])
    assert by_line[2] == ["", "a", "", "b"]
    assert by_line[3] == ["a"]
    assert by_line[4] == [""]
    assert 5 not in by_line
    assert by_line[6] == ["a\tb"]
    assert by_line[7] == ["a,b", "游戏"]
    assert by_line[8] == ["bom", "", "x"]


def test_sink_round_trip(spark, tmp_path):
    counts = X.word_count(_lines(spark, EDGE))
    path = str(tmp_path / "wc")
    write_word_count_text(counts, path)
    lines = {r["value"] for r in spark.read.text(path).collect()}
    assert ",4" in lines and "a,b,1" in lines
    assert rows_of(read_word_count_text(spark, path)) == rows_of(counts)
    with pytest.raises(Exception):
        write_word_count_text(counts, path)
    write_word_count_text(counts, path, mode="overwrite")


def test_counts_sum_to_tokens(spark, sf_dir):
    n_tokens = XJ.tokenize_words(spark, sf_dir).count()
    total = XJ.word_count(spark, sf_dir).agg({"cnt": "sum"}).first()[0]
    assert n_tokens == total


def test_approx_distinct_within_bound(spark, sf_dir):
    exact = XJ.word_count(spark, sf_dir).count()
    row = XJ.approx_distinct_words(spark, sf_dir).first()
    assert abs(row["distinct_words"] - exact) <= 0.05 * exact
    assert row["tokens"] == XJ.tokenize_words(spark, sf_dir).count()


def test_plan_has_partial_aggregate(spark, sf_dir):
    plan = XJ.word_count(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "PythonUDF" not in plan


def test_approx_top_words_within_bounds(spark, sf_dir):
    exact = sorted((r["cnt"] for r in XJ.word_count(spark, sf_dir).collect()), reverse=True)
    counts = {r["word"]: r["cnt"] for r in XJ.word_count(spark, sf_dir).collect()}
    n = sum(exact)
    c20 = exact[19]
    got = {r["word"]: r["cnt_est"] for r in XJ.approx_top_words(spark, sf_dir).collect()}
    assert len(got) == 20
    for w, c in counts.items():
        if c > c20 + 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= c20 - 0.001 * n and abs(est - counts[w]) <= 0.001 * n


def test_counts_of_tokens_with_line_separators_read_back(spark, tmp_path):
    rows = [("a\u2028b", 1), ("c\u0085", 2), ("d\re", 3), ("x,y", 4), ("", 5)]
    path = str(tmp_path / "counts")
    write_word_count_text(spark.createDataFrame(rows, "word string, cnt bigint"), path)
    assert rows_of(read_word_count_text(spark, path)) == sorted(rows, key=repr)
