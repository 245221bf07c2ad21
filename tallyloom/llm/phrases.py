"""Phrases of two and three words that stand together more often than their parts suggest.

Counts are kept as stripes: under each prefix, a counter of the words that
follow it.  The stripe of the empty prefix counts the words, those of words
count the pairs, and those of pairs count the triples, so the stripes hold
each phrase's count, the totals of its prefixes, and its extensions.  Tasks
count in stripes of their own; a merged stripe travels as one row for each
next word, so that the stripe of a very common word is spread over tasks.

A phrase is only as frequent as its parts.  A phrase is therefore counted
only if both phrases that leave out its first or last word may be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.sieve import sieve_of
from tallyloom.llm.textwords import Alphabet, Words, keys_by_language, mixed, slices, spelled, split_words, text_of_word
from tallyloom.session import stored
from tallyloom.sources.tables import read_table

#: Phrases end at these; words also end at blanks and tabs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
WORDS = Alphabet([b for b in range(256) if b not in BREAKS + b" \t"], fold_case=True)
_BREAK = np.isin(np.arange(256), list(BREAKS))
UNKNOWN = "und"
#: Parts in which the phrases of a language are ranked first.
PARTS = 64


def _keyed(piece: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, a key for each (equal words of two languages differ), and whether the next word follows in its phrase."""
    words = split_words(piece.column("text"), WORDS)
    keys, text = keys_by_language(words, piece.column("lang")), text_of_word(words)
    breaks = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(_BREAK[words.data], out=breaks[1:])
    follows = np.zeros(len(keys), bool)
    follows[:-1] = (text[1:] == text[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
    return words, keys, follows


def phrase_key(*words: np.ndarray) -> np.ndarray:
    """One key for the words of a phrase, in their order."""
    key = words[0]
    for word in words[1:]:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + word)
    return key


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches):
        words, keys, _ = _keyed(piece)
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        text = np.searchsorted(words.first, first, side="right") - 1
        lang = piece.column("lang").take(pa.array(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), lang, spelled(words, first, WORDS), pa.array(n)], ["key", "lang", "word", "n"]
        )


def _columns(batch: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    return [batch.column(name).to_numpy().view(np.uint64) for name in names]


def _stripes(texts: DataFrame, shorter: DataFrame, names: list[str], least: int) -> DataFrame:
    """``names, n``: phrases of as many words as ``names`` with a count of at least ``least``.

    ``shorter`` has the frequent phrases of one word less, in all ``names`` but the last.
    """
    held = texts.sparkSession.sparkContext.broadcast(
        sieve_of(shorter.select(*names[:-1]), lambda batch: phrase_key(*_columns(batch, names[:-1])))
    )
    size = len(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            _, keys, follows = _keyed(piece)
            words = [keys[i : len(keys) - size + 1 + i] for i in range(size)]
            whole = np.ones(max(len(keys) - size + 1, 0), bool)
            for i in range(size - 1):
                whole &= follows[i : len(keys) - size + 1 + i]
            words = [w[whole] for w in words] if len(whole) else [np.zeros(0, np.uint64)] * size
            frequent = held.value.passes(phrase_key(*words[:-1])) & held.value.passes(phrase_key(*words[1:]))
            words = [w[frequent] for w in words]
            _, first, n = np.unique(phrase_key(*words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(w[first].view(np.int64)) for w in words), pa.array(n)], [*names, "n"])

    counted = texts.mapInArrow(count, ", ".join(f"{name} long" for name in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _cut(a: Column, left: Column, right: Column, k: int) -> Column:
    """Score of cutting a phrase after ``k`` words, with its parts' counts; exact while ``a`` is below 10**15."""
    whole = F.lit(1_000_000).cast("decimal(7,0)") * (a.cast("decimal(15,0)") * a.cast("decimal(15,0)"))
    parts = left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
    return F.struct(F.call_function("div", whole, parts).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts of ``docs(text, lang)`` are split into pieces at ``.,;:!?`` and line
    ends, and pieces into words at blanks and tabs; A-Z count as a-z.  ``a`` is
    the count of a phrase, at least ``least``; ``n`` that of all words of the
    language.  Cut in two parts that occur ``l`` and ``r`` times, a phrase
    scores a million times ``a * a / (l * r)``, rounded down; the cut with the
    lowest score counts, the first of equal ones.  A pair is left out if a
    frequent triple around it occurs at least ``covered`` percent as often.

    A null text has no words, a null language is ``und``, and an empty table
    gives no rows.  Words and phrases are told apart by 64-bit hashes.  One
    text is held whole, in arrays about thirty times its size.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    words = stored(
        texts.mapInArrow(_count_words, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n")),
        "phrase-words",
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    common = words.where(F.col("n") >= least)
    pairs = stored(_stripes(texts, common.withColumnRenamed("key", "w1"), ["w1", "w2"], least), "phrase-pairs")
    triples = stored(_stripes(texts, pairs, ["w1", "w2", "w3"], least), "phrase-triples")

    def with_word(rows: DataFrame, i: int) -> DataFrame:
        own = common.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("n").alias(f"n{i}"), F.col("lang").alias(f"lang{i}"))
        return rows.join(own if i == 1 else own.drop(f"lang{i}"), f"w{i}")

    around = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "n")
    longest = around.groupBy("p.w1", "p.w2").agg(F.max("n").alias("longer"))
    own = pairs.join(longest, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
    a = F.col("n")
    two = with_word(with_word(own, 1), 2).select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "t1", "t2").alias("phrase"), a.alias("a"), _cut(a, F.col("n1"), F.col("n2"), 1).alias("cut")
    )
    begins = pairs.select("w1", "w2", F.col("n").alias("n12"))
    ends = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23"))
    parted = triples.join(begins, ["w1", "w2"]).join(ends, ["w2", "w3"])
    three = with_word(with_word(with_word(parted, 1), 2), 3).select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), a.alias("a"),
        F.least(_cut(a, F.col("n1"), F.col("n23"), 1), _cut(a, F.col("n12"), F.col("n3"), 2)).alias("cut"),
    )
    # The best of each of many parts of a language, then the best of those: no task ranks all its phrases.
    ranked = two.unionByName(three).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for by in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*by).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of ``documents``."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
