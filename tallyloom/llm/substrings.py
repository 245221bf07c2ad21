"""Substring deduplication: texts are factored against all others, and long factors are removed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.textwords import PLAIN, rolling, slices, split_words, windows
from tallyloom.sources.tables import read_table

#: Bits of the map of phrases that occur twice; a fuller map lets more windows through to the exact count.
SIEVE_BITS = 27


def _sliding(values: np.ndarray, n: int, best: Callable) -> np.ndarray:
    """``best`` of each ``n`` consecutive values."""
    k = 1
    while 2 * k <= n:
        values = best(values[:-k], values[k:])
        k *= 2
    return best(values[: len(values) - (n - k)], values[n - k :]) if n > k else values


def _phrases(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index phrases, and where windows start, their hashes and the index phrase of each.

    A phrase is half as long as a window.  Of the phrases inside a window the
    one with the smallest hash stands for it in the index, so that equal
    windows have the same index phrase and few phrases enter the index.
    """
    size = window // 2 + 1
    begin, found = windows(hashes, first, window)
    if not len(begin):
        none = np.zeros(0, np.uint64)
        return none, begin, found, none
    inside = window - size + 1
    phrases = rolling(hashes, size)
    least = _sliding(phrases, inside, np.minimum)
    own = np.zeros(len(least) + 2 * (inside - 1), np.uint64)
    own[begin + inside - 1] = least[begin]
    return phrases[_sliding(own, inside, np.maximum) == phrases], begin, found, least[begin]


def _index_phrases(window: int, fold: int = 1_000_000):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def folded() -> pa.RecordBatch:
            phrase, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(n)], ["phrase", "n"])

        for piece in slices(batches):
            words = split_words(piece.column("text"), PLAIN)
            held.append(_phrases(words.hashes, words.first, window)[0])
            if sum(map(len, held)) > fold:
                yield folded()
                held = []
        if held:
            yield folded()

    return index


def _repeated_phrases(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """Map of 2**bits places, true at those of phrases that occur more than once in all texts."""
    place = F.shiftrightunsigned("phrase", 64 - bits)
    words = (
        texts.select("text")
        .mapInArrow(_index_phrases(window), "phrase long, n long")
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .groupBy(F.shiftright(place, 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(phrase, {64 - bits}) & 63 AS INT))")).alias("bits"))
        .toArrow()
    )
    packed = np.zeros(1 << (bits - 6), np.int64)
    packed[words["word"].to_numpy()] = words["bits"].to_numpy()
    return packed


def _candidates(sieve, window: int, bits: int):
    """``window, text_key, at``: windows whose index phrase occurs more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = sieve.value.view(np.uint64)
        for piece in slices(batches):
            words = split_words(piece.column("text"), PLAIN)
            _, begin, found, phrase = _phrases(words.hashes, words.first, window)
            place = phrase >> np.uint64(64 - bits)
            kept = packed[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
            begin, found = begin[kept], found[kept]
            row = np.searchsorted(words.first, begin, side="right") - 1
            keys = piece.column("text_key").to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(keys), pa.array((begin - words.first[row]).astype(np.int32))],
                ["window", "text_key", "at"],
            )

    return find


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            texts, n_words, n_removed = [], [], []
            factors = piece.column("at")
            for i, text in enumerate(piece.column("text")):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if factors[i].is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = factors[i].values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    words = list(compress(words, np.cumsum(change[:-1]) == 0))
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["row", "text", "n_words", "n_removed"],
            )

    return cut


def without_repeats(docs: DataFrame, carry: list[str], window: int = 35, sieve_bits: int = SIEVE_BITS) -> DataFrame:
    """``row, text, n_words, n_removed`` of every row of ``docs``.

    Words are what ASCII white space separates.  A factor of a text is a
    stretch of at least ``window`` words in which each ``window`` of them also
    starts somewhere else, in another row or the same.  All factors are
    removed, every copy of them; ``text`` holds the other words, one space
    between them.  What counts is the input, not what other removals leave.

    All texts are indexed by sampled phrases.  Only windows around a phrase
    that occurs more than once are compared with each other, by 64-bit hashes
    of their words; factors are what they join up to, so that their ends are
    exact.  ``row`` holds the columns ``carry``.

    Null and empty texts have no words; rows that repeat one text remove each
    other's words.
    """
    text_key = F.xxhash64("doc_id", "text")
    texts = docs.select(text_key.alias("text_key"), "text")
    sieve = docs.sparkSession.sparkContext.broadcast(_repeated_phrases(texts, window, sieve_bits))
    places = texts.mapInArrow(_candidates(sieve, window, sieve_bits), "window long, text_key long, at int")
    repeated = places.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    factors = places.join(repeated, "window").groupBy("text_key").agg(F.collect_set("at").alias("at"))
    rows = docs.select(F.struct(*(f"`{c}`" for c in carry)).alias("row"), "text", text_key.alias("text_key"))
    kept = rows.schema["row"].dataType.simpleString()
    return (
        rows.join(factors, "text_key", "left")
        .select("row", "text", "at")
        .mapInArrow(_cut(window), f"row {kept}, text string, n_words long, n_removed long")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages that occur elsewhere, and a digest of the others."""
    found = without_repeats(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
