"""Benchmark decontamination: documents are streamed through a suffix automaton of the test items."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.sieve import sieve_of
from tallyloom.llm.textwords import FOLDED, mixed, slices, split_words, windows
from tallyloom.session import stored
from tallyloom.sources.tables import read_table

#: Words of test items in one automaton.  More items make more automata, which only documents that
#: may hold a test item go through.
AUTOMATON_WORDS = 200_000


class SuffixAutomaton:
    """Generalised suffix automaton of word sequences, with the windows to look for marked on it.

    A state stands for all sequences that end at the same places of the items;
    they are the suffixes of its longest one, longer than that of its ``link``.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For a state: length of a window that it stands for, and the items that hold the window.
        self.marks: dict[int, dict[int, set[str]]] = {}
        for _, words in items:
            last = 0
            for w in words:
                last = self._extended(last, w)
        for name, words in items:
            state, size = 0, min(window, len(words))
            for i, w in enumerate(words, 1):
                state = self.next[state][w]
                if i >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.marks.setdefault(at, {}).setdefault(size, set()).add(name)

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(-1 if like is None else self.link[like])
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for ``word`` after the longest sequence of ``before`` and no longer ones."""
        target = self.next[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        made = self._state(self.length[before] + 1, like=target)
        self.link[target] = made
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = made
            before = self.link[before]
        return made

    def _extended(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        self.link[state] = 0 if last < 0 else self._split(last, word)
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """``low, high, items`` for every marked window that occurs in ``words``."""
        state = longest = 0
        for i, w in enumerate(words, 1):
            while state and w not in self.next[state]:
                state = self.link[state]
                longest = self.length[state]
            if w not in self.next[state]:
                continue
            state, longest = self.next[state][w], longest + 1
            at = state
            while at > 0:
                for size, items in self.marks.get(at, {}).items():
                    if size <= longest:
                        yield i - size, i, items
                at = self.link[at]


class _Index:
    """An automaton, and a sieve that finds the runs of words worth streaming through it."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.automaton = SuffixAutomaton(items, window)
        #: A window of n words is a run of n words, or n - 1 pairs of them, that all occur in items.
        self.shortest = min((min(window, len(w)) for _, w in items), default=window)
        self.gram = min(2, self.shortest)
        first = np.concatenate([[0], np.cumsum([len(w) for _, w in items])]).astype(np.int64)
        words = np.array([x for _, w in items for x in w], np.uint64)
        _, held = windows(words, first, self.gram)
        bits = max(10, (64 * len(held)).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.sieve = np.zeros(1 << bits, bool)
        self.sieve[held & self.mask] = True

    def runs(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        begin, grams = windows(hashes, first, self.gram)
        fits = np.zeros(len(hashes) + 2, bool)
        fits[begin + 1] = self.sieve[grams & self.mask]
        edge = np.zeros(len(hashes) + 1, bool)
        edge[first] = True
        low = np.flatnonzero(fits[1:] & (~fits[:-1] | edge))
        high = np.flatnonzero(fits[:-1] & (~fits[1:] | edge))
        long = high - low >= self.shortest - self.gram + 1
        yield from zip(low[long].tolist(), (high[long] + self.gram - 1).tolist())


def _marker(index, last: bool):
    """Add what the items of ``index`` hit to ``spans`` and ``items``; the last pass cuts the text."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: _Index = index.value
        for piece in slices(batches):
            words = split_words(piece.column("text"), FOLDED)
            hits: dict[int, list] = {}
            for low, high in found.runs(words.hashes, words.first):
                row = int(np.searchsorted(words.first, low, side="right")) - 1
                for a, b, items in found.automaton.matches(words.hashes[low:high].tolist()):
                    spans, names = hits.setdefault(row, [[], set()])
                    spans.append((low + a - int(words.first[row]), low + b - int(words.first[row])))
                    names |= items
            spans, items = piece.column("spans").to_pylist(), piece.column("items").to_pylist()
            for row, (more, names) in hits.items():
                spans[row] = [x for s in _joined([tuple(s) for s in zip(spans[row][::2], spans[row][1::2])] + more) for x in s]
                items[row] = sorted(names.union(items[row]))
            clean = [_without(words, row, s) if last and s else None for row, s in enumerate(spans)]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("row"),
                    piece.column("text") if not last else pa.array(clean, pa.string()),
                    pa.array(words.counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.int64())),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["row", "text", "n_words", "spans", "items"],
            )

    return mark


class _Suspects:
    """Tells texts that may hold a window of some test item from those that hold none.

    A window of n words is looked for as a run of phrases of half its length,
    each of which stands in windows of that length of the test items.
    """

    def __init__(self, benchmark: DataFrame, window: int):
        def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in slices(batches):
                words = split_words(piece.column("text"), FOLDED)
                sizes = np.minimum(words.counts, window)
                for size in np.unique(sizes[sizes > 0]).tolist():
                    begin, found = self._phrases(words, size)
                    own = found[sizes[np.searchsorted(words.first, begin, side="right") - 1] == size]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), size, np.int32)), pa.array(own.view(np.int64))], ["size", "phrase"]
                    )

        found = stored(benchmark.select("text").mapInArrow(phrases, "size int, phrase long").distinct(), "phrases")
        #: At most ``window`` numbers.
        self.sizes = [r["size"] for r in found.select("size").distinct().collect()]
        self.sieve = sieve_of(found.select("phrase"), lambda batch: batch.column("phrase").to_numpy().view(np.uint64))

    @staticmethod
    def _phrases(words, size: int) -> tuple[np.ndarray, np.ndarray]:
        begin, found = windows(words.hashes, words.first, (size + 1) // 2)
        return begin, mixed(found + np.uint64(size))

    def among(self, words) -> np.ndarray:
        """For each text, whether it may hold a window."""
        out = np.zeros(len(words.first) - 1, bool)
        for size in self.sizes:
            begin, found = self._phrases(words, size)
            misses = np.ones(len(words.hashes) + 1, np.int64)
            misses[begin] = ~self.sieve.passes(found)
            missed = np.concatenate([[0], np.cumsum(misses)])
            at, _ = windows(words.hashes, words.first, size)
            run = size - (size + 1) // 2 + 1
            held = at[missed[at + run] == missed[at]]
            out[np.searchsorted(words.first, held, side="right") - 1] = True
        return out


def _only(suspects, wanted: bool):
    """The rows whose texts may hold a test item, or the others as the last pass leaves clean texts."""

    def only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            words = split_words(piece.column("text"), FOLDED)
            text = piece.column("text") if wanted else pa.nulls(piece.num_rows, pa.string())
            columns = [piece.column("row"), text, pa.array(words.counts, pa.int64()), piece.column("spans"), piece.column("items")]
            made = pa.RecordBatch.from_arrays(columns, ["row", "text", "n_words", "spans", "items"])
            yield made.filter(pa.array(suspects.value.among(words) == wanted))

    return only


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def _without(words, row: int, spans: list[int]) -> str:
    """The text of ``row`` without the words in ``spans`` and what stands between them."""
    first, at, kept = words.first[row], words.texts[row], []
    for low, high in zip(spans[::2], spans[1::2]):
        kept.append(words.data[at : words.start[first + low]].tobytes())
        at = words.end[first + high - 1]
    kept.append(words.data[at : words.texts[row + 1]].tobytes())
    return b"".join(kept).decode()


def find_contamination(docs: DataFrame, benchmark: DataFrame, carry: list[str], window: int = 10) -> DataFrame:
    """``row, text, n_words, spans, items`` of every row of ``docs``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII;
    A-Z count as a-z.  Any ``window`` consecutive words of a test item count
    as a leak, and so does a shorter item as a whole.  ``spans`` are the word
    positions (start, end, start, end, ...) that leaks cover, ``items`` the
    ids of the items they come from, ``text`` what is left without the spans
    where there are any and null elsewhere.  ``row`` holds the columns
    ``carry``.

    Null and empty texts have no words; test items without words match
    nothing; repeated rows are judged alike.

    Test items beyond ``AUTOMATON_WORDS`` words are spread over several
    automata.  The corpus is then read twice, however many there are: only
    documents that may hold a test item are written and go through all of them.
    """
    spark = docs.sparkSession
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = named.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(size / 4 / AUTOMATON_WORDS) or 1
    found = docs.select(
        F.struct(*(f"`{c}`" for c in carry)).alias("row"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    clean = None
    if parts > 1:
        suspects = spark.sparkContext.broadcast(_Suspects(named, window))
        clean = found.mapInArrow(_only(suspects, False), found.schema)
        found = stored(found.mapInArrow(_only(suspects, True), found.schema), "decontamination")
    for part in range(parts):
        texts = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        words = split_words(texts["text"].combine_chunks(), FOLDED)
        items = [
            (name, words.hashes[a:b].tolist())
            for name, a, b in zip(texts["item_id"].to_pylist(), words.first[:-1], words.first[1:])
            if b > a
        ]
        index = spark.sparkContext.broadcast(_Index(items, window))
        found = found.mapInArrow(_marker(index, part == parts - 1), found.schema)
        if part < parts - 1:
            found = stored(found, "decontamination")
    return found if clean is None else found.unionByName(clean)


def decontaminated(docs: DataFrame, benchmark: DataFrame, most_covered: float = 0.5, **options) -> DataFrame:
    """``docs`` without leaked test items, in the columns of ``docs``.

    Leaked spans are cut out of the text; a document whose leaks cover more
    than ``most_covered`` of its words goes altogether.
    """
    found = find_contamination(docs, benchmark, docs.columns, **options)
    lengths = F.expr("aggregate(transform(spans, (x, i) -> IF(i % 2 = 0, -x, x)), 0L, (a, x) -> a + x)")
    text = F.coalesce("text", "row.text")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("text").isNull(), F.col("row.n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return found.where(lengths <= most_covered * F.col("n_words")).select(
        *(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns)
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the test items of ``benchmark`` stand in each document."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    hit = F.expr("aggregate(transform(spans, (x, i) -> IF(i % 2 = 0, -x, x)), 0L, (a, x) -> a + x)")
    return find_contamination(docs, benchmark, ["doc_id"]).select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
