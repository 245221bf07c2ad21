"""How the sources of each language differ in the words they use.

The first pass finds the terms that enough documents of a language have.
Minimal perfect hashes of these terms are built in tasks, one for each
language and shard, and sent to all tasks; the second pass counts each
source's terms in dense arrays, one slot for each term.  Every slot stores its
key, so terms outside the set are told apart and left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.perfecthash import PerfectHash
from tallyloom.llm.textwords import Alphabet, keys_by_language, slices, spelled, split_words, text_of_word
from tallyloom.session import stored
from tallyloom.sources.tables import read_table

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
TERMS = Alphabet([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)], fold_case=True)
#: Terms whose hashes are sent to all tasks (about 9 bytes each); counts of more terms meet them in a join.
SENT_TERMS = 4_000_000
SHARD_TERMS = 1 << 18
#: Counters that a task holds (8 bytes each), and probabilities that are compared at a time.
HELD_COUNTERS = 1 << 23
COMPARED = 1 << 18
UNIT = 1_000_000_000


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term of a language stands."""
    for piece in slices(batches):
        words = split_words(piece.column("text"), TERMS)
        keys, text = keys_by_language(words, piece.column("lang")), text_of_word(words)
        order = np.lexsort((text, keys))
        again = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
        once = order[np.append(True, ~again)] if len(order) else order
        found, first, docs = np.unique(keys[once], return_index=True, return_counts=True)
        lang = piece.column("lang").take(pa.array(text[once][first]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), lang, spelled(words, once[first], TERMS), pa.array(docs)], ["key", "lang", "term", "docs"]
        )


def frequent_terms(texts: DataFrame, least_docs: int) -> DataFrame:
    """``key, lang, term`` of the terms in at least ``least_docs`` documents of a language."""
    counted = texts.mapInArrow(_document_counts, "key long, lang string, term string, docs long")
    kept = counted.groupBy("key", "lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    return kept.select("key", "lang", "term")


def _perfect_hashes(terms: DataFrame, shards: int) -> dict[str, list[PerfectHash | None]]:
    """For each language, the hash of each shard of its terms (``key % shards``)."""

    def build(group: pa.Table) -> pa.Table:
        made = PerfectHash(group["key"].to_numpy().view(np.uint64))
        return pa.table({
            "lang": [group["lang"][0].as_py()], "shard": [group["shard"][0].as_py()], "keys": [made.keys.tobytes()],
            "bits": [[b.tobytes() for b, _ in made.levels]], "before": [[n.tobytes() for _, n in made.levels]],
        })

    dealt = terms.select("lang", "key", F.pmod(F.shiftrightunsigned("key", 1), F.lit(shards)).alias("shard"))
    rows = dealt.groupBy("lang", "shard").applyInArrow(
        build, "lang string, shard long, keys binary, bits array<binary>, before array<binary>"
    ).collect()
    found: dict[str, list[PerfectHash | None]] = {}
    for r in rows:
        one = PerfectHash(np.zeros(0, np.uint64))
        one.keys = np.frombuffer(r["keys"], np.uint64)
        one.levels = [(np.frombuffer(b, np.uint64), np.frombuffer(n, np.int64)) for b, n in zip(r["bits"], r["before"])]
        found.setdefault(r["lang"], [None] * shards)[r["shard"]] = one
    return found


class TermSlots:
    """The slots of each language's terms, numbered over its shards, and the key stored in each."""

    def __init__(self, hashes: dict[str, list[PerfectHash | None]], shards: int):
        self.hashes, self.shards, self.starts, self.keys = hashes, shards, {}, {}
        for lang, parts in hashes.items():
            self.starts[lang] = np.cumsum([0, *(len(p.keys) if p else 0 for p in parts[:-1])])
            self.keys[lang] = np.concatenate([p.keys for p in parts if p])

    def find(self, lang: str, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for what is no term of the language."""
        shard = ((keys >> np.uint64(1)) % np.uint64(self.shards)).astype(np.int64)
        slots = np.full(len(keys), -1, np.int64)
        for k, part in enumerate(self.hashes[lang]):
            own = np.flatnonzero(shard == k)
            if part and len(own):
                at = part.find(keys[own])
                slots[own] = np.where(at >= 0, at + self.starts[lang][k], -1)
        return slots


def _count_in_slots(sent: Broadcast[TermSlots], cells: int):
    """Occurrences of each term in each source, counted in one array of slots for each source and language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sent.value
        held: dict[tuple[str, str], np.ndarray] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in held.items():
                used = np.flatnonzero(counts)
                key = pa.array(terms.keys[lang][used].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array([source] * len(used), pa.string()), key, pa.array(counts[used])], ["source", "key", "n"])
            held.clear()

        for piece in slices(batches):
            words = split_words(piece.column("text"), TERMS)
            keys = keys_by_language(words, piece.column("lang"))
            langs, sources = np.array(piece.column("lang").to_pylist(), object), piece.column("source").to_pylist()
            for lang in set(langs) & set(terms.keys):
                rows = np.flatnonzero(langs == lang)
                of_lang = np.repeat(langs == lang, words.counts)
                slots = terms.find(lang, keys[of_lang])
                ends = np.cumsum(words.counts[rows])
                for row, low, high in zip(rows, ends - words.counts[rows], ends):
                    group = (lang, sources[row])
                    if group not in held:
                        if sum(map(len, held.values())) + len(terms.keys[lang]) > cells:
                            yield from emptied()
                        held[group] = np.zeros(len(terms.keys[lang]), np.int64)
                    own = slots[low:high]
                    used, n = np.unique(own[own >= 0], return_counts=True)
                    held[group][used] += n
        yield from emptied()

    return count


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term in each document, with the document's source."""
    for piece in slices(batches):
        words = split_words(piece.column("text"), TERMS)
        keys, text = keys_by_language(words, piece.column("lang")), text_of_word(words)
        order = np.lexsort((text, keys))
        keys, text = keys[order], text[order]
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))) if len(keys) else order
        n = np.diff(np.append(first, len(keys)))
        source = piece.column("source").take(pa.array(text[first]))
        yield pa.RecordBatch.from_arrays([source, pa.array(keys[first].view(np.int64)), pa.array(n)], ["source", "key", "n"])


def term_counts(texts: DataFrame, terms: DataFrame, sent: int = SENT_TERMS, shard: int = SHARD_TERMS, cells: int = HELD_COUNTERS) -> DataFrame:
    """``source, key, n``: occurrences of each of ``terms`` in each source that has it."""
    size, shape = terms.count(), "source string, key long, n long"
    if size > sent:
        return texts.mapInArrow(_count_all, shape).groupBy("source", "key").agg(F.sum("n").alias("n")).join(terms, "key", "left_semi")
    shards = size // shard + 1
    slots = texts.sparkSession.sparkContext.broadcast(TermSlots(_perfect_hashes(terms, shards), shards))
    return texts.mapInArrow(_count_in_slots(slots, cells), shape).groupBy("source", "key").agg(F.sum("n").alias("n"))


def _probability(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus 1; exact."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    above = F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return F.call_function("div", above, (total + terms).cast("decimal(19,0)")) + 1


def _compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
    """Summed divergence of each source from each other source, over the terms of ``left``."""
    order = np.argsort(np.array(right["source"].to_pylist(), object))
    names, p0 = right["source"].take(pa.array(order)), right["p0"].to_numpy()[order]
    place = {name: i for i, name in enumerate(names.to_pylist())}
    known, column = np.unique(left["key"].to_numpy(), return_inverse=True)
    p = np.repeat(p0[:, None], len(known), 1)
    p[[place[s] for s in left["source"].to_pylist()], column] = left["p"].to_numpy()
    value = np.array([((own - p) ** 2 // p).sum(1) for own in p]).reshape(len(p), len(p))
    one, other = np.nonzero(~np.eye(len(p), dtype=bool))
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
        "value": value[one, other],
    })


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200, **options) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Terms of ``docs(text, lang, source)`` are runs of letters, A-Z as a-z; a
    language keeps those in at least ``least_docs`` of its documents.  With
    ``p`` a source's smoothed share of a term and ``q`` that of another, the
    term's divergence is ``(p - q) ** 2 / q``, in whole billionths, rounded
    down.  Part ``pair`` compares each source with every other one of its
    language over all terms; part ``term`` lists the ``top`` terms that a
    source uses more than its language does.  Ranks begin at 1, and ties go
    by ``item``.

    Null counts as an empty text, language or source.  Sources without terms
    are compared too, by their smoothed shares.  An empty table gives no rows.
    Terms are told apart by 64-bit hashes.  One text is held whole, in arrays
    about thirty times its size.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = stored(frequent_terms(texts, least_docs), "frequent-terms")
    counts = stored(term_counts(texts, terms, **options).join(terms.select("key", "lang"), "key"), "term-counts")

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "terms"])
    groups = stored(groups, "source-totals")
    langs = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.first("terms").alias("terms"),
        (F.count(F.lit(1)) * F.first("terms") / COMPARED).cast("long").alias("more"),
    )

    shares = counts.join(groups.select("lang", "source", "total"), ["lang", "source"]).join(langs, "lang")
    shares = shares.select("lang", "source", "key", "n", "terms", "lang_total", "more", _probability("n", "total", "terms").alias("p"))
    block = F.pmod(F.shiftrightunsigned("key", 1), F.col("more") + 1).alias("block")
    empty = F.when(F.col("terms") > 0, _probability(F.lit(0), "total", F.greatest("terms", F.lit(1)))).otherwise(1).cast("long")
    facing = groups.join(langs.select("lang", "more"), "lang").select("lang", "source", empty.alias("p0"), F.explode(F.sequence(F.lit(0).cast("long"), "more")).alias("block"))
    compared = shares.select("lang", block, "source", "key", "p").groupBy("lang", "block").cogroup(facing.groupBy("lang", "block"))
    pairs = compared.applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    overall = counts.groupBy("key").agg(F.sum("n").alias("lang_n"))
    q = _probability("lang_n", "lang_total", "terms")
    told = shares.join(overall, "key").withColumn("q", q).where("p > q").select("lang", "source", "key", F.expr("(p - q) * (p - q) div q").alias("value"))
    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    first = told.withColumn("place", F.rank().over(own)).where(F.col("place") <= top)
    named = first.join(terms.select("key", F.col("term").alias("item")), "key").select("lang", "source", "item", "value")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(own.orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(named, "term").where(F.col("rank") <= top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of ``documents`` apart, for each language."""
    return audit_sources(read_table(spark, data_dir, "documents"))
