"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits are linked.

Links are found by the generalised pigeonhole principle.  The bits are dealt
to partitions, each partition ``i`` gets a threshold ``t[i]`` of its own, and
if these add up to ``distance - partitions + 1``, two fingerprints within
``distance`` differ in at most ``t[i]`` bits of some partition ``i``.  A
threshold of -1 leaves a partition out.  Every fingerprint is put under its
own value of each partition and probes all values within the threshold;
fingerprints that meet are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.joining import with_answers
from tallyloom.operators.graph import component_roots
from tallyloom.session import stored
from tallyloom.sources.tables import read_table

BITS = 64
#: Fingerprints under one value of a partition that are compared with each other; more meet at midpoints.
BUCKET = 256
#: Random partners that each fingerprint is compared with to estimate the number of candidates.
PARTNERS = 8


def fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of the shingles of ``words`` words: a bit is set if over half of their hashes have it.

    A-Z count as a-z, and repeated shingles count each time.  A shorter text
    is one shingle; a text without words, or null, gives 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for low in range(0, n, 1 << 16):
        ones += _bits(hashes[low : low + (1 << 16)]).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fp`` of every row of ``docs(doc_id, text)``; ``fp`` holds the 64 bits as a long."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(take, "doc_id long, fp long")


def _bit_counts(fps: DataFrame) -> np.ndarray:
    """How many of all fingerprints have both bits ``i`` and ``j``; row and column 64 count as always set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((batch.num_rows, BITS + 1), np.float32)
            bits[:, :BITS] = _bits(batch.column("fp").to_numpy().copy())
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "n"])

    rows = fps.select("fp").mapInArrow(count, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((BITS + 1, BITS + 1))
    table[rows["i"].to_numpy(), rows["j"].to_numpy()] = rows["n"].to_numpy()
    return table


def partitions(counts: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated bits together."""
    n = max(counts[BITS, BITS], 1)
    p = counts[BITS, :BITS] / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs(counts[:BITS, :BITS] / n - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: alike[b, left].sum())]
        left.remove(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def _meetings(fps: DataFrame, masks: list[int], most: int) -> np.ndarray:
    """Share of random pairs of fingerprints that differ in at most ``t`` bits under each mask, for ``t`` to ``most``."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, pairs = np.zeros((len(masks), most + 1)), 0
        for batch in batches:
            own = batch.column("fp").to_numpy().view(np.uint64)
            for step in range(1, min(PARTNERS + 1, len(own))):
                apart = own ^ np.roll(own, step)
                pairs += len(own)
                for k, mask in enumerate(masks):
                    differ = np.bitwise_count(apart & np.uint64(mask))
                    seen[k] += [(differ <= t).sum() for t in range(most + 1)]
        k, t = np.indices(seen.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*k.ravel(), -1]), pa.array([*t.ravel(), -1]), pa.array([*seen.ravel(), pairs])], ["k", "t", "n"]
        )

    rows = fps.select("fp").mapInArrow(meet, "k long, t long, n double").groupBy("k", "t").agg(F.sum("n").alias("n")).collect()
    found = {(r["k"], r["t"]): r["n"] for r in rows}
    pairs = max(found.get((-1, -1), 0), 1)
    return np.array([[found.get((k, t), 0) / pairs for t in range(most + 1)] for k in range(len(masks))])


def thresholds(costs: np.ndarray, total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one for each row of ``costs``, that add up to ``total``.

    ``costs[i, t]`` is the cost of threshold ``t`` in partition ``i``; leaving
    a partition out (-1) costs nothing.  Dynamic programming over partitions.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(row)):
                option = (cost + (row[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t not in grown or option < grown[spent + t]:
                    grown[spent + t] = option
        best = grown
    return best[total]


def plan(fps: DataFrame, distance: int) -> list[tuple[int, int]]:
    """The partitions to probe, each a mask of bits with its threshold.

    All fingerprints take part in the bit counts and the estimates.  Two to
    five partitions are tried: few wide ones pay when there are very many
    fingerprints, more and narrower ones when there are few.
    """
    counts = _bit_counts(fps)
    n, p = counts[BITS, BITS], counts[BITS, :BITS] / max(counts[BITS, BITS], 1)
    options = [partitions(counts, parts) for parts in range(2, distance + 4)]
    shares = iter(_meetings(fps, [_mask(g) for groups in options for g in groups], distance))
    found = []
    for groups in options:
        costs = []
        for group in groups:
            # A share too small to be seen in random pairs is estimated as if bits were independent.
            apart = np.array([1.0] + [0.0] * distance)
            for b in group:
                apart = apart * (p[b] ** 2 + (1 - p[b]) ** 2) + np.append(0, apart[:-1]) * 2 * p[b] * (1 - p[b])
            probes = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            costs.append(n * probes + n * n * np.maximum(next(shares), np.cumsum(apart)))
        cost, chosen = thresholds(np.array(costs), distance - len(groups) + 1)
        found.append((cost, [(_mask(g), t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(found)[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """All ways to change at most ``most`` of ``bits``."""
    return [_signed(_mask(c)) for k in range(most + 1) for c in combinations(bits, k)]


def _verify(distance: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met, a, b = batch.column("met"), [], []
            at = met.offsets.to_numpy()
            fps = met.values.field("fp").to_numpy().view(np.uint64)
            nodes = met.values.field("node").to_numpy()
            for low, high in zip(at[:-1], at[1:]):
                own, near = nodes[low:high], fps[low:high]
                near = np.bitwise_count(near[:, None] ^ near[None, :]) <= distance
                # Each is linked with the smallest of those near it, which keeps all of them connected.
                least = np.where(near, own[None, :], np.iinfo(np.int64).max).min(1)
                while len(own) > 2:
                    further = np.where(near, least[None, :], np.iinfo(np.int64).max).min(1)
                    if (further == least).all():
                        break
                    least = further
                a.append(own[own != least])
                b.append(least[own != least])
            flat = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(flat, ["a", "b"])

    return verify


def near_links(fps: DataFrame, radius: int = 1, bucket: int = BUCKET) -> DataFrame:
    """``a, b``: links that connect exactly the nodes that fingerprints within ``2 * radius`` bits connect.

    ``fps(fp, node)`` holds every fingerprint once.  Up to ``bucket``
    fingerprints that meet in a partition are compared with each other.  Where
    more meet, no pairs are formed: each fingerprint goes to all values within
    ``radius`` of it, and two of them are within ``2 * radius`` exactly if
    they share such a midpoint.
    """
    distance = 2 * radius
    probes = [(k, _signed(mask), flip) for k, (mask, t) in enumerate(plan(fps, distance))
              for flip in _flips([b for b in range(BITS) if mask >> b & 1], t)]
    ways = F.array(*(F.struct(F.lit(k).alias("part"), F.lit(mask).alias("mask"), F.lit(flip).alias("flip")) for k, mask, flip in probes))
    met = fps.select("fp", "node", F.explode(ways).alias("way")).select(
        "fp", "node", F.col("way.part").alias("part"), F.col("fp").bitwiseAND(F.col("way.mask")).bitwiseXOR(F.col("way.flip")).alias("value")
    )
    full = met.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket).select("part", "value")
    small = met.join(full, ["part", "value"], "left_anti").groupBy("part", "value").agg(F.collect_list(F.struct("fp", "node")).alias("met"))
    links = small.where(F.size("met") > 1).select("met").mapInArrow(_verify(distance), "a long, b long")
    crowded = met.join(full, ["part", "value"], "left_semi").select("fp", "node").distinct()
    around = F.explode(F.array(*(F.lit(flip) for flip in _flips(list(range(BITS)), radius))))
    middle = crowded.select("node", F.col("fp"), around.alias("flip")).groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
    # At most the values within ``radius`` of the midpoint meet there.
    gathered = middle.agg(F.collect_list("node").alias("near")).where(F.size("near") > 1)
    return links.unionByName(gathered.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b"))


def similar_documents(docs: DataFrame, radius: int = 1, bucket: int = BUCKET) -> DataFrame:
    """``doc_id, fp, component_id`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` among all documents reachable
    over fingerprints that differ in at most ``2 * radius`` bits.  Null and
    blank texts have fingerprint 0, linked like any other.  An empty table
    gives no rows; other columns are not looked at.  One text is held whole,
    with its words about ten times its size.
    """
    marked = stored(fingerprints(docs), "fingerprints")
    owners = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-owners")
    roots = component_roots(near_links(owners.where("node IS NOT NULL"), radius, bucket))
    found = owners.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return with_answers(marked, found, "fp").select("doc_id", "fp", "component_id")


def hex_digits(fp: Column | str) -> Column:
    """The 64 bits of a long as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the component of its near-duplicates."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", hex_digits("fp").alias("fingerprint"), "component_id")
