"""Exact deduplication: radix tries find the owner of every distinct text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.textwords import slices
from tallyloom.sources.tables import read_table

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
TRIE_BYTES = 64 << 20
#: What a node takes in memory beside the bytes of its label.
NODE_BYTES = 320


class Trie:
    """Compressed radix trie of byte strings.

    A node is ``[label, children by first byte, value]``; the value of a
    terminal node is ``merge`` over all values put under its string.
    """

    def __init__(self, merge: Callable[[Any, Any], Any]):
        self.merge = merge
        self.root: list = [b"", {}, None]
        #: Bytes in memory, in all and below each first byte.
        self.size = 0
        self.held: dict[int, int] = {}

    def _grow(self, first: int, size: int) -> None:
        self.size += size
        self.held[first] = self.held.get(first, 0) + size

    def put(self, key: bytes, value: Any) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, value]
                self._grow(key[0], NODE_BYTES + len(key) - at)
                return
            label = child[0]
            if not key.startswith(label, at):
                shared = _shared(label, key[at : at + len(label)])
                child = [label[:shared], {label[shared]: [label[shared:], *child[1:]]}, None]
                node[1][key[at]] = child
                label = child[0]
                self._grow(key[0], NODE_BYTES)
            node, at = child, at + len(label)
        node[2] = value if node[2] is None else self.merge(node[2], value)

    def take(self, first: int) -> Iterator[tuple[bytes, Any]]:
        """Remove the subtree of strings that begin with byte ``first`` and return its entries."""
        self.size -= self.held.pop(first)
        yield from _entries(self.root[1].pop(first), b"")

    def take_all(self) -> Iterator[tuple[bytes, Any]]:
        if self.root[2] is not None:
            yield b"", self.root[2]
            self.root[2] = None
        for first in list(self.root[1]):
            yield from self.take(first)


def _entries(node: list, before: bytes) -> Iterator[tuple[bytes, Any]]:
    waiting = [(node, before)]
    while waiting:
        (label, children, value), before = waiting.pop()
        key = before + label
        if value is not None:
            yield key, value
        waiting += [(child, key) for child in children.values()]


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of ``a`` and ``b``."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _merge_owners(keep_largest: bool) -> Callable:
    best = max if keep_largest else min

    def merge(a: tuple, b: tuple) -> tuple:
        owners = [x for x in (a[0], b[0]) if x is not None]
        return best(owners) if owners else None, a[1] + b[1]

    return merge


def _owners(keep_largest: bool, limit: int) -> Callable:
    """Fold rows ``text, owner, copies`` by text, as far as a trie of ``limit`` bytes goes.

    A trie that outgrows the limit gives up its largest subtree; a text that
    comes again later then has two rows, which the next step folds.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(_merge_owners(keep_largest))
        for piece in slices(batches):
            texts, owners, copies = (c.to_pylist() for c in piece.columns)
            for text, owner, n in zip(texts, owners, copies):
                trie.put((text or b"").translate(LOWER_ASCII), (owner, n))
                while trie.size > limit:
                    yield from _batches(trie.take(max(trie.held, key=trie.held.get)))
        yield from _batches(trie.take_all())

    return fold


def _batches(entries: Iterator[tuple[bytes, tuple]], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for text, (owner, n) in entries:
        rows.append((text, owner, n))
        size += len(text) + 24
        if size > most:
            yield _owner_batch(rows)
            rows, size = [], 0
    if rows:
        yield _owner_batch(rows)


def _owner_batch(rows: list[tuple]) -> pa.RecordBatch:
    text, owner, copies = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(text, pa.binary()), pa.array(owner, pa.int64()), pa.array(copies, pa.int64())],
        ["text", "owner", "copies"],
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches):
        texts = piece.column("text").to_pylist()
        found = [hashlib.sha256((t or b"").translate(LOWER_ASCII)).digest() for t in texts]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])


def exact_duplicates(docs: DataFrame, keep_largest: bool = True, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` of every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z.  Each task
    first folds its own rows in a radix trie of whole texts whose terminal
    nodes hold the owner (the largest ``doc_id``, or the smallest) and the
    number of copies, so that a group of copies costs one row per task.
    Partitions by length and content hash fold those again.  ``digest`` is
    the SHA-256 of the lower-cased text.

    A null text counts as empty.  A null id never owns a group that has
    another; rows that repeat one id and text are the same document and are
    kept or dropped together.
    """
    rows = docs.select(F.col("text").cast("binary").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    fold = _owners(keep_largest, trie_bytes)
    schema = "text binary, owner long, copies long"
    best = F.max if keep_largest else F.min
    own = rows.select("text", F.col("doc_id").alias("owner"), F.lit(1).cast("long").alias("copies")).mapInArrow(fold, schema)
    owners = (
        own.repartition(F.octet_length("text"), F.xxhash64("text"))
        .mapInArrow(fold, schema)
        .groupBy(F.unhex(F.sha2("text", 256)).alias("digest"))
        .agg(best("owner").alias("keep_id"), F.sum("copies").alias("group_size"))
    )
    digests = rows.mapInArrow(_digests, "doc_id long, digest binary")
    return digests.join(owners, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
