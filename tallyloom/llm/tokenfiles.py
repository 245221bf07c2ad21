"""Token files: the ids of many documents end to end, with Elias-Fano coded boundaries.

A file is one block::

    magic, flags | documents without an id, documents, token ids | smallest doc_id | part, number in the part
    | length and bytes of the document ids | length and bytes of the boundaries | token ids

Files follow each other by part and number, whatever their names.  The
boundaries (the number of token ids up to each document's end) ascend and are
Elias-Fano coded.  So are the document ids where they ascend; documents in
another order have theirs as they are, after a bit for each that tells whether
it is missing.  Token ids are little-endian, of 16 bits where all fit and of
32 otherwise.
"""

from __future__ import annotations

import itertools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.textwords import slices, text_bytes
from tallyloom.session import scratch_path
from tallyloom.llm.workers import reused
from tallyloom.sources.tables import read_table

MAGIC = b"TOKF"
HEADER = struct.Struct("<4sB3xIQQQqQQ")
WIDE, ANY_ORDER = 1, 2
#: Token ids in a file, but for a longer document, which is a file of its own.
FILE_TOKENS = 4 << 20
#: Documents whose boundaries are decoded at a time.
READ_DOCUMENTS = 4096
#: Distinct parts of words whose token ids a worker keeps, parts that it hands to the tokenizer
#: at a time (each takes about a kilobyte there), and bytes of text that it encodes at a time.
KEPT_PARTS = 300_000
NEW_PARTS = 8192
ENCODED_BYTES = 4 << 20
#: Marks that never join the letters before them to one piece.
CLOSING = "!#$%&)*,-./:;=?]}"


class EliasFano:
    """Non-decreasing integers from 0 on, in about 2 + log2(largest / count) bits each.

    The low bits of all values stand side by side.  The high parts are coded
    in unary: value ``i`` sets bit ``high + i``, so the place of the ``i``-th
    set bit gives its high part back.  Counts of set bits per 64 bytes lead to
    it without a table of the values.
    """

    SHAPE = struct.Struct("<QQB")

    def __init__(self, coded: bytes):
        self.count, size, self.low_bits = self.SHAPE.unpack_from(coded)
        self.high = np.frombuffer(coded, np.uint8, size, self.SHAPE.size)
        self.low = np.frombuffer(coded, np.uint8, -1, self.SHAPE.size + size)
        ones = np.bitwise_count(self.high)
        self.upto = np.add.reduceat(ones, np.arange(0, size, 64), dtype=np.uint32).cumsum(dtype=np.uint64)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(n, 1)).bit_length() - 1)
        bits = np.zeros((largest >> low_bits) + n + 1, np.uint8)
        bits[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        high = np.packbits(bits, bitorder="little")
        return cls.SHAPE.pack(n, len(high), low_bits) + high.tobytes() + np.packbits(low.ravel(), bitorder="little").tobytes()

    def __getitem__(self, i: int) -> int:
        """The ``i``-th value."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.upto, i, side="right"))
        earlier = int(self.upto[block - 1]) if block else 0
        ones = np.flatnonzero(np.unpackbits(self.high[64 * block : 64 * block + 64], bitorder="little"))
        high = 512 * block + int(ones[i - earlier]) - i
        bit, low = i * self.low_bits, 0
        for k in range(self.low_bits):
            low |= (int(self.low[(bit + k) >> 3]) >> ((bit + k) & 7) & 1) << k
        return high << self.low_bits | low

    def part(self, start: int, stop: int) -> np.ndarray:
        """The values from the ``start``-th up to the ``stop``-th, read from the bytes that hold them."""
        if not 0 <= start < stop <= self.count:
            return np.zeros(0, np.uint64)
        block, last = np.searchsorted(self.upto, [start, stop - 1], side="right").tolist()
        earlier = int(self.upto[block - 1]) if block else 0
        ones = np.flatnonzero(np.unpackbits(self.high[64 * block : 64 * (last + 1)], bitorder="little"))
        high = 512 * block + ones[start - earlier : stop - earlier] - np.arange(start, stop)
        out = high.astype(np.uint64) << np.uint64(self.low_bits)
        byte, skipped = divmod(start * self.low_bits, 8)
        size = (stop - start) * self.low_bits
        bits = np.unpackbits(self.low[byte : byte + (skipped + size + 7) // 8], bitorder="little")[skipped : skipped + size]
        low = bits.reshape(stop - start, self.low_bits)
        for k in range(self.low_bits):
            out |= low[:, k].astype(np.uint64) << np.uint64(k)
        return out

    def values(self) -> np.ndarray:
        return self.part(0, self.count)


def pack_block(
    doc_ids: np.ndarray, nulls: int, ends: np.ndarray, ids: np.ndarray, place: tuple[int, int] = (0, 0), missing: np.ndarray | None = None
) -> bytes:
    """A file's bytes.

    ``nulls`` documents without an id stand first, then those of ``doc_ids``,
    ascending; or, with ``missing``, there is a value for each document in any
    order, and ``missing`` tells which of them stand for none.
    """
    least = int(doc_ids[0]) if len(doc_ids) and missing is None else 0
    wide = bool(len(ids)) and int(ids.max()) > 0xFFFF
    if missing is None:
        named = EliasFano.encode(doc_ids.astype(np.uint64) - np.uint64(least & 0xFFFFFFFFFFFFFFFF))
    else:
        named = np.packbits(missing).tobytes() + doc_ids.astype("<i8").tobytes()
    bounds = EliasFano.encode(ends)
    flags = WIDE * wide | ANY_ORDER * (missing is not None)
    head = HEADER.pack(MAGIC, flags, nulls, len(ends), len(ids), len(named), least, *place)
    return b"".join((head, named, struct.pack("<Q", len(bounds)), bounds, ids.astype("<u4" if wide else "<u2").tobytes()))


def unpack_block(block: bytes) -> tuple[tuple[int, int], list[int | None], EliasFano, np.ndarray]:
    """Place, document ids, boundaries and token ids of a file."""
    magic, flags, nulls, count, n_ids, size, least, *place = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = HEADER.size
    if flags & ANY_ORDER:
        missing = np.unpackbits(np.frombuffer(block, np.uint8, (count + 7) // 8, at), count=count)
        values = np.frombuffer(block, "<i8", count, at + (count + 7) // 8).tolist()
        names = [None if none else value for none, value in zip(missing, values)]
    else:
        named = EliasFano(block[at : at + size]).values() + np.uint64(least & 0xFFFFFFFFFFFFFFFF)
        names = [None] * nulls + named.astype(np.int64).tolist()
    at += size
    (size,) = struct.unpack_from("<Q", block, at)
    at += 8
    ends = EliasFano(block[at : at + size])
    return tuple(place), names, ends, np.frombuffer(block, "<u4" if flags & WIDE else "<u2", n_ids, at + size)


class TextEncoder:
    """Token ids of texts by a tokenizer file of the ``tokenizers`` library.

    ``by_word`` is for tokenizers that drop white space, lower-case ASCII and
    part letters from punctuation, so that a text's ids are those of its words
    and their parts, one after the other.  The ids of parts seen before are
    then reused; texts repeat few of them many times.
    """

    def __init__(self, path: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word = Tokenizer.from_file(path), by_word
        # Known parts of words have a number each, in their order; their ids stand end to end.
        self.number: dict[str, int] = {"": 0}
        self.ids, self.start, self.size = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.met_again = np.ones(1, bool)

    def _forget(self) -> None:
        """Drop the parts that were not met again since they were learned or last kept; most parts are rare."""
        kept = np.flatnonzero(self.met_again)
        names = list(self.number)
        self.number = {names[i]: k for k, i in enumerate(kept.tolist())}
        self.ids, self.size = _gather(self.ids, self.start, self.size, kept), self.size[kept]
        self.start = np.cumsum(self.size) - self.size
        self.met_again = np.arange(len(kept)) == 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and how many each text has."""
        texts = texts.fill_null("")
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return _flat(found), np.fromiter(map(len, found), np.int64, len(found))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        if len(self.number) > KEPT_PARTS:
            self._forget()
        parts = np.stack([self._numbers(part) for part in _parts(words.dictionary)], axis=1)[words.indices.to_numpy()]
        ids = _gather(self.ids, self.start, self.size, parts.ravel())
        upto = np.concatenate([[0], np.cumsum(self.size[parts].sum(1))])
        at = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, np.diff(upto[at])

    def _numbers(self, parts: pa.Array) -> np.ndarray:
        """The number of each part; the ids of new ones are found first."""
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = np.fromiter(map(self.number.get, distinct, itertools.repeat(0)), np.int64, len(distinct))
        self.met_again[known] = True
        if new := [p for p in distinct if p not in self.number]:
            found = [
                e.ids
                for low in range(0, len(new), NEW_PARTS)
                for e in self.tokenizer.encode_batch_fast(new[low : low + NEW_PARTS], add_special_tokens=False)
            ]
            ids, sizes = _flat(found), np.fromiter(map(len, found), np.int64, len(found))
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(sizes) - sizes])
            self.size, self.ids = np.concatenate([self.size, sizes]), np.concatenate([self.ids, ids])
            self.met_again = np.concatenate([self.met_again, np.zeros(len(new), bool)])
        return np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]


def _parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Letters, with A-Z as a-z, and the punctuation after them; any other word whole, with an empty second part."""
    core = pc.utf8_rtrim(words, characters=CLOSING)
    lettered = pc.utf8_is_alpha(core)
    first = pc.if_else(lettered, pc.ascii_lower(core), words)
    # As many closing marks as were cut off: they are all ASCII, one byte each.
    data, at = text_bytes(words)
    size = np.where(lettered.to_numpy(zero_copy_only=False), np.diff(at) - pc.binary_length(core).to_numpy(), 0)
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    tails = data[np.repeat(at[1:] - ends[1:], size) + np.arange(ends[-1])]
    return first, pa.Array.from_buffers(pa.string(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(tails)])


def encoder_of(path: str, by_word: bool) -> TextEncoder:
    """One encoder for successive tasks of a worker process, with the words it knows."""
    return reused((path, by_word), lambda: TextEncoder(path, by_word))


def _flat(rows: list) -> np.ndarray:
    return np.fromiter(itertools.chain.from_iterable(rows), np.uint32)


def _gather(ids: np.ndarray, start: np.ndarray, size: np.ndarray, which: np.ndarray) -> np.ndarray:
    """``ids[start[w]:start[w] + size[w]]`` for each ``w`` of ``which``, end to end."""
    size, start = size[which], start[which]
    ends = np.cumsum(size)
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]


def _packer(path: str, end_id: int, by_word: bool, file_tokens: int, any_order: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, held_ids = encoder_of(path, by_word), [], 0
        part, numbers = TaskContext.get().partitionId(), itertools.count()

        def block() -> pa.RecordBatch:
            names = pa.chunked_array([d for d, _, _ in held], pa.int64())
            missing = names.is_null().to_numpy() if any_order else None
            ends, ids = np.cumsum(np.concatenate([n for _, n, _ in held])), np.concatenate([i for _, _, i in held])
            known = (names.fill_null(0) if any_order else names.drop_null()).to_numpy()
            data = pack_block(known, names.null_count, ends, ids, (part, next(numbers)), missing)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["block"])

        for piece in slices(batches, most=ENCODED_BYTES):
            ids, sizes = encoder.encode(piece.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            if held and held_ids + len(ids) > file_tokens:
                yield block()
                held, held_ids = [], 0
            held.append((piece.column("doc_id"), sizes + 1, ids))
            held_ids += len(ids)
        if held:
            yield block()

    return pack


def row_order(docs: DataFrame) -> list[Column]:
    """What sorts the rows of ``docs`` as they were written: the number of the part file, then the row's place in it.

    Rows that do not come from Parquet files keep the order they have.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    order = [F.length(part), part, F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*order)
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    return order


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, by_word: bool = False, file_tokens: int = FILE_TOKENS,
    order: list[Column] | None = None,
) -> None:
    """Encode every text of ``docs`` and write the ids, ``end_id`` after each document, below ``path``.

    The documents stand in ascending order of ``order``, or else of ``doc_id``
    (null first, repeated ids by their text).  A null text is an empty one: its
    document holds the end id alone.  ``tokenizer`` is a file that every
    executor finds under the same path.
    """
    places = [c.alias(f"order{i}") for i, c in enumerate(order or [F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit("")))])]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"), *places)
    names = [f"order{i}" for i in range(len(places))]
    blocks = (
        rows.repartitionByRange(*names)
        .sortWithinPartitions(*names)
        .select("doc_id", "text")
        .mapInArrow(_packer(tokenizer, end_id, by_word, file_tokens, order is not None), "block binary")
    )
    # The text writer puts the bytes of a string down as they are; one row is one file.
    blocks.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column("content"):
            if not (block := block.as_py()):
                continue
            (part, number), doc_ids, ends, ids = unpack_block(block)
            wide = ids.astype("<u4")
            for low in range(0, ends.count, READ_DOCUMENTS):
                high = min(low + READ_DOCUMENTS, ends.count)
                upto = ends.part(low, high).astype(np.int64)
                starts = np.concatenate([[ends[low - 1] if low else 0], upto[:-1]]).astype(np.int64)
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), upto.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(upto), pa.int64()),
                        pa.array([number] * len(upto), pa.int64()),
                        pa.array(doc_ids[low:high], pa.int64()),
                        pa.array(starts),
                        pa.array(upto - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"],
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the token files below ``path``.

    ``start`` counts the token ids of all documents before it, in all files.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(
        _read_documents, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"
    ).checkpoint()
    # One row for each file.
    totals = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", "number", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    return found.join(bases, ["part", "number"]).select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return each one's place in them, read back."""
    return tokenized(read_table(spark, data_dir, "documents"), tokenizer_dir)


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None, order: list[Column] | None = None) -> DataFrame:
    """Token files of ``docs`` in the shared scratch folder, read back by :func:`read_token_files`.

    Without documents there are no files and no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, path, tokenizer, by_word=True, order=order)
    return read_token_files(spark, path)
