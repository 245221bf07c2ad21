"""Words of Arrow text columns as flat numpy arrays: where they lie, their hashes and their windows.

A task works through its rows in slices of about a megabyte of text, so memory
stays bounded whatever the partition holds (one text longer than a slice is a
slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

U64 = np.uint64
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each value of ``x`` (a bijection)."""
    x = np.asarray(x, U64).copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> U64(shift)
        x *= U64(factor)
    x ^= x >> U64(31)
    return x


class _Base:
    """Powers of an odd number and of its inverse modulo 2**64, as far as asked for."""

    def __init__(self, value: int):
        self.steps = (U64(value), U64(pow(value, -1, 1 << 64)))
        self.tables = (np.ones(1, U64), np.ones(1, U64))

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 2 * len(self.tables[0]))
            made = []
            for step in self.steps:
                row = np.full(size, step, U64)
                row[0] = 1
                made.append(np.cumprod(row))
            self.tables = (made[0], made[1])
        return self.tables[0][:n], self.tables[1][:n]


_BYTES, _WORDS = _Base(0x9E3779B97F4A7C15), _Base(0xC2B2AE3D27D4EB4F)


class Alphabet:
    """Which bytes belong to words, and which byte stands for each of them."""

    def __init__(self, word_bytes: Iterable[int], fold_case: bool):
        self.inside = np.zeros(256, bool)
        self.inside[list(word_bytes)] = True
        stands_for = np.arange(256)
        if fold_case:
            stands_for[65:91] += 32
        self.values = mixed(stands_for + 1)
        self.spelled = stands_for.astype(np.uint8)


#: Words are runs of anything but ASCII white space, unchanged.
PLAIN = Alphabet([b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D], fold_case=False)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
FOLDED = Alphabet([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)], fold_case=True)


class Words(NamedTuple):
    """The words of several texts, one after the other.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, where text ``i`` fills
    ``texts[i]:texts[i + 1]``.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    texts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    data, at = text_bytes(texts)
    n = len(data)
    here = np.zeros(n + 1, bool)
    here[:n] = alphabet.inside[data]
    before = np.zeros(n + 1, bool)
    before[1:] = here[:n]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    start = np.flatnonzero(here & (~before | edge))
    end = np.flatnonzero(before & (~here | edge))
    up, down = _BYTES.powers(n + 1)
    sums = np.zeros(n + 1, U64)
    np.cumsum(alphabet.values[data] * up[:n], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(U64))
    return Words(hashes, start, end, np.searchsorted(start, at), data, at)


def text_of_word(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), words.counts)


def keys_by_language(words: Words, langs: pa.Array) -> np.ndarray:
    """A key for each word, by its text's language: equal words of two languages differ."""
    coded = langs.dictionary_encode()
    salt = np.array([xxhash.xxh64_intdigest(x.encode()) for x in coded.dictionary.to_pylist()], U64)
    return mixed(words.hashes ^ salt[coded.indices.to_numpy()[text_of_word(words)]])


def spelled(words: Words, which: np.ndarray, alphabet: Alphabet) -> pa.Array:
    """The words at positions ``which``, in the bytes that stand for their own."""
    size = words.end[which] - words.start[which]
    at = np.zeros(len(which) + 1, np.int64)
    np.cumsum(size, out=at[1:])
    data = alphabet.spelled[words.data[np.repeat(words.start[which] - at[:-1], size) + np.arange(at[-1])]]
    return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(at), pa.py_buffer(data)]).cast(pa.string())


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, whatever texts they belong to."""
    total = len(hashes)
    if total < n:
        return np.zeros(0, U64)
    up, down = _WORDS.powers(total + 1)
    sums = np.zeros(total + 1, U64)
    np.cumsum(hashes * up[:total], out=sums[1:])
    return mixed((sums[n:] - sums[:-n]) * down[: total - n + 1])


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``n`` words of one text start, and the hash of each."""
    found = rolling(hashes, n)
    begin = np.arange(len(found))
    begin = begin[begin + n <= np.repeat(first[1:], np.diff(first))[: len(found)]]
    return begin, found[begin]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``most`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + most, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high
