"""A map of bits that says which 64-bit keys may be in a set; those in the set always pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the largest map (16 MB); a set of more than a tenth of that lets more of the other keys through.
MOST_BITS = 27


class Sieve:
    def __init__(self, bits: int):
        self.bits = bits
        self.table = np.zeros(1 << (bits - 6), np.uint64)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number in the table for each key, and its bit there."""
        at = keys >> np.uint64(64 - self.bits)
        return (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        at, bit = self.places(keys)
        return self.table[at] & bit != 0


def sieve_of(rows: DataFrame, key: Callable[[pa.RecordBatch], np.ndarray]) -> Sieve:
    """The map of ``key`` over all ``rows``; at most ``1 << MOST_BITS`` bits come to the driver."""
    sieve = Sieve(int(np.clip(np.ceil(np.log2(16 * rows.count() + 1)), 6, MOST_BITS)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bit = sieve.places(key(batch))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bit.view(np.int64))], ["at", "bit"])

    marks = rows.mapInArrow(mark, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    sieve.table[marks["at"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return sieve
