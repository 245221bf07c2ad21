"""Bounded-memory summaries for frequent items.

``frequent_items`` keeps a Misra-Gries summary of at most ``k`` counters per
task, fed by Arrow batches (vectorized ``value_counts``), and merges the task
summaries with one small aggregate.  Every estimate is a lower bound that
misses the true count by at most ``N / (k + 1)`` over ``N`` input rows, so
heavy items are found without holding one counter per distinct value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, est long, n long"


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            col = batch["item"]
            n += len(col)
            counts = col.value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "est": counters.values.astype("int64")})
        out["n"] = 0
        yield pd.concat([out, pd.DataFrame({"item": [None], "est": [0], "n": [n]})], ignore_index=True)

    return summarize


def frequent_items(values: DataFrame, column: str, k: int) -> tuple[DataFrame, int]:
    """Merged summary ``item, est`` of ``column`` and the number of input rows.

    The merged summary holds at most ``k`` items per task; it is written to
    the shared checkpoint folder so that reading the row total (one number
    to the driver) does not scan the input again.
    """
    per_task = values.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _misra_gries(k), _SUMMARY_SCHEMA
    )
    merged = (
        per_task.groupBy("item")
        .agg(F.sum("est").cast("bigint").alias("est"), F.sum("n").cast("bigint").alias("n"))
        .checkpoint(eager=True)
    )
    total = merged.where(F.col("item").isNull()).select("n").first()
    n = 0 if total is None or total["n"] is None else int(total["n"])
    return merged.where(F.col("item").isNotNull()).select("item", "est"), n
