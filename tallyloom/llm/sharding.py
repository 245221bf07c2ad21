"""Contiguous shards of nearly equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.ordering import running_totals
from tallyloom.sources.tables import read_table


def shard_by_bytes(docs: DataFrame, n_shards: int = 8, large_group: float = 0.1) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs``.

    All rows stand in one order, by a hash of their text and then by
    ``doc_id``, so equal texts stand together; prefix sums of their sizes
    (UTF-8 bytes and an end mark) are cut at equal targets.  Groups of equal
    texts larger than ``large_group`` of a shard are given to shards first, as
    wholes, and the cuts leave room for them.  Where a cut would part a smaller
    group, it moves to the group's nearer end.  So a group is parted only if no
    shard has room for it.  ``slot`` numbers the rows of a shard from 0.

    A null text counts as empty; null or repeated ids are placed like others;
    an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = running_totals(rows, [F.col("text_hash"), F.col("text_crc32"), F.col("doc_id")], "size").checkpoint()
    target = (placed.agg(F.sum("size")).first()[0] or 0) / n_shards

    def extents(of: DataFrame) -> DataFrame:
        return of.groupBy("text_hash").agg(F.min("before").alias("low"), F.max(F.col("before") + F.col("size")).alias("high"))

    # At most n_shards / large_group groups, and n_shards - 1 that a cut falls into.
    large = [(r.low, r.high) for r in extents(placed).where(F.col("high") - F.col("low") > large_group * target).collect()]
    segments = _segments(large, target, n_shards)
    cuts = [start for start, _, is_cut in segments if is_cut]
    over = [(F.col("before") <= c) & (F.col("before") + F.col("size") > c) for c in cuts]
    parted = placed.where(_any(over)).select("text_hash").distinct() if cuts else placed.select("text_hash").limit(0)
    small = [(r.low, r.high) for r in extents(placed.join(F.broadcast(parted), "text_hash", "left_semi")).collect()]
    small = [(low, high) for low, high in small if high - low <= large_group * target]
    starts = [next((low if at - low <= high - at else high for low, high in small if is_cut and low < at < high), at) for at, _, is_cut in segments]

    # A row goes where its middle lies.
    segment = F.lit(-1)
    for start in starts:
        segment = segment + (F.col("before") + F.col("size") / 2 > start).cast("int")
    shards = F.array(*(F.lit(shard) for _, shard, _ in segments))
    sharded = placed.withColumn("segment", segment).withColumn("shard", F.get(shards, "segment"))
    held = sharded.groupBy("shard", "segment").agg(F.min("rank").alias("first_rank"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("segment", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first_rank")).alias("shift"))
    return sharded.join(F.broadcast(held), "segment").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") + F.col("shift")).alias("slot")
    )


def _segments(large: list[tuple[int, int]], target: float, n_shards: int) -> list[tuple[float, int, bool]]:
    """Start, shard and whether it is a cut, of each stretch of rows that goes to one shard.

    The largest of the ``large`` groups goes first, each to the emptiest shard
    if it fits there.  The rows between them fill the shards in turn.
    """
    room = [target] * n_shards
    whole = []
    for low, high in sorted(large, key=lambda group: (group[0] - group[1], group[0])):
        emptiest = max(range(n_shards), key=lambda k: room[k])
        if high - low <= room[emptiest]:
            room[emptiest] -= high - low
            whole.append((low, high, emptiest))
    segments, at, shard = [(0, 0, False)], 0, 0
    for low, high, of_group in [*sorted(whole), (target * n_shards, None, None)]:
        while shard < n_shards - 1 and low - at > room[shard]:
            at, shard = at + room[shard], shard + 1
            segments.append((at, shard, True))
        room[shard] -= low - at
        if high is not None:
            segments += [(low, of_group, False), (high, shard, False)]
            at = high
    return segments


def _any(conditions):
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal byte size."""
    return shard_by_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
