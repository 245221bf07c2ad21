"""Users with the most similar preferences: exact cosine neighbours without comparing all pairs.

A user's weights, divided by their length, are a direction.  Users with the
same direction share their neighbours, so directions are compared, not users,
and each stands for its first users in key order.

Directions with the same heaviest labels lie in the same blocks.  Every block
meets every other one within a task, which keeps only the best neighbours of
each direction: pairs are neither shuffled nor stored.  A direction skips a
block if even the largest weights on each label there would give a cosine
below those of the neighbours that it has already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import stored

#: Directions in a block; a power of two.
BLOCK = 4096
#: Blocks that one task compares a block with.
BLOCKS_PER_TASK = 64
#: Directions of a block that are compared at once.
ROWS = 512
#: More than rounding can change a cosine by.
SLACK = 1e-9


def _dot(a: Column, b: Column) -> Column:
    """Cosine of two directions: arrays of ``label, w`` in label order."""
    of_b = F.map_from_entries(b)
    return F.aggregate(a, F.lit(0.0), lambda sum_, x: sum_ + x["w"] * F.coalesce(F.try_element_at(of_b, x["label"]), F.lit(0.0)))


def directions(weights: DataFrame, keep: int) -> tuple[DataFrame, DataFrame]:
    """``row_key, id`` of every user with a weight other than 0, and ``id, vec, members`` of every direction.

    ``members`` are the first ``keep`` users of a direction in key order.
    """
    values = weights.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("label", "weight"))).alias("values"))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda sum_, x: sum_ + x["weight"] * x["weight"]))
    users = values.withColumn("length", length).where("length > 0").select(
        "row_key", F.transform("values", lambda x: F.struct(x["label"].alias("label"), (x["weight"] / F.col("length")).alias("w"))).alias("vec")
    )
    users = stored(users.withColumn("id", F.xxhash64("vec")), "user-directions")
    first = Window.partitionBy("id").orderBy("row_key")
    members = users.withColumn("place", F.row_number().over(first)).where(F.col("place") <= keep).groupBy("id").agg(
        F.first("vec").alias("vec"), F.array_sort(F.collect_list("row_key")).alias("members")
    )
    return users.select("row_key", "id"), stored(members, "directions")


def _blocks(found: DataFrame, keep: int) -> DataFrame:
    """``block, held``: the directions in blocks, each in the order of its directions' first users."""
    by_weight = F.array_sort("vec", lambda a, b: F.when(F.abs(a["w"]) > F.abs(b["w"]), -1).when(F.abs(a["w"]) < F.abs(b["w"]), 1).otherwise(0))
    order = [F.transform(by_weight, lambda x: x["label"]), F.col("vec"), F.col("id")]
    one = F.struct(F.col("members")[0].alias("first"), "id", (F.size("members") < keep).alias("asks"), "vec")
    near = found.repartitionByRange(*order).sortWithinPartitions(*order).select(one.alias("one"), F.monotonically_increasing_id().alias("at"))
    return stored(near.groupBy(F.shiftright("at", BLOCK.bit_length() - 1).alias("block")).agg(F.array_sort(F.collect_list("one")).alias("held")), "direction-blocks")


def candidate_pairs(found: DataFrame, keep: int) -> DataFrame:
    """``id, other, similarity``: for each direction, at least its ``keep`` nearest ones, itself included.

    Only directions that share a label are near.  Equal cosines go by the
    first user.  Directions with ``keep`` users of their own need no others.
    """
    blocks = _blocks(found, keep)
    n = blocks.count() or 1
    others = blocks.select(F.col("block").alias("other_block"), F.col("held").alias("other_held")).repartition(-(-n // BLOCKS_PER_TASK))
    met = blocks.repartition(n).join(others.hint("shuffle_replicate_nl"))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            block, held, other_block, other_held = batch.columns
            for i in range(batch.num_rows):
                if block[i] != now:
                    now, own = block[i], _Directions(held.slice(i, 1))
                    best = np.full((len(own.ids), keep), -np.inf)
                    for at, _, cosine, place in own.nearest(own, best[:, 0], keep):
                        best[at, place] = cosine
                    best.sort(axis=1)
                same = other_block[i] == now
                other = own if same else _Directions(other_held.slice(i, 1))
                for at, to, cosine, place in own.nearest(other, best[:, 0].copy(), keep):
                    if not same:
                        rows, row = np.unique(at, return_inverse=True)
                        more = np.full((len(rows), keep), -np.inf)
                        more[row, place] = cosine
                        best[rows] = np.sort(np.hstack([best[rows], more]), axis=1)[:, -keep:]
                    yield pa.RecordBatch.from_arrays([pa.array(own.ids[at]), pa.array(other.ids[to]), pa.array(cosine)], ["id", "other", "similarity"])

    return met.mapInArrow(nearest, "id long, other long, similarity double")


class _Directions:
    """The directions of one block: their ids, and the direction, label and weight of each entry."""

    def __init__(self, held: pa.ListArray):
        _, ids, asks, vecs = held.flatten().flatten()
        self.ids, self.asks = ids.to_numpy(), asks.to_numpy(zero_copy_only=False)
        self.at = np.repeat(np.arange(len(ids)), pc.list_value_length(vecs).to_numpy())
        self.label, w = vecs.flatten().flatten()
        self.w = w.to_numpy()

    def nearest(self, other: _Directions, least: np.ndarray, keep: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Positions here and in ``other``, cosine and place of the up to ``keep`` nearest with a cosine of ``least`` or more."""
        labels = pc.unique(self.label)
        labels = labels.take(pc.sort_indices(labels))
        mine = pc.index_in(self.label, labels).to_numpy()
        theirs = pc.fill_null(pc.index_in(other.label, labels), len(labels)).to_numpy()
        high, low = np.zeros(len(labels) + 1), np.zeros(len(labels) + 1)
        np.maximum.at(high, theirs, other.w)
        np.minimum.at(low, theirs, other.w)
        most = np.bincount(self.at, np.maximum(self.w * high[mine], self.w * low[mine]), len(self.ids))
        asking = np.flatnonzero(self.asks & (most >= least - SLACK))
        order = np.argsort(theirs, kind="stable")
        ends = np.searchsorted(theirs[order], np.arange(len(labels) + 1))
        for start in range(0, len(asking), ROWS):
            rows = asking[start : start + ROWS]
            row_of = np.full(len(self.ids), -1)
            row_of[rows] = np.arange(len(rows))
            entries = np.flatnonzero(row_of[self.at] >= 0)
            entries = entries[np.argsort(mine[entries], kind="stable")]
            starts = np.searchsorted(mine[entries], np.arange(len(labels) + 1))
            # Label by label, so that each sum has the order of the labels; what shares none stays at minus infinity.
            cosines = np.full((len(rows), len(other.ids)), -np.inf)
            for k in range(len(labels)):
                a, b = entries[starts[k] : starts[k + 1]], order[ends[k] : ends[k + 1]]
                if len(a) and len(b):
                    cell = np.ix_(row_of[self.at[a]], other.at[b])
                    so_far = cosines[cell]
                    so_far[so_far == -np.inf] = 0.0
                    cosines[cell] = so_far + np.outer(self.w[a], other.w[b])
            some = np.flatnonzero(cosines.max(axis=1) >= np.maximum(least[rows], -2.0))
            if not len(some):
                continue
            rows, cosines = rows[some], cosines[some]
            last = np.maximum(least[rows], -2.0)
            if cosines.shape[1] > keep:
                last = np.maximum(last, np.partition(cosines, -keep, axis=1)[:, -keep])
            at, to = np.nonzero(cosines >= last[:, None])
            cosine = cosines[at, to]
            by_place = np.lexsort((to, -cosine, at))
            at, to, cosine = at[by_place], to[by_place], cosine[by_place]
            place = np.arange(len(at)) - np.searchsorted(at, at)
            kept = place < keep
            yield rows[at[kept]], to[kept], cosine[kept], place[kept]


def most_similar(weights: DataFrame, k: int = 5) -> DataFrame:
    """``row_key, rank, other, similarity``: for each user, the ``k`` others with the largest cosine.

    ``weights(row_key, label, weight)`` holds a label of a user once.  Only
    users that share a label are neighbours; users without a weight other than
    0 are left out.  Ties go by key in byte order.
    """
    keep = k + 1  # a user may stand among the first of its own direction
    users, found = directions(weights, keep)
    near = candidate_pairs(found, keep).join(found.select(F.col("id").alias("other"), "members"), "other").select("id", "other", "members", "similarity")
    alone = found.where(F.size("members") >= keep).select("id", F.col("id").alias("other"), "members", _dot(F.col("vec"), F.col("vec")).alias("similarity"))
    each = near.unionByName(alone).select("id", "similarity", F.explode("members").alias("other"))
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    top = each.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep)
    lists = top.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "other", "similarity"))).alias("top"))
    own = F.slice(F.filter("top", lambda x: x["other"] != F.col("row_key")), 1, k)
    return users.join(lists, "id").select("row_key", F.posexplode(own).alias("at", "near")).select(
        "row_key", (F.col("at") + 1).cast("int").alias("rank"), "near.other", "near.similarity"
    )
