"""Connected components: union-find within tasks, star steps between them.

Links go to tasks of at most :data:`LINKS_PER_TASK`.  Each task hangs the
nodes it sees on the smallest one that its links join them with.  If there is
one task, that is the answer.  Otherwise a large-star and a small-star step
follow, which hang the neighbours of every node on the smallest one among
them: first those larger than the node, then the others.  Both steps are
``min`` aggregates, which fold a node with very many neighbours in every task
before the shuffle, and joins on the node, whose large partitions adaptive
execution can split.  Components stay the same throughout, and the number of
rounds grows with the logarithm of the graph's size, however its nodes are
numbered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root, short_lived_shuffles, small_join_parts

#: Bounds what one task holds: two values and two numbers for each link.
LINKS_PER_TASK = 1_000_000


def visit_edges(visits: DataFrame) -> DataFrame:
    """Distinct ``uid, ip`` pairs, leaving out empty addresses and visitors."""
    return (
        visits.where((F.col("ip") != "") & (F.col("uid") != ""))
        .select("uid", "ip")
        .distinct()
    )


def component_roots(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``: the smallest node that it is linked with.

    Nodes are values of any one type that can be ordered; a null is no node.
    The links of each round are written to the shared checkpoint folder, so a
    lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    with short_lived_shuffles(links.sparkSession), small_join_parts(links.sparkSession):
        now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a IS NOT NULL").checkpoint()
        while True:
            tasks = -(-now.count() // links_per_task) or 1
            now = now.repartition(tasks).mapInArrow(_joined, now.schema).checkpoint()
            if tasks == 1:
                break
            before, now = _state(now), _star_step(now)
            if _state(now) == before:
                now = now.groupBy("a").agg(F.min("b").alias("b"))
                break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a task's links ``a, b``, itself included, with the smallest one that they join it with."""
    ends = [(batch.column("a"), batch.column("b")) for batch in batches if batch.num_rows]
    if not ends:
        return
    a, b = (pa.chunked_array(list(end)) for end in zip(*ends))
    nodes = pc.unique(pa.chunked_array(a.chunks + b.chunks))
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = (pc.index_in(end, nodes).to_numpy() for end in (a, b))
    root = np.arange(len(nodes))
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
        a, b = a[apart], b[apart]
    yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root))], ["a", "b"])


def _star_step(links: DataFrame) -> DataFrame:
    """``links`` after a large-star and a small-star step; links of nodes with themselves stay."""
    apart = links.where("a <> b")
    both = apart.unionByName(apart.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("root"))
    small = large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return small.unionByName(least.withColumnRenamed("root", "b")).unionByName(links.where("a = b")).distinct().checkpoint()


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links between different nodes; the same for the same set of links."""
    return tuple(links.where("a <> b").agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``uid, component, size`` for every visitor of the ``uid, ip`` edges.

    ``component`` is the smallest uid (UTF-8 byte order) of the visitor's
    component and ``size`` the number of visitors in it.  Each visitor is
    linked with the smallest visitor of each of its addresses.
    """
    first = edges.groupBy("ip").agg(F.min("uid").alias("b"))
    roots = component_roots(edges.join(first, "ip").select(F.col("uid").alias("a"), "b"))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return roots.join(sizes, "root").select(F.col("node").alias("uid"), F.col("root").alias("component"), "size")
