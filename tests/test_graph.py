"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

from tallyloom.operators import graph
from tallyloom.operators.graph import component_roots, connected_components, visit_edges
from tallyloom.plans import traffic_jobs as TJ


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, ip in edges:
        a, b = find(("u", uid)), find(("i", ip))
        if a != b:
            parent[a] = b
    groups = {}
    for uid, _ in edges:
        groups.setdefault(find(("u", uid)), set()).add(uid)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_components_match_union_find(spark, sf_dir):
    got = {r["uid"]: (r["component"], r["size"]) for r in TJ.visitor_address_components(spark, sf_dir).collect()}
    edges = [(r["uid"], r["ip"]) for r in visit_edges(TJ.parse_access_log(spark, sf_dir)).collect()]
    assert got == _union_find(edges)


def test_long_chain_and_isolated(spark):
    # A chain u0 - a0 - u1 - a1 - ... needs pointer jumping to settle quickly.
    rows = []
    for i in range(40):
        rows.append((f"u{i:02d}", f"a{i:02d}"))
        rows.append((f"u{i + 1:02d}", f"a{i:02d}"))
    rows.append(("zz", "lonely"))
    rows.append(("", "a00"))
    edges = visit_edges(spark.createDataFrame(rows, "uid string, ip string"))
    got = {r["uid"]: (r["component"], r["size"]) for r in connected_components(edges).collect()}
    assert got["u40"] == ("u00", 41) and got["zz"] == ("zz", 1) and "" not in got


def test_long_chains_settle_in_few_rounds(spark):
    n = 2000
    order = list(range(n))
    random.Random(7).shuffle(order)
    for names in (order, list(range(n - 1, -1, -1))):
        rows = [(f"u{names[i]:05d}", f"a{j:05d}") for i in range(n) for j in (i, i + 1)]
        found = connected_components(spark.createDataFrame(rows, "uid string, ip string")).collect()
        assert len(found) == n and {(r["component"], r["size"]) for r in found} == {("u00000", n)}


def test_links_over_many_tasks(spark):
    """Random links, a chain, a node linked with itself and nulls, in tasks of few links each."""
    dice = random.Random(3)
    links = [(dice.randrange(300), dice.randrange(300)) for _ in range(180)]
    links += [(1000 - i, 999 - i) for i in range(60)] + [(5000, 5000), (None, 6000), (None, None)]
    smallest = {node: node for link in links for node in link if node is not None}
    for _ in smallest:
        for a, b in links:
            if None not in (a, b):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    frame = spark.createDataFrame(links, "a long, b long")
    for size in (70, 1_000_000):
        found = component_roots(frame, links_per_task=size).collect()
        assert len(found) == len(smallest) and {r["node"]: r["root"] for r in found} == smallest
    assert component_roots(frame.limit(0)).count() == 0


def test_joins_split_the_links_of_one_node_early(spark, monkeypatch):
    name = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    before, seen, step = spark.conf.get(name), [], graph._star_step
    monkeypatch.setattr(graph, "_star_step", lambda links: seen.append(spark.conf.get(name)) or step(links))
    found = component_roots(spark.range(1, 200).selectExpr("id AS a", "0L AS b"), links_per_task=50).collect()
    assert len(found) == 200 and {r["root"] for r in found} == {0}
    assert set(seen) == {"64m"} and spark.conf.get(name) == before
