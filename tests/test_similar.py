"""Nearest users against a comparison of all pairs."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from tallyloom.operators import similar as S
from tallyloom.plans import cell_jobs as CJ


def brute(weights, k=5):
    """``row_key, rank, other, similarity`` from all pairs of users that share a label."""
    users, holders, found = defaultdict(dict), defaultdict(set), set()
    for key, label, w in weights:
        users[key][label] = w
    for key, own in list(users.items()):
        length = 0.0
        for label in sorted(own, key=str.encode):
            length += own[label] * own[label]
        if length == 0:
            del users[key]
            continue
        users[key] = {label: own[label] / math.sqrt(length) for label in sorted(own, key=str.encode)}
        for label in own:
            holders[label].add(key)
    for key, own in users.items():
        near = []
        for other in set().union(*(holders[label] for label in own)) - {key}:
            cosine = 0.0
            for label, w in own.items():
                cosine += w * users[other].get(label, 0.0)
            near.append((-cosine, other))
        found |= {(key, rank, other, -cosine) for rank, (cosine, other) in enumerate(sorted(near)[:k], 1)}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_users(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    held = CJ.visible_cells(spark, data_dir).where("family = 'favor' AND value IS NOT NULL AND NOT isnan(value)")
    want = brute([(r["row_key"], r["qualifier"], r["value"]) for r in held.collect()])
    assert {tuple(r) for r in CJ.similar_users(spark, data_dir).collect()} == want


def test_zero_and_negative_weights_and_equal_users(spark):
    pick = random.Random(8)
    rows = [(f"u{i:03d}", label, float(pick.choice([-2, -1, 0, 0, 1, 2, 3]))) for i in range(200) for label in pick.sample("abcdefgh", 1 + i % 4)]
    rows += [(f"same{i:02d}", label, 1.0) for i in range(20) for label in "ab"] + [("alone", "z", 4.0), ("nothing", "a", 0.0)]
    df = spark.createDataFrame(rows, "row_key string, label string, weight double")
    # Directions that are equal but for rounding may change places.
    got = {(r["row_key"], r["rank"], round(r["similarity"], 12)) for r in S.most_similar(df).collect()}
    assert got == {(key, rank, round(cosine, 12)) for key, rank, _, cosine in brute(rows)}
    assert S.most_similar(df.limit(0)).count() == 0


def test_most_pairs_are_skipped(spark):
    """Three times the users make far fewer than nine times the pairs."""
    compared = []
    for n in (3000, 9000):
        pick = random.Random(9)
        rows = [(f"u{i:05d}", label, pick.uniform(1, 10)) for i in range(n) for label in pick.sample("abcdef", 2)]
        _, found = S.directions(spark.createDataFrame(rows, "row_key string, label string, weight double"), 6)
        compared.append(S.candidate_pairs(found, 6).count())
    assert compared[1] < 4.5 * compared[0] and compared[1] < 0.03 * 9000**2


@pytest.mark.parametrize("block", [16, 4096])
def test_only_the_nearest_leave_a_task(spark, monkeypatch, block):
    """Pairs are neither shuffled nor stored, and blocks of any size give the same neighbours."""
    monkeypatch.setattr(S, "BLOCK", block)
    monkeypatch.setattr(S, "BLOCKS_PER_TASK", 3)
    pick = random.Random(10)
    rows = [(f"u{i:03d}", label, pick.uniform(-2, 10)) for i in range(300) for label in pick.sample("abcdefgh", 1 + i % 4)]
    df = spark.createDataFrame(rows, "row_key string, label string, weight double")
    assert {tuple(r) for r in S.most_similar(df).collect()} == brute(rows)
    _, found = S.directions(df, 6)
    if block > 300:
        assert S.candidate_pairs(found, 6).count() <= 6 * found.count()
