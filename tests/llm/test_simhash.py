"""Fingerprints and their links against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyloom.llm import simhash
from tallyloom.llm.joining import with_answers

from .helpers import ODD, documents, prose


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(fps):
    """Smallest id reachable over values that differ in at most two bits."""
    root = {i: i for i in fps}
    values = np.array(list(fps.values()), np.uint64)
    ids = list(fps)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, value in zip(ids, values):
        for k in np.flatnonzero(np.bitwise_count(values ^ value) <= 2):
            a, b = sorted((top(i), top(ids[k])))
            root[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 2])
def test_documents_match_brute_force(spark, bucket):
    long = prose(5, 800).split()
    edited = [" ".join([*long[:k], "new", *long[k + 1 :]]) for k in range(0, 800, 40)]
    texts = [*ODD, *edited, *(prose(i, 3 + i % 9, 12) for i in range(120)), "two words", "Two Words", "", None]
    rows = simhash.similar_documents(documents(spark, texts), bucket=bucket).collect()
    fps = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fp"] % 2**64 for r in rows} == fps
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_components(fps)


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 8])
def test_links_of_clustered_values(spark, bucket):
    """Chains and clouds of values around a few centres, made up for the test."""
    pick, values = random.Random(3), set()
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(150):
            values.add(value)
            value ^= 1 << pick.randrange(64)
            if pick.random() < 0.4:
                value ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
    fps = dict(enumerate(sorted(values)))
    rows = spark.createDataFrame([(simhash._signed(v), i) for i, v in fps.items()], "fp long, node long")
    found = simhash.component_roots(simhash.near_links(rows, bucket=bucket))
    roots = {i: i for i in fps} | {r["node"]: r["root"] for r in found.collect()}
    assert roots == brute_components(fps)


def test_thresholds_add_up_and_avoid_costly_partitions():
    costs = np.array([[1.0, 50.0, 90.0], [1.0, 5.0, 90.0], [100.0, 200.0, 300.0]])
    assert simhash.thresholds(costs, 0) == (6.0, [0, 1, -1])


def test_no_documents(spark):
    assert simhash.similar_documents(documents(spark, ODD).limit(0)).count() == 0


def test_answers_of_heavy_and_rare_keys(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 400, -1).otherwise(F.col("id")).alias("k"), "id")
    answers = rows.select("k").distinct().withColumn("answer", F.col("k") * 2)
    joined = with_answers(rows, answers, "k", most=10)
    assert joined.count() == 1000 and joined.where("answer <> 2 * k").count() == 0


def test_documents_query(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    rows = simhash.document_fingerprints(spark, small).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    fps = {i: brute_fingerprint(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{v:016x}" for i, v in fps.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_components(fps)
