"""Divergence of sources against a brute-force count."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyloom.llm import divergence
from tallyloom.llm.perfecthash import PerfectHash

from .helpers import ODD, documents


def brute_audit(rows, top=200):
    """``lang, source, part, item, value, rank`` of ``rows`` of text, language and source."""
    counts, seen, found = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or ""][source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        kept = [t for t, n in seen[lang].items() if n >= 3]

        def shares(own):
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 1) // total for t in kept}

        p = {s: shares(own) for s, own in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            own = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                found += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("options", [{}, {"sent": 0}, {"shard": 7, "cells": 90}])
def test_audit_matches_brute_force(spark, options, monkeypatch):
    """Few terms sent, many shards and few counters give the same as the usual sizes."""
    if options:
        monkeypatch.setattr(divergence, "COMPARED", 64)
    pick = random.Random(6)
    words = [f"{a}{b}" for a in "abcdeé漢" for b in "XyzÜ"] + ["one-two", "3x", "--"]
    texts = [" ".join(pick.choice(words[: 5 + i % 26]) for _ in range(pick.randrange(60))) for i in range(160)]
    df = documents(spark, [*ODD, *texts])
    want = brute_audit([(r["text"], r["lang"], r["source"]) for r in df.collect()], top=9)
    assert sorted(map(tuple, divergence.audit_sources(df, top=9, **options).collect())) == want


def test_no_terms(spark):
    df = documents(spark, ["rare words", None, "1 2 3", "other"])
    rows = divergence.audit_sources(df).collect()
    assert {r["part"] for r in rows} <= {"pair"} and all(r["value"] == 0 for r in rows)
    assert divergence.audit_sources(df.limit(0)).count() == 0


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    table = PerfectHash(keys[:10_000])
    assert sorted(table.find(keys[:10_000])) == list(range(10_000))
    assert (table.find(keys[10_000:]) == -1).all()
    assert list(PerfectHash(keys[:0]).find(keys[:2])) == [-1, -1]


def test_documents_query(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, divergence.document_sources(spark, small).collect())) == brute_audit(docs)
