"""Phrases against a brute-force count."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from tallyloom.llm import phrases, sieve

from .helpers import ODD, documents


def brute_phrases(rows, least=10, top=2000):
    """``lang, rank, phrase, a, l, r, n, score`` of ``rows`` of text and language."""
    counts, found = {}, []
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for part in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", part)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in kept.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * own[q]}
        scored = []
        for p, a in kept.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def test_phrases_match_brute_force(spark):
    pick = random.Random(4)
    marks = ["", "", "", "", ",", ".", "!\n", "\x0b", "\t"]
    texts = [" ".join(pick.choice("aA bB c d é 漢字 x-y 'q".split()) + pick.choice(marks) for _ in range(pick.randrange(80))) for _ in range(150)]
    df = documents(spark, [*ODD, *texts, "new york city " * 30, "a. b"])
    want = brute_phrases([(r["text"], r["lang"]) for r in df.collect()], top=40)
    assert len(want) > 60 and sorted(map(tuple, phrases.mine_phrases(df, top=40).collect())) == want
    assert phrases.mine_phrases(df.limit(0)).count() == 0
    assert phrases.mine_phrases(df.where("text IS NULL")).count() == 0


def test_a_full_sieve_changes_nothing(spark, monkeypatch):
    df = documents(spark, ["one two three four. two three " * 12, "four one two " * 11])
    want = sorted(map(tuple, phrases.mine_phrases(df).collect()))
    monkeypatch.setattr(sieve, "MOST_BITS", 6)
    assert sorted(map(tuple, phrases.mine_phrases(df).collect())) == want


def test_documents_query(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, phrases.document_phrases(spark, small).collect())) == brute_phrases(docs)
