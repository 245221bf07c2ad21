"""Small document tables for tests of text preparation; all content is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, row string"


def prose(seed: int, n: int, words: int = 3000) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(words)}" for _ in range(n))


def documents(spark, texts):
    """One row for each text, with columns whose names operators also use."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank and one-word texts, repeats, characters beyond ASCII and a long text.
ODD = [None, "", "  \n\t ", "word", "WORD", "Ünï cödé — ÄÖ 漢字", prose(1, 60), prose(1, 60), prose(2, 40_000), "a " * 200]
