"""Column functions against plain-Python versions of the same rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyloom.functions.codec import shortest_decimal, utf8_text
from tallyloom.functions.splitting import split_like_java, strip_leading_bom


def java_split(s: str, sep: str) -> list[str]:
    """String.split(sep) with limit 0: trailing empty fields removed."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _random_strings(n: int, alphabet: str, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def test_split_matches_java_rules(spark):
    alphabet = "ab \t \n\r,游\u2028"
    values = _random_strings(3000, alphabet, 7) + ["", " ", "\t", "a ", " a", "a\t\t", "  "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        "s", split_like_java("s", " ").alias("sp"), split_like_java("s", "\t").alias("tab")
    ).collect()
    for r in got:
        assert list(r["sp"]) == java_split(r["s"], " "), repr(r["s"])
        assert list(r["tab"]) == java_split(r["s"], "\t"), repr(r["s"])


def test_split_with_cap_keeps_rest(spark):
    df = spark.createDataFrame([("a\tb\tc\td\te\t\t",)], "s string")
    assert df.select(split_like_java("s", "\t", 4)).first()[0] == ["a", "b", "c", "d\te"]


def test_strip_leading_bom_once(spark):
    df = spark.createDataFrame([("﻿﻿x",), ("a﻿",), ("",)], "s string")
    assert [r[0] for r in df.select(strip_leading_bom(F.col("s"))).collect()] == ["﻿x", "a﻿", ""]


def test_bytes_outside_valid_sequences_become_one_mark_each(spark):
    cases = {
        b"a\xe4\xb8x": "a\ufffd\ufffdx",
        b"\xf0\x9f\x98": "\ufffd\ufffd\ufffd",
        b"\xc0\x80ok\xff": "\ufffd\ufffdok\ufffd",
        "日本\n".encode() + b"\x80": "日本\n\ufffd",
        b"": "",
    }
    df = spark.createDataFrame([(bytearray(k),) for k in cases], "raw binary")
    assert [r[0] for r in df.select(utf8_text("raw")).collect()] == list(cases.values())


def test_shortest_decimals_of_extreme_weights(spark):
    cases = {2e23: "2" + "0" * 23 + ".0", 1e7: "10000000.0", 5e-324: "0." + "0" * 323 + "49", 1.5e-5: "0.000015", 0.1 + 0.2: "0.30000000000000004"}
    df = spark.createDataFrame([(k,) for k in cases], "v double")
    found = [r[0] for r in df.select(shortest_decimal("v")).collect()]
    assert all(float(f) == k for f, k in zip(found, cases)) and found[:2] == list(cases.values())[:2] and found[3:] == list(cases.values())[3:]
