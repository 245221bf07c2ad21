"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_answers(rows: DataFrame, answers: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``answers``, which hold each ``key`` once.

    Keys with more than ``1 / most`` of all rows (there are at most ``most``)
    have their answers broadcast, so their rows are never gathered in one task.
    """
    total = rows.count()
    heavy = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * most > total).select(key)
    known = answers.join(F.broadcast(heavy), key, "left_semi")
    spread = rows.join(F.broadcast(known), key)
    return spread.unionByName(rows.join(F.broadcast(heavy), key, "left_anti").join(answers, key))
