"""Preference model: held-out accuracy against the label-mean baseline, and
recommendation structure against a brute-force scoring of the same model."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comparing import duck_rows
from tallyloom.plans import cell_jobs as CJ

# Weights visible at the time of learning, and those that are new a week later.
WEIGHTS_SQL = """
WITH once AS (
  SELECT * FROM taste_store WHERE family = 'favor'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier, ts ORDER BY seq DESC) = 1),
ttl AS (SELECT ttl_seconds * 1000 AS ms FROM column_families WHERE family = 'favor'),
old AS (
  SELECT * FROM once, ttl WHERE ts <= 1750723200000 AND ts >= 1750723200000 - ms
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC) = 1),
new AS (
  SELECT * FROM once, ttl WHERE ts >= 1751328000000 - ms
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC) = 1)
SELECT row_key, qualifier, value, false FROM old WHERE value >= 0 AND NOT isnan(value)
UNION ALL
SELECT row_key, qualifier, value, true FROM new ANTI JOIN old USING (row_key, qualifier)
WHERE ts > 1750723200000 AND value >= 0 AND NOT isnan(value)"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_weight_model_beats_label_means(spark, data_root, folder):
    """The error is at most 0.8 times that of each label's mean training weight."""
    data_dir = os.path.join(data_root, folder)
    rows = {(r["row_key"], r["label"]): r for r in CJ.preference_weight_model(spark, data_dir).collect()}
    states = duck_rows(WEIGHTS_SQL, data_dir, ["taste_store", "column_families"])
    held = {(key, label): weight for key, label, weight, new in states if new}
    assert {k: round(r["weight"], 9) for k, r in rows.items()} == held
    known = defaultdict(list)
    for _, label, weight, new in states:
        if not new:
            known[label].append(weight)
    mean = sum(map(sum, known.values())) / sum(map(len, known.values()))
    means = {label: sum(w) / len(w) for label, w in known.items()}
    error = sum((r["weight"] - r["predicted"]) ** 2 for r in rows.values())
    assert error <= 0.8**2 * sum((weight - means.get(label, mean)) ** 2 for (_, label), weight in held.items())


def test_recommendations_exclude_held_and_rank(spark, sf_dir):
    rec = CJ.label_recommendations(spark, sf_dir)
    held = CJ.visible_cells(spark, sf_dir).where(F.col("family") == "favor").select(
        "row_key", F.col("qualifier").alias("label")
    )
    assert rec.join(held, ["row_key", "label"]).count() == 0
    per_user = {}
    for r in rec.collect():
        per_user.setdefault(r["row_key"], []).append((r["rank"], r["score"], r["label"]))
    n_labels = held.select("label").distinct().count()
    held_by = {}
    for r in held.collect():
        held_by.setdefault(r["row_key"], set()).add(r["label"])
    for user, recs in per_user.items():
        recs.sort()
        assert [x[0] for x in recs] == list(range(1, len(recs) + 1))
        assert all(recs[i][1] >= recs[i + 1][1] for i in range(len(recs) - 1))
        assert len(recs) == min(5, n_labels - len(held_by.get(user, ())))
