"""Sessions, returns and activity of visitors, against SQL and brute force."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from comparing import assert_same, duck_rows, rows_of
from tallyloom.operators import visitors as V
from tallyloom.plans import cell_jobs as CJ
from tallyloom.plans import text_jobs as XJ
from tallyloom.plans import visitor_jobs as VJ

CASES = [
    (VJ.visitor_sessions, VJ.VISITOR_SESSIONS_SQL, ["access_log"]),
    (VJ.visitor_retention, VJ.VISITOR_RETENTION_SQL, ["access_log"]),
    (XJ.file_keywords, XJ.FILE_KEYWORDS_SQL, ["text_lines"]),
    (CJ.preference_history_job, CJ.PREFERENCE_HISTORY_SQL, ["cell_store", "column_families"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[j.__name__ for j, *_ in CASES])
def test_against_sql(spark, data_root, job, sql, tables, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), sql, data_dir, tables)


def at(second: int) -> datetime:
    return datetime.fromtimestamp(second, timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def visits(spark):
    """Made-up log lines: views around midnight, gaps of exactly and just over half an hour, repeats and bad times."""
    base = 1748822400 - 5000
    steps = {"a": [0, 1800, 3601, 5402, 5402, 9000], "": [10, 20, 4000], "b": [5000 + 3600 * i for i in range(5)], "long": [i * 1700 for i in range(12)]}
    lines = [("2025-06-01/22.txt", f"{at(base + t):%Y-%m-%d %H:%M:%S}\t{t % 3}\t{uid}\tx") for uid, ts in steps.items() for t in ts]
    lines += [("2025-06-01/22.txt", line) for line in ("-\t1\ta", "2025-02-30 00:00:00\t1\ta", "2025-06-01 1:00:00\t1\ta", "")]
    return spark.createDataFrame(lines, "file_name string, line string").repartition(4), {u: [base + t for t in ts] for u, ts in steps.items()}


def test_sessions_of_made_up_visits(visits):
    log, times = visits
    want = []
    for uid, ts in times.items():
        pieces = [[ts[0]]]
        for t in ts[1:]:
            pieces.append([t]) if t - pieces[-1][-1] > 1800 else pieces[-1].append(t)
        want += [(uid, at(p[0]), at(p[-1]), len(p)) for p in pieces]
    assert rows_of(V.sessions(log).drop("ips")) == sorted(want, key=repr)


@pytest.mark.parametrize("real", [False, True])
def test_peak_matches_counting_every_second(spark, sf_dir, visits, real):
    log, times = visits
    if real:
        log = spark.read.parquet(f"{sf_dir}/access_log.parquet").where("file_name < '2025-06-02/12'")
        times = defaultdict(list)
        for r in V.timed_visits(log).collect():
            times[r["uid"]].append(r["t"])
    active, best = Counter(), {}
    for ts in times.values():
        active.update({second for t in ts for second in range(t, t + 1800)})
    for second, n in active.items():
        hour = second - second % 3600
        best[hour] = min(best.get(hour, (0, 0)), (-n, second))
    want = sorted(((at(h), -n, at(s)) for h, (n, s) in best.items()), key=repr)
    assert rows_of(V.peak_active(V.sessions(log))) == want


def test_retention_laws(spark, sf_dir):
    rows = VJ.visitor_retention(spark, sf_dir).collect()
    begun = {r["first_day"]: r["visitors"] for r in rows if r["days_later"] == 0}
    assert sum(begun.values()) == V.visitor_days(spark.read.parquet(f"{sf_dir}/access_log.parquet")).select("uid").distinct().count()
    assert all(r["visitors"] <= begun[r["first_day"]] for r in rows)


def test_months_from_sketches(spark, sf_dir, tmp_path):
    log = spark.read.parquet(f"{sf_dir}/access_log.parquet")
    empty = spark.createDataFrame([("2025-07-01/00.txt", "no visit")], "file_name string, line string")
    VJ.store_sketches(log.select("file_name", "line").union(empty), f"{tmp_path}/sketches")
    once = rows_of(VJ.stored_months(spark, f"{tmp_path}/sketches"))
    VJ.store_sketches(log.where("file_name LIKE '2025-06-15/%'"), f"{tmp_path}/sketches")
    assert rows_of(VJ.stored_months(spark, f"{tmp_path}/sketches")) == once
    (month, pv, ip, uv), none = once
    exact = duck_rows(VJ.PARSED_LOG_SQL + "SELECT count(*), count(DISTINCT ip), count(DISTINCT uid) FROM visits", sf_dir, ["access_log"])[0]
    assert (month, pv) == ("2025-06", exact[0]) and none == ("2025-07", 0, 0, 0)
    assert abs(ip - exact[1]) <= 0.05 * exact[1] and abs(uv - exact[2]) <= 0.05 * exact[2]


def test_search_index(spark, sf_dir, tmp_path):
    index = XJ.text_search_index_job(spark, sf_dir, f"{tmp_path}/index")
    want = {(w, f): (n, [(p["line"], p["pos"]) for p in places]) for w, f, n, places in duck_raw(XJ.TEXT_SEARCH_INDEX_SQL, sf_dir)}
    got = {(r["word"], r["file_name"]): (r["cnt"], [tuple(p) for p in r["places"]]) for r in index.collect()}
    assert got == want
    word = max(want, key=lambda key: want[key][0])[0]
    found = {r["file_name"]: r["cnt"] for r in XJ.places_of(spark, f"{tmp_path}/index", word).collect()}
    assert found == {f: n for (w, f), (n, _) in want.items() if w == word}


def duck_raw(sql, data_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW text_lines AS SELECT * FROM read_parquet('{data_dir}/text_lines.parquet')")
    return con.execute(sql).fetchall()
