"""Versioned, expiring wide-column cells.

A cell is ``(row_key, family, qualifier)``; each stored row is one version
``ts`` (epoch ms) with a ``value`` and the write number ``seq``.  Rules:

- Versions with equal ``ts`` collapse into the later write (larger ``seq``);
  identical rows count once.
- A version is *live* when its family keeps it forever (``ttl_seconds`` null)
  or ``ts >= as_of - ttl_seconds * 1000``; versions dated after ``as_of`` are
  live.
- A version is *visible* when it is live and among the family's
  ``max_versions`` newest live versions of its cell.

Keys compare byte-exact (Spark's default UTF-8 binary order).  Expiry is a
literal predicate per family, so it reaches the Parquet scan and prunes row
groups before anything is shuffled.  Version selection is a rank filter over
a window: Catalyst turns it into a partial ``WindowGroupLimit`` before the
shuffle, so a hot cell with millions of versions is cut to ``max_versions``
rows per task before it moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.codec import (
    bytes_to_double,
    double_to_bytes,
    shortest_decimal,
    utf8_text,
)
from tallyloom.sources.tables import FamilyPolicy

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLS = ["row_key", "family", "qualifier", "ts", "value"]
STORED_COLS = CELL_COLS + ["seq"]

# Report lines of a preference lookup (key, then label:weight pairs): one for a
# key with cells ("preference information of") and one for a key without
# ("does not exist").
REPORT_FOUND_FORMAT = "uid [%s] 的偏好信息 {%s}"
REPORT_MISSING_FORMAT = "uid[%s]不存在"


def _ttl_cutoff(policy: FamilyPolicy, as_of: int) -> int | None:
    return None if policy.ttl_seconds is None else as_of - policy.ttl_seconds * 1000


def live_predicate(policies: Mapping[str, FamilyPolicy], as_of: int) -> Column:
    """True for live versions of declared families (a pushable OR of literals)."""
    cond = F.lit(False)
    for fam, p in sorted(policies.items()):
        cut = _ttl_cutoff(p, as_of)
        term = F.col("family") == fam
        if cut is not None:
            term = term & (F.col("ts") >= F.lit(cut))
        cond = cond | term
    return cond


def _undeclared_guard(policies: Mapping[str, FamilyPolicy]) -> Column:
    """Raises for a row of an undeclared family; true otherwise."""
    declared = sorted(policies)
    return F.when(
        F.col("family").isin(declared), F.lit(True)
    ).otherwise(
        F.raise_error(F.concat(F.lit("column family not declared: "), F.col("family")))
    )


def check_families(cells: DataFrame, policies: Mapping[str, FamilyPolicy]) -> DataFrame:
    """Fail at run time on any row whose family is not declared."""
    return cells.where(_undeclared_guard(policies))


def select_family(cells: DataFrame, families: Iterable[str] = ()) -> DataFrame:
    """Rows whose family is one of ``families`` (exact); none named means all."""
    families = list(families)
    if not families:
        return cells
    return cells.where(F.col("family").isin(families))


def expire_cells(
    cells: DataFrame, policies: Mapping[str, FamilyPolicy], as_of: int
) -> DataFrame:
    """Live versions only; versions are not resolved and repeats stay.

    A row of an undeclared family is an error.  The live test is split into a
    pushable part (undeclared rows pass it so that they can be reported) and
    the guard that raises.
    """
    pushable = live_predicate(policies, as_of) | ~F.col("family").isin(sorted(policies))
    return cells.where(pushable).where(_undeclared_guard(policies))


def _max_versions_expr(policies: Mapping[str, FamilyPolicy]) -> Column:
    expr = None
    for fam, p in sorted(policies.items()):
        expr = (F.when(F.col("family") == fam, F.lit(p.max_versions)) if expr is None
                else expr.when(F.col("family") == fam, F.lit(p.max_versions)))
    return expr.otherwise(F.lit(0))


def newest_versions(
    cells: DataFrame, max_versions: int | Column = 1, limit: int = 1, key: Iterable[str] = CELL_KEY
) -> DataFrame:
    """Per cell (or other ``key``), the ``max_versions`` newest distinct timestamps, each resolved
    to its larger ``seq``.  ``limit`` is the largest ``max_versions`` of any
    row, a literal that lets Spark cut each cell map-side."""
    cols = cells.columns
    if limit == 1:
        w = Window.partitionBy(*key).orderBy(F.desc("ts"), F.desc("seq"))
        return cells.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)
    by_ts = Window.partitionBy(*key).orderBy(F.desc("ts"))
    ranked = cells.withColumn("_dr", F.dense_rank().over(by_ts)).where(F.col("_dr") <= limit)
    same_ts = Window.partitionBy(*key, "ts").orderBy(F.desc("seq"))
    mv = max_versions if isinstance(max_versions, Column) else F.lit(max_versions)
    return (
        ranked.withColumn("_rn", F.row_number().over(same_ts))
        .where((F.col("_rn") == 1) & (F.col("_dr") <= mv))
        .select(*cols)
    )


def latest_versions(cells: DataFrame) -> DataFrame:
    """The newest version of every cell (largest ts, then largest seq); no TTL."""
    return newest_versions(cells, 1, 1)


def versions_by_policy(cells: DataFrame, policies: Mapping[str, FamilyPolicy]) -> DataFrame:
    """For each cell, its family's ``max_versions`` newest versions; no TTL."""
    checked = check_families(cells, policies)
    limit = max(p.max_versions for p in policies.values())
    return newest_versions(checked, _max_versions_expr(policies), limit)


def visible_cells(
    cells: DataFrame,
    policies: Mapping[str, FamilyPolicy],
    as_of: int,
    families: Iterable[str] = (),
) -> DataFrame:
    """Visible versions at ``as_of``: live, then the newest ``max_versions``.

    Live versions are exactly the newest ones of a cell, so expiring first
    and ranking after gives the same set and lets the scan skip expired data.
    """
    families = list(families)
    if unknown := sorted(set(families) - set(policies)):
        raise ValueError(f"column family not declared: {', '.join(unknown)}")
    scoped = select_family(cells, families)
    pol = {f: p for f, p in policies.items() if not families or f in families}
    live = expire_cells(scoped, policies, as_of)
    limit = max(p.max_versions for p in pol.values())
    return newest_versions(live, _max_versions_expr(policies), limit)


def cells_as_of(cells: DataFrame, policies: Mapping[str, FamilyPolicy], at: int) -> DataFrame:
    """Point-in-time read: the visible cells as they were at time ``at``
    (only versions with ``ts <= at`` take part)."""
    return visible_cells(cells.where(F.col("ts") <= F.lit(at)), policies, at).select(*CELL_COLS)


def changed_cells(
    cells: DataFrame, policies: Mapping[str, FamilyPolicy], then: int, then_seq: int, now: int
) -> DataFrame:
    """``row_key, family, qualifier, ts, value, change``: what differs between two states of a table.

    The old state is what was visible at ``then``, when only versions with
    ``seq <= then_seq`` were written; the new one is what is visible at
    ``now``.  A version visible in the new state only is an ``add``, one
    visible in the old state only a ``remove``.  Both states are ranked in one
    pass: a version takes part in each state in which it is live.
    """
    old = F.when(live_predicate(policies, then) & (F.col("seq") <= then_seq), F.lit("remove"))
    new = F.when(live_predicate(policies, now), F.lit("add"))
    tagged = check_families(cells, policies).withColumn("change", F.explode(F.array_compact(F.array(old, new))))
    limit = max(p.max_versions for p in policies.values())
    seen = newest_versions(tagged, _max_versions_expr(policies), limit, [*CELL_KEY, "change"])
    return (
        seen.groupBy(*CELL_COLS)
        .agg(F.count(F.lit(1)).alias("states"), F.min("change").alias("change"))
        .where("states = 1")
        .select(*CELL_COLS, "change")
    )


def with_changes(backup: DataFrame, changes: DataFrame) -> DataFrame:
    """The cells of a full backup brought up to date with the changes since then."""
    gone = changes.where("change = 'remove'")
    same = [backup[c].eqNullSafe(gone[c]) for c in CELL_COLS]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    kept = backup.join(gone, condition, "left_anti")
    return kept.select(*CELL_COLS).unionByName(changes.where("change = 'add'").select(*CELL_COLS))


def cells_to_rows(visible: DataFrame) -> DataFrame:
    """Wide rows: ``row_key, n_cells, cells`` with cells ordered by family,
    qualifier (byte order), then ts descending."""
    cell = F.struct("family", "qualifier", "ts", "value")
    ordered = F.array_sort(
        F.collect_list(cell),
        lambda l, r: F.when(l["family"] < r["family"], -1)
        .when(l["family"] > r["family"], 1)
        .when(l["qualifier"] < r["qualifier"], -1)
        .when(l["qualifier"] > r["qualifier"], 1)
        .when(l["ts"] > r["ts"], -1)
        .when(l["ts"] < r["ts"], 1)
        .otherwise(0),
    )
    return visible.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_cells"), ordered.alias("cells")
    )


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """One record per element of each wide row's cell list."""
    return rows.select("row_key", F.inline("cells")).select(*CELL_COLS)


def row_count(cells: DataFrame, policies: Mapping[str, FamilyPolicy], as_of: int) -> DataFrame:
    """``row_count``: distinct row keys with at least one live version."""
    return expire_cells(cells, policies, as_of).agg(
        F.count_distinct("row_key").alias("row_count")
    )


def approx_row_count(
    cells: DataFrame, policies: Mapping[str, FamilyPolicy], as_of: int, rsd: float = 0.005
) -> DataFrame:
    """``row_count`` estimated with HyperLogLog++ (relative standard error ``rsd``)."""
    return expire_cells(cells, policies, as_of).agg(
        F.approx_count_distinct("row_key", rsd).cast("bigint").alias("row_count")
    )


def _distinct_versions(cells: DataFrame) -> DataFrame:
    """Stored rows with identical copies counted once (copies share key and seq)."""
    return cells.groupBy(*CELL_KEY, "seq").agg(
        F.max("ts").alias("ts"), F.max("value").alias("value")
    )


def expired_row_keys(cells: DataFrame, policies: Mapping[str, FamilyPolicy], as_of: int) -> DataFrame:
    """``row_key, versions, last_ts`` for keys none of whose versions is live."""
    live = live_predicate(policies, as_of)
    checked = check_families(cells.select(*CELL_KEY, "seq", "ts"), policies)
    per_version = checked.groupBy(*CELL_KEY, "seq").agg(F.max("ts").alias("ts"))
    per_key = per_version.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("ts").alias("last_ts"),
        F.max(live.cast("int")).alias("_live"),
    )
    return per_key.where(F.col("_live") == 0).select("row_key", "versions", "last_ts")


def family_frame(spark: SparkSession, policies: Mapping[str, FamilyPolicy]) -> DataFrame:
    """The declared families as a small frame (bounded by the policy size check)."""
    rows = [(p.family, p.ttl_seconds, p.max_versions) for p in policies.values()]
    return spark.createDataFrame(rows, "family string, ttl_seconds bigint, max_versions int")


def family_stats(
    spark: SparkSession, cells: DataFrame, policies: Mapping[str, FamilyPolicy], as_of: int
) -> DataFrame:
    """Per declared family: versions, cells, expired, visible, rows, min_ts, max_ts.

    Copies of a version fold in every task before the shuffle on the whole
    version, so a cell with a long history is spread over tasks.  Only
    versions that can be visible are ranked: live ones, cut to the family's
    limit before they are shuffled.
    """
    checked = check_families(cells.select(*CELL_KEY, "ts", "seq"), policies)
    per_cell = checked.distinct().groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(~live_predicate(policies, as_of)).alias("expired"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    stats = per_cell.groupBy("family").agg(
        F.sum("versions").alias("versions"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("expired").alias("expired"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )
    seen = visible_cells(cells.select(*CELL_KEY, "ts", "seq"), policies, as_of).groupBy("family", "row_key")
    shown = seen.agg(F.count(F.lit(1)).alias("n")).groupBy("family").agg(
        F.sum("n").alias("visible"), F.count(F.lit(1)).alias("rows")
    )
    # All sides hold one row per declared family (bounded by the policy check).
    fams = family_frame(spark, policies).select("family")
    out = fams.join(F.broadcast(stats), "family", "left").join(F.broadcast(shown), "family", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "family", z("versions"), z("cells"), z("expired"), z("visible"), z("rows"), "min_ts", "max_ts"
    )


def wide_row_sizes(visible: DataFrame, families: Iterable[str]) -> DataFrame:
    """``row_key, <family>_cells..., total``: visible versions per family and row."""
    families = list(families)
    counts = [F.count(F.when(F.col("family") == f, F.lit(1))).alias(f"{f}_cells") for f in families]
    return visible.groupBy("row_key").agg(*counts, F.count(F.lit(1)).alias("total"))


def range_scan(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Rows with ``start <= row_key < stop`` (byte order); pushed to the scan."""
    return cells.where((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop)))


def backup_diff(cells: DataFrame, backup: DataFrame) -> DataFrame:
    """Cell-by-cell comparison of a backup with the newest stored versions.

    ``status`` is ``only_backup``, ``only_table``, ``newer_in_backup``,
    ``newer_in_table`` or ``value_differs``; equal cells give no row.
    """
    table = latest_versions(cells).select(
        *CELL_KEY, F.col("ts").alias("table_ts"), F.col("value").alias("t_value")
    )
    bak = backup.groupBy(*CELL_KEY).agg(
        F.max("ts").alias("backup_ts"), F.max("value").alias("b_value")
    )
    j = bak.join(table, CELL_KEY, "full_outer")
    status = (
        F.when(F.col("table_ts").isNull(), F.lit("only_backup"))
        .when(F.col("backup_ts").isNull(), F.lit("only_table"))
        .when(F.col("backup_ts") > F.col("table_ts"), F.lit("newer_in_backup"))
        .when(F.col("backup_ts") < F.col("table_ts"), F.lit("newer_in_table"))
        .when(~F.col("b_value").eqNullSafe(F.col("t_value")), F.lit("value_differs"))
    )
    return j.select(*CELL_KEY, status.alias("status"), "backup_ts", "table_ts").where(
        F.col("status").isNotNull()
    )


def lookup_keys(keys: DataFrame) -> DataFrame:
    """Distinct non-null requested row keys (byte-exact)."""
    return keys.where(F.col("row_key").isNotNull()).select("row_key").distinct()


def multi_get(
    cells: DataFrame,
    keys: DataFrame,
    policies: Mapping[str, FamilyPolicy],
    as_of: int,
    families: Iterable[str] = ("favor",),
) -> DataFrame:
    """Visible cells of the requested keys, with ``found``; a key without any
    gives one row of nulls and ``found = false``.

    The stored cells are semi-joined with the keys before versions are
    resolved, so only the requested rows are ranked; the key frame is shuffled
    (or broadcast by AQE when its measured size is small).  A key has a
    visible cell exactly if it has a live version, so the keys without any are
    found from the live versions, which need no ranking.
    """
    wanted = lookup_keys(keys)
    hits_in = cells.join(wanted, "row_key", "left_semi")
    hits = visible_cells(hits_in, policies, as_of, families).select(*CELL_COLS)
    live = expire_cells(select_family(cells, families), policies, as_of).select("row_key")
    missing = wanted.join(live, "row_key", "left_anti")
    return hits.withColumn("found", F.lit(True)).unionByName(
        missing.withColumn("found", F.lit(False)), allowMissingColumns=True
    )


def preference_report(found_cells: DataFrame) -> DataFrame:
    """``row_key, report``: one line per key, label:weight pairs in label order."""
    pair = F.struct(
        F.col("qualifier").alias("q"),
        F.concat(F.col("qualifier"), F.lit(":"), shortest_decimal("value")).alias("t"),
    )
    g = found_cells.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("found"), pair))).alias("_pairs")
    )
    text = F.array_join(F.transform("_pairs", lambda x: x["t"]), ",")
    return g.select(
        "row_key",
        F.when(F.size("_pairs") > 0, F.format_string(REPORT_FOUND_FORMAT, F.col("row_key"), text))
        .otherwise(F.format_string(REPORT_MISSING_FORMAT, F.col("row_key")))
        .alias("report"),
    )


def preference_map(visible: DataFrame) -> DataFrame:
    """``row_key, favors, labels``: each key's cells as a qualifier -> value map."""
    return visible.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("favors"),
        F.count(F.lit(1)).alias("labels"),
    )


def preference_history(cells: DataFrame, ttl_seconds: int | None) -> DataFrame:
    """``row_key, label, weight, valid_from, valid_to``: when each value of a cell held.

    ``cells`` are the versions of one family.  A version holds until the next
    one, for ``ttl_seconds`` at most (the last millisecond included), or for
    ever (``valid_to`` null).  Periods that follow each other without a gap and
    have the same value are one.
    """
    once = cells.groupBy("row_key", "qualifier", "ts").agg(F.max_by("value", "seq").alias("value"))
    in_time = Window.partitionBy("row_key", "qualifier").orderBy("ts")
    end = F.lead("ts").over(in_time)
    if ttl_seconds is not None:
        end = F.least(end, F.col("ts") + ttl_seconds * 1000 + 1)
    follows = (F.lag("valid_to").over(in_time) == F.col("ts")) & F.lag("value").over(in_time).eqNullSafe(F.col("value"))
    marked = once.withColumn("valid_to", end).withColumn("starts", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("ts")))
    periods = marked.withColumn("valid_from", F.last("starts", ignorenulls=True).over(in_time))
    return periods.groupBy("row_key", F.col("qualifier").alias("label"), "valid_from").agg(
        F.max_by("value", "ts").alias("weight"), F.max_by("valid_to", "ts").alias("valid_to")
    ).select("row_key", "label", "weight", "valid_from", "valid_to")


def label_popularity(visible: DataFrame) -> DataFrame:
    """``label, users, avg_weight, max_weight`` per qualifier."""
    return visible.groupBy(F.col("qualifier").alias("label")).agg(
        F.count_distinct("row_key").alias("users"),
        F.avg("value").alias("avg_weight"),
        F.max("value").alias("max_weight"),
    )


def user_top_labels(visible: DataFrame, k: int = 3) -> DataFrame:
    """``row_key, rank, label, weight``: each key's ``k`` largest values."""
    w = Window.partitionBy("row_key").orderBy(F.desc("value"), F.asc("qualifier"))
    return (
        visible.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("row_key", F.col("rank").cast("int"), F.col("qualifier").alias("label"),
                F.col("value").alias("weight"))
    )


def label_cooccurrence(visible: DataFrame) -> DataFrame:
    """``label_a, label_b, users``: keys holding both labels, ``label_a < label_b``.

    A key holds at most one visible cell per label, so the pairs formed for
    one key are bounded by the label vocabulary, not by the data size; the
    pair counts are combined map-side right after the join.
    """
    held = visible.select("row_key", "qualifier").distinct()
    a = held.select("row_key", F.col("qualifier").alias("label_a"))
    b = held.select("row_key", F.col("qualifier").alias("label_b"))
    return (
        a.join(b, "row_key")
        .where(F.col("label_a") < F.col("label_b"))
        .groupBy("label_a", "label_b")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def weight_quantiles(visible: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``label, n, p50, p90``: approximate quantiles of non-null, non-NaN values
    (rank error at most ``1/accuracy`` of ``n``)."""
    v = visible.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return v.groupBy(F.col("qualifier").alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    ).select("label", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def encode_cells(cells: DataFrame) -> DataFrame:
    """Typed cells to raw byte cells: UTF-8 keys, 8-byte big-endian doubles."""
    return cells.select(
        F.encode("row_key", "UTF-8").alias("row_key"),
        "family",
        F.encode("qualifier", "UTF-8").alias("qualifier"),
        "ts",
        double_to_bytes("value").alias("value"),
    )


def decode_cells(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw byte cells to typed cells, plus the rows set aside with a ``reason``.

    A value must be exactly 8 bytes; any other length (empty included) is set
    aside.  Invalid UTF-8 bytes in keys become U+FFFD each.
    """
    ok = F.octet_length("value") == 8
    decoded = raw.where(ok).select(
        utf8_text("row_key").alias("row_key"),
        "family",
        utf8_text("qualifier").alias("qualifier"),
        "ts",
        bytes_to_double("value").alias("value"),
    )
    rejected = raw.where(~ok | F.col("value").isNull()).select(
        "*",
        F.concat(F.lit("value is "), F.coalesce(F.octet_length("value"), F.lit(0)).cast("string"),
                 F.lit(" bytes, not 8")).alias("reason"),
    )
    return decoded, rejected
