"""URL filter: pattern rules indexed by their rarest literal token."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.tables import read_table

#: Site rules: a host with its subdomains, and the start of a path.  The longest that fits decides.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Pages of no use as text wherever they stand; `*` is any run of characters.
PAGE_RULES = (
    ("*/login/*", "block"),
    ("*/signup/*", "block"),
    ("*/cart/*", "block"),
    ("*/checkout/*", "block"),
    ("*/wp-admin/*", "block"),
)
#: URL tokens are runs of letters and digits.
BETWEEN_TOKENS = r"[^\p{L}\p{N}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _literal_tokens(rule: str) -> list[str]:
    """Tokens that every URL fitting the rule holds whole: a last one without an end may go on in the URL."""
    found = [(m.group(), m.start(), m.end()) for m in re.finditer(r"[^\W_]+", rule)]
    return [t for t, low, high in found if high < len(rule) and "*" not in (rule[high], rule[low - 1] if low else "")]


def _expression(rule: str, site: bool) -> str:
    parts = (rf"\Q{p}\E" if p else "" for p in rule.replace("\\E", "").split("*"))
    return (r"^(?:[^/]*\.)?" if site else "^") + "(?s:.*)".join(parts) + ("" if site else "$")


def judge_urls(
    urls: DataFrame,
    site_rules: Sequence[tuple[str, str]] = SITE_RULES,
    page_rules: Sequence[tuple[str, str]] = PAGE_RULES,
    otherwise: str = "allow",
) -> DataFrame:
    """``url, rule, pattern, verdict`` for each distinct ``url`` that any rule fits.

    Each rule stands in an index under the one of its literal tokens that the
    fewest URLs hold.  A URL's own tokens fetch its candidate rules from the
    index, and only those run their regular expression.  Of the site rules
    that fit, the longest decides (``rule``); where none fits, the longest
    page rule does (``pattern``).

    The rules are arguments, so the index that goes to every task is as small
    as what the caller wrote down.  A URL without ``://`` fits no rule.
    """
    spark = urls.sparkSession
    rules = [(r, v, True) for r, v in site_rules] + [(r, v, False) for r, v in page_rules]
    tokens = {r: _literal_tokens(r) for r, _, _ in rules}
    seen = urls.select("url").where(F.locate("://", "url") > 0).distinct()
    keyed = seen.withColumn("address", F.concat(url_host(F.col("url")), url_path(F.col("url"))))
    by_token = keyed.withColumn(
        "token", F.explode(F.array_union(F.array_distinct(F.split("address", BETWEEN_TOKENS)), F.array(F.lit(""))))
    )
    known = spark.createDataFrame([(t,) for t in sorted({t for ts in tokens.values() for t in ts} | {""})], "token string")
    held = {r.token: r["count"] for r in by_token.join(F.broadcast(known), "token").groupBy("token").count().collect()}
    index = spark.createDataFrame(
        [
            (min(tokens[r], key=lambda t: (held.get(t, 0), t), default=""), r, v, site, _expression(r, site))
            for r, v, site in rules
        ],
        "token string, fitting string, verdict string, site boolean, expression string",
    )
    strength = F.struct("site", F.length("fitting"), F.col("verdict") == "block", "fitting")
    best = (
        by_token.join(F.broadcast(index), "token")
        .where("address RLIKE expression")
        .groupBy("url")
        .agg(F.max_by(F.struct("site", "fitting", "verdict"), strength).alias("best"))
    )
    return best.select(
        "url",
        F.when(F.col("best.site"), F.col("best.fitting")).alias("rule"),
        F.when(~F.col("best.site"), F.col("best.fitting")).alias("pattern"),
        F.col("best.verdict").alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return pages.join(judge_urls(pages), "url", "left").select(
        "page_id",
        F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"),
        "rule",
        F.coalesce(F.col("verdict"), F.lit("allow")).alias("verdict"),
        "pattern",
    )
