"""Toxicity scores from class-conditional Kneser-Ney language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.textwords import FOLDED, mixed, slices, split_words
from tallyloom.session import stored
from tallyloom.sources.tables import read_table

U64 = np.uint64
#: The most frequent expressions, whose weights every task holds; the weights of others are joined.
HELD = 1 << 20
#: Bits of a filter that drops most expressions without a weight before they are shuffled.
FILTER_BITS = 1 << 26
DISCOUNT = 0.75
#: Bins of the calibration histogram over log-likelihood ratios from -LIMIT to LIMIT.
BINS, LIMIT = 4000, 2.0


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the one before it, as one number (32 bits of hash for either), and the words of each text."""
    words = split_words(texts, FOLDED)
    second = words.hashes >> U64(32)
    first = np.empty_like(second)
    first[1:] = second[:-1]
    first[words.first[:-1][words.counts > 0]] = TEXT_START
    return first << U64(32) | second, words.counts


#: Stands before the first word of a text, and before a word counted by itself.
TEXT_START, ALONE = U64(1), U64(0)
LOW = U64(0xFFFFFFFF)


def _count_expressions(batches: Iterator[pa.RecordBatch], fold: int = 5_000_000) -> Iterator[pa.RecordBatch]:
    """``expression, plain, toxic``: documents of either class that hold a word or a pair of words.

    The start of a text counts as a word, as it stands before one.  Counts are folded over a few million expressions at a time.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def folded() -> pa.RecordBatch:
        found, where = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
        toxic = np.bincount(where, np.concatenate([h[1] for h in held]), len(found)).astype(np.int64)
        columns = [found.view(np.int64), np.bincount(where, minlength=len(found)) - toxic, toxic]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["expression", "plain", "toxic"])

    unpack = zstandard.ZstdDecompressor().decompress
    for piece in slices(batches, "packed"):
        pairs, counts = _pairs(pa.array([unpack(t) for t in piece.column("packed").to_pylist()], pa.binary()))
        row = np.repeat(np.arange(len(counts)), counts)
        starts = pairs >> U64(32) == TEXT_START
        for found, of in ((pairs, row), (pairs & LOW, row), (pairs[starts] >> U64(32), row[starts])):
            _, once = np.unique(mixed(found) + mixed(of), return_index=True)
            held.append((found[once], piece.column("toxic").to_numpy()[of[once]]))
        if sum(len(h[0]) for h in held) > fold:
            yield folded()
            held = []
    if held:
        yield folded()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor().compress
    for piece in slices(batches):
        packed = [pack((t or "").encode()) for t in piece.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def _filter(expressions: DataFrame) -> np.ndarray:
    """Bits in which :func:`_may_hold` finds every ``expression`` of the table, and few others."""
    places = expressions.selectExpr(f"(shiftrightunsigned(expression, 31) ^ expression) & {FILTER_BITS - 1} AS place")
    words = places.groupBy(F.expr("shiftright(place, 6)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits"))
    found = words.toArrow()
    bits = np.zeros(FILTER_BITS // 64, U64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(U64)
    return bits


def _may_hold(bits: np.ndarray, expressions: np.ndarray) -> np.ndarray:
    place = (expressions >> U64(31) ^ expressions) & U64(FILTER_BITS - 1)
    return bits[place >> U64(6)] >> (place & U64(63)) & U64(1) == 1


_COLUMNS = ("plain", "toxic", "plain_followers", "toxic_followers", "ends")


def _word_figures(counts: DataFrame, mentioned: np.ndarray) -> DataFrame:
    """``word`` and ``_COLUMNS`` of the words in the filter ``mentioned``.

    Besides the documents of either class these are the distinct words that
    follow it there, and the distinct pairs of either class that end in it.
    """
    held = counts.sparkSession.sparkContext.broadcast(mentioned)

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("expression").to_numpy().view(U64)
            plain, toxic = (batch.column(c).to_numpy() for c in ("plain", "toxic"))
            first, second, none = found >> U64(32), found & LOW, np.zeros(len(found), np.int64)
            alone, one = first == ALONE, none + 1
            for word, rows, columns in (
                (second, alone, (plain, toxic, none, none, none)),
                (first, ~alone, (none, none, plain > 0, toxic > 0, none)),
                (second, ~alone, (none, none, none, none, one)),
            ):
                rows = rows & _may_hold(held.value, word)
                yield pa.RecordBatch.from_arrays([pa.array(c[rows].astype(np.int64)) for c in (word, *columns)], ["word", *_COLUMNS])

    schema = "word long, " + ", ".join(f"{c} long" for c in _COLUMNS)
    return counts.mapInArrow(figures, schema).groupBy("word").agg(*(F.sum(c).alias(c) for c in _COLUMNS))


def _differs(sizes: dict[str, int], least: float) -> Column:
    """Whether the likelihood-ratio statistic of the classes' counts against one common rate exceeds ``least``."""
    g = F.lit(0.0)
    for c, size in sizes.items():
        expected = F.log(F.col("plain") + F.col("toxic")) + float(np.log(max(size, 1) / max(sum(sizes.values()), 1)))
        g += F.when(F.col(c) > 0, 2 * F.col(c) * (F.log(c) - expected)).otherwise(0.0)
    return g > least


def learn_toxicity(texts: DataFrame, labels: DataFrame, least: float = 15.0) -> DataFrame:
    """``expression, documents, weight``: what words and pairs of words add to a text's log-likelihood ratio of toxic to ordinary.

    Learned from all rows of ``texts(doc_id, text)`` that
    ``labels(doc_id, toxic)`` names, ``toxic`` being 0 or 1; texts meet their
    labels compressed, as they are most of what is shuffled.

    The weights are those of two bigram models, of ordinary and of toxic text,
    with one common lowest level.  Counts are of documents, so that one long
    text does not speak for its class.  A word after another has the
    discounted share of their pair; what the discount frees goes to the word's
    own discounted share in the class, and what that frees to the share of all
    distinct pairs, of either class, that end in the word.  An expression whose
    counts do not tell the classes apart beyond chance (``least`` of the
    likelihood-ratio statistic) passes all of its mass on to the level below,
    where it is the same for both classes: it has no weight and no row here.
    The weight of a pair comes on top of its second word's.

    Every expression is judged by its own counts, however many there are.
    """
    packed = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack, "doc_id long, packed binary")
    counts = stored(
        packed.join(labels.hint("merge"), "doc_id")
        .select("packed", F.col("toxic").cast("long").alias("toxic"))
        .mapInArrow(_count_expressions, "expression long, plain long, toxic long")
        .groupBy("expression")
        .agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic")),
        "expressions",
    )
    first, second = F.shiftrightunsigned("expression", 32), F.col("expression").bitwiseAND(F.lit(int(LOW)))
    is_word, is_pair = (first == int(ALONE)) & (second != int(TEXT_START)), first != int(ALONE)
    classes = ("plain", "toxic")
    whole = counts.agg(
        *(F.coalesce(F.sum(F.when(is_word, F.col(c))), F.lit(0)).alias(c) for c in classes),
        *(F.count_if(is_word & (F.col(c) > 0)).alias(f"{c}_words") for c in classes),
        F.count_if(is_word).alias("words"),
        F.count_if(is_pair).alias("pairs"),
    ).first()
    differs = _differs({c: whole[c] for c in classes}, least)
    # A pair met once tells no more than its words do.
    telling = counts.where((is_word | is_pair & (F.col("plain") + F.col("toxic") > 1)) & differs)
    mentioned = _filter(telling.select(F.explode(F.array(first, second)).alias("expression")))

    shared = (F.col("ends") + 0.5) / (whole["pairs"] + 0.5 * max(whole["words"], 1))
    own = {
        c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / max(whole[c], 1) + DISCOUNT * whole[f"{c}_words"] / max(whole[c], 1) * shared
        for c in classes
    }
    words = stored(
        _word_figures(counts, mentioned)
        .withColumn("telling", differs & (F.col("word") != int(TEXT_START)))
        .select("*", *(F.when(F.col("telling"), own[c]).otherwise(shared).alias(f"{c}_share") for c in classes))
        .withColumn("word_weight", F.when(F.col("telling"), F.log("toxic_share") - F.log("plain_share")).otherwise(0.0)),
        "words",
    )

    before = words.select(F.col("word").alias("first"), *(F.greatest(c, F.lit(1)).alias(f"{c}_before") for c in classes), "plain_followers", "toxic_followers")
    after = words.select(F.col("word").alias("second"), "plain_share", "toxic_share", "word_weight")

    def chance(c: str) -> Column:
        n = F.col(f"{c}_before")
        freed = F.greatest(F.lit(0.01), F.least(F.lit(1.0), DISCOUNT * F.col(f"{c}_followers") / n))
        return F.least(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / n, F.lit(1.0)) + freed * F.col(f"{c}_share")

    documents = (F.col("plain") + F.col("toxic")).alias("documents")
    pairs = (
        telling.where(is_pair)
        .select("*", first.alias("first"), second.alias("second"))
        .join(before, "first")
        .join(after, "second")
        .select("expression", documents, (F.log(chance("toxic")) - F.log(chance("plain")) - F.col("word_weight")).alias("weight"))
    )
    alone = words.where("telling").select(F.col("word").alias("expression"), documents, F.col("word_weight").alias("weight"))
    return stored(alone.union(pairs), "weights")


def likelihood_ratios(docs: DataFrame, weights: DataFrame, steady: int = 10, held: int = HELD) -> DataFrame:
    """``doc_id, ratio`` of every row of ``docs``: log-likelihood ratio of toxic to ordinary text per word.

    Texts of few words are drawn to 0, and a text without words has the ratio
    0.  Tasks hold the weights of up to ``held`` of the most frequent
    expressions and join the others.
    """
    spark = docs.sparkSession
    often = F.floor(F.log2("documents") * 8)
    least, total = 1 << 20, 0
    for step, n in sorted(weights.groupBy(often).count().collect(), reverse=True):
        total += n
        if total > held:
            break
        least = step
    frequent = weights.where(often >= least).select("expression", "weight").toArrow()
    expressions = frequent["expression"].to_numpy().view(U64)
    order = np.argsort(expressions)
    # The last entry ends every search.
    known = np.append(expressions[order], ~U64(0)), np.append(frequent["weight"].to_numpy()[order], 0.0)
    model = spark.sparkContext.broadcast((_filter(weights), *known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, expressions, weight = model.value
        for piece in slices(batches):
            pairs, counts = _pairs(piece.column("text"))
            row = np.tile(np.repeat(np.arange(len(counts)), counts), 2)
            found = np.concatenate([pairs, pairs & LOW])
            kept = np.flatnonzero(_may_hold(bits, found))
            found, row = found[kept], row[kept]
            at = np.searchsorted(expressions, found)
            here = expressions[at] == found
            sums = np.bincount(row[here], weight[at[here]], len(counts)).astype(float)
            found, row = found[~here], row[~here]
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(counts)))])
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[np.argsort(row, kind="stable")].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(sums), others], ["doc_id", "words", "sum", "others"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInArrow(score, "doc_id long, words long, sum double, others array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "toxicity")
    others = (
        scored.select("row", F.explode("others").alias("expression"))
        .join(weights.where(often < least), "expression")
        .groupBy("row")
        .agg(F.sum("weight").alias("more"))
    )
    ratio = (F.col("sum") + F.coalesce("more", F.lit(0.0))) / (F.col("words") + steady)
    return scored.join(others, "row", "left").select("doc_id", ratio.alias("ratio"))


def calibrate(scored: DataFrame) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from ``ratio`` to the chance of ``toxic``, over all rows of ``scored``."""
    place = F.round((F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), "ratio")) + LIMIT) / (2 * LIMIT) * BINS).cast("int")
    bins = scored.groupBy(place.alias("bin")).agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("n")).toArrow()
    x = bins["bin"].to_numpy() / BINS * 2 * LIMIT - LIMIT
    toxic, n = (bins[c].to_numpy().astype(float) for c in ("toxic", "n"))
    if not len(n):
        return 0.0, 0.0
    # Newton steps; half a row of each class and a slight pull of the slope to 0 keep them finite.
    scale = max(float(np.sqrt((n * x * x).sum() / n.sum())), 1e-9)
    a = np.stack([x / scale, np.ones_like(x)], 1)
    w, prior = np.array([0.0, np.log((toxic.sum() + 0.5) / (n.sum() - toxic.sum() + 0.5))]), 0.01
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        pull = np.array([prior * w[0], 0.0])
        step = np.linalg.solve((a * (n * p * (1 - p))[:, None]).T @ a + np.diag([prior, 1e-6]), a.T @ (toxic - n * p) - pull)
        w = w + np.clip(step, -2, 2)
    return float(w[0] / scale), float(w[1])


def fold(doc_id: Column, folds: int = 5) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs(doc_id, text)``.

    Ids fall into five folds.  Fold 0 is held out: its labels are not used.
    Folds 1 to 3 teach the language models, fold 4 the curve that turns their
    likelihood ratios into a chance.  ``predicted`` is 1 from a score of 0.5.

    Rows of ``labels`` without an id or a label teach nothing; null and empty
    texts get the score of a text without words; rows without an id are held out.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    texts = docs.select("doc_id", "text")
    taught = fold(F.col("doc_id")).between(1, 3)
    ratios = likelihood_ratios(texts, learn_toxicity(texts.where(taught), known.where(taught)))
    slope, intercept = calibrate(ratios.where(fold(F.col("doc_id")) == 4).join(known, "doc_id"))
    score = 1 / (1 + F.exp(-(F.col("ratio") * slope + intercept)))
    return ratios.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the label "toxic" is for every document."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
