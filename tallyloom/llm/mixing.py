"""Mix sources to target weights by a low-discrepancy schedule over equal blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.ordering import running_totals
from tallyloom.sources.tables import read_table

#: The fractional part of the golden ratio; its multiples spread evenly over [0, 1).
GOLDEN = 0.6180339887498949
#: Shares of [0, 1) by which a point finds the sources whose interval may hold it.
CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """``source, source_no, source_size, start, target`` for ``sizes(source, source_size)``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words by them.  No target exceeds ``passes`` times its
    source; what is left over is shared again by weight.  The common level
    (words for a weight of 1) that this comes to is found in one ordered pass:
    sources fill up in the order of limit over weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("ratio", "source_no")
    earlier = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(Window.partitionBy()) * min(share, passes)
    turn = (F.col("source_no") % len(weights) + 1).cast("int")
    return (
        sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("start", F.sum("source_size").over(in_order) - F.col("source_size"))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("most", F.col("source_size") * passes)
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("level", (wanted - earlier) / open_weight)
        # Levels rise while sources fill up and fall from the first that does not.
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(Window.partitionBy()) * F.col("weight")))
        .select("source", "source_no", "source_size", "start", "target")
    )


def schedule_slots(targets: DataFrame, slots: int) -> DataFrame:
    """``source_no, blocks, block, position``: which source each slot of the mix reads, and which of its ``blocks``.

    Slot ``i`` is the point ``i * GOLDEN`` modulo 1; the source whose interval
    of cumulative targets holds the point fills the slot with its next block.
    Sources too small to meet a point have one slot each after all others.
    """
    spark = targets.sparkSession
    upto = F.sum("target").over(Window.orderBy("source_no"))
    whole = F.sum("target").over(Window.partitionBy())
    intervals = (
        targets.where("target > 0")
        .select("source_no", (upto / whole).alias("high"))
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    )
    points = spark.range(slots).select(F.col("id").alias("position"), (F.col("id") * GOLDEN % 1.0).alias("point"))
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(intervals, "cell")
        .where("low <= point AND point < high")
        .select("source_no", "position", F.lit(1).alias("one"))
    )
    ranked = running_totals(dealt, [F.col("source_no"), F.col("position")], "one")
    given = ranked.groupBy("source_no").agg(F.min("rank").alias("first_rank"), F.count("rank").alias("blocks"))
    met = ranked.join(given, "source_no").select("source_no", "blocks", (F.col("rank") - F.col("first_rank")).alias("block"), "position")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    missed = targets.where("target > 0").join(given, "source_no", "left_anti")
    return met.union(missed.select("source_no", one, none, F.col("source_no") + slots))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    passes: int = 2,
    block_words: int = 2048,
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` in their places, and the mix as pieces of them.

    The first table has one row for each row of ``docs``: ``rank`` (its key
    here), ``doc_id, source, text_hash, size, source_size, target``.  The
    second is the mix in the order of ``position, from_word``: which words of
    which row (``rank, pass, from_word, words``) to read.

    The documents of a source are shuffled by a hash of their id and laid end
    to end, up to ``passes`` times; this row of words ends at the source's
    target (:func:`source_targets`).  :func:`schedule_slots` deals slots of
    about ``block_words`` to the sources, and each source's row is cut into as
    many equal blocks as it was given slots: every slot reads one block, and
    what no slot reads is not in the mix.

    Null texts have no words and no piece; null is a source of its own, null
    or repeated ids are rows like others, and an empty table gives two empty
    ones.  The result depends on the rows alone, not on their order.
    """
    rows = docs.select(
        "doc_id",
        "source",
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_hash"),
        word_count(F.col("text")).alias("size"),
    )
    order = [F.col("source"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_hash")]
    ordered = running_totals(rows, order, "size").checkpoint()
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, passes).checkpoint()
    slots = targets.agg(F.sum(F.ceil(F.col("target") / block_words))).first()[0] or 0
    schedule = schedule_slots(targets, slots).checkpoint()
    key = [ordered["source"].eqNullSafe(targets["source"])]
    placed = ordered.join(targets, key).drop(targets["source"]).withColumn("offset", F.col("before") - F.col("start"))

    # The first "longer" blocks of a source have one word more than the others.
    cuts = (
        targets.withColumn("end", F.round("target").cast("long"))
        .join(schedule.where("block = 0"), "source_no")
        .selectExpr("source_no", "end", "end div blocks AS least", "end % blocks AS longer")
    )

    def block_of(word: str) -> str:
        return f"IF({word} < longer * (least + 1), {word} div (least + 1), longer + ({word} - longer * (least + 1)) div greatest(least, 1))"

    def start_of(block: str) -> Column:
        return F.expr(f"({block}) * least + least({block}, longer)")

    pieces = (
        placed.where("size > 0")
        .join(cuts, "source_no")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .withColumn("low", F.col("pass") * F.col("source_size") + F.col("offset"))
        .withColumn("high", F.least(F.col("low") + F.col("size"), F.col("end")))
        .where("low < high")
        .withColumn("block", F.explode(F.sequence(F.expr(block_of("low")), F.expr(block_of("(high - 1)")))))
        .withColumn("from", F.greatest(F.col("low"), start_of("block")))
        .withColumn("words", F.least(F.col("high"), start_of("block + 1")) - F.col("from"))
    )
    mix = pieces.join(schedule.drop("blocks"), ["source_no", "block"]).select(
        "position", "rank", "pass", (F.col("from") - F.col("low")).alias("from_word"), "words"
    )
    return placed.select("rank", "doc_id", "source", "text_hash", "size", "source_size", "target"), mix


def mixed_documents(docs: DataFrame, passes: int = 2, **options) -> DataFrame:
    """Rows of ``docs`` in the order of the mix, each as often as it reads at least half of their words in one pass.

    The columns are those of ``docs``.  Rows alike in id, source and text
    share their copies equally; rows without words take no part.
    """
    placed, mix = mix_sources(docs, passes=passes, **options)
    read = mix.groupBy("rank", "pass").agg(F.sum("words").alias("words"), F.min("position").alias("position"))
    enough = F.col("words") * 2 >= F.col("size")
    positions = F.array(*(F.min(F.when(enough & (F.col("pass") == p), F.col("position"))) for p in range(passes)))
    copies = (
        placed.join(read, "rank", "left")
        .groupBy("doc_id", "source", "text_hash")
        .agg(
            (F.count(F.when(enough, 1)) / F.count_distinct("rank")).alias("copies"),
            F.array_compact(positions).alias("positions"),
            F.min("rank").alias("first_rank"),
        )
        .where("round(copies) > 0")
    )
    # Rows travel as one column each, so theirs and those of the mix never clash.
    rows = docs.select(
        F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), F.col("doc_id").alias("row_id"), F.col("source").alias("row_source"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("row_hash"),
    )
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & F.col("row_source").eqNullSafe(F.col("source")) & (F.col("row_hash") == F.col("text_hash"))
    return (
        rows.join(copies, same)
        .withColumn("position", F.explode(F.slice("positions", F.lit(1), F.round("copies").cast("int"))))
        .orderBy("position", "first_rank")
        .select("row.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes, sources weighing 5, 2 and 1 in turn.

    ``position`` is the slot of the mix that reads a document first, null if none does.
    """
    placed, mix = mix_sources(read_table(spark, data_dir, "documents"))
    taken = mix.groupBy("rank").agg(F.sum("words").alias("taken"), F.min("position").alias("position"))
    return placed.join(taken, "rank", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce(F.col("taken"), F.lit(0)).cast("long").alias("taken"), "position"
    )
