"""Word frequencies over text lines.

A token is a piece of a line split on U+0020 only, following
``String.split(" ")``: leading and inner empty tokens stay, trailing ones go,
an empty line is one empty token and a line of only spaces has none.  One
U+FEFF at the very start of a line is dropped first.  Case, punctuation,
tabs and Unicode forms are kept, so ``The``, ``the`` and ``the,`` differ.

Counting is ``groupBy(word).count()``: a partial aggregate per task and a
final one after the shuffle, so frequent words never travel one per
occurrence (the map-side combine that keeps word count within memory).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.splitting import split_like_java, strip_leading_bom


def tokens_of(line="line") -> Column:
    """Array of tokens of a line column."""
    return split_like_java(strip_leading_bom(line), " ")


def tokenize_words(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (1-based), ``word``."""
    keep = tuple(k for k in keep if k in lines.columns)
    return lines.select(*keep, F.posexplode(tokens_of()).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (``keep`` columns and ``word``), no position."""
    return lines.select(*keep, F.explode(tokens_of()).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, cnt``: occurrences of every token."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent words, ties by word in byte order.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once, so only
    ``k`` rows per task travel.
    """
    top = counts.orderBy(F.desc("cnt"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("cnt"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "cnt")


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """``file_name, word, cnt``: occurrences of each token in each file."""
    return words(lines, ("file_name",)).groupBy("file_name", "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """``word, files, cnt``: files containing each token and its total count.

    Two-level: per (word, file) counts first, then per word, which needs no
    distinct-count expansion.
    """
    per_file = word_count_by_file(lines)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def text_file_stats(lines: DataFrame) -> DataFrame:
    """``file_name, lines, blank_lines, tokens, distinct_words`` per file."""
    line_stats = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(strip_leading_bom("line") == "", F.lit(1))).alias("blank_lines"),
    )
    tok = word_count_by_file(lines).groupBy("file_name").agg(
        F.sum("cnt").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    return line_stats.join(tok, "file_name", "left").select(
        "file_name",
        "lines",
        "blank_lines",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``file_name, rank, word, cnt, score``: the ``k`` words most characteristic of each file.

    ``score`` is ``cnt * ln(files / files with the word)``, rounded to 6
    decimals; ties go by word in byte order.  Only one number, that of the
    files, reaches the driver.
    """
    counts = word_count_by_file(lines)
    files = lines.select("file_name").distinct().count()
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    score = F.round(F.col("cnt") * F.ln(F.lit(float(files)) / F.col("holding")), 6)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return (
        counts.join(holding, "word")
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("file_name", F.col("rank").cast("int"), "word", "cnt", "score")
    )


def search_index(lines: DataFrame) -> DataFrame:
    """``word, file_name, cnt, places``: where each word stands in each file.

    Lines of a file are numbered from 1 in ``line_id`` order and tokens from 1
    within their line; ``places`` holds ``(line, pos)`` in this order.  Empty
    tokens take a number but are not indexed.
    """
    in_file = Window.partitionBy("file_name").orderBy("line_id")
    numbered = lines.select("file_name", "line", F.row_number().over(in_file).alias("number"))
    tokens = numbered.select("file_name", "number", F.posexplode(tokens_of()).alias("at", "word")).where("word <> ''")
    place = F.struct(F.col("number").alias("line"), (F.col("at") + 1).alias("pos"))
    return tokens.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_list(place)).alias("places"))


def merge_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored ``word, cnt`` plus batch counts; new words are inserted."""
    both = stored.select("word", "cnt").unionByName(batch.select("word", "cnt"))
    return both.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
