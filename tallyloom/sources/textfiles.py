"""Text-file sources and the unquoted ``word,count`` text sink.

Lines end at LF, CR or CRLF (Spark's line reader); invalid UTF-8 bytes become
U+FFFD, as a Hadoop text reader decodes them; the reader drops a byte-order
mark at the start of a file.  Word counts end at LF alone, so that a token may
hold any other line separator.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_lines_scan(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Lines of one or more text files, blank lines included: ``file_name, line``."""
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.format("text").load(list(paths))
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )


def hourly_log_scan(
    spark: SparkSession, log_dirs: str | Iterable[str], hours: Iterable[str]
) -> DataFrame:
    """Lines of the hourly log files ``<log_dir>/<HH>.txt`` for the given
    hours of every given folder: ``day, hour, line``.

    Only the named files are read; a missing file is an error.  The hour
    ``*`` stands for every hour that a folder has a file of.  The hour
    comes from the file name and the day from its folder name, never from
    the time written inside a line.
    """
    if isinstance(log_dirs, str):
        log_dirs = [log_dirs]
    hours = list(hours)
    paths = [f"{d.rstrip('/')}/{h}.txt" for d in log_dirs for h in hours]
    raw = spark.read.format("text").load(paths)
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, r"([^/]*)/[^/]*$", 1).alias("day"),
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.txt$", 1).alias("hour"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )


def write_word_count_text(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``word,cnt`` lines: no header, no quoting, no order.

    A token that itself holds a comma is written as is (``a,b,1``); reading a
    line back means splitting at its last comma.  An existing folder is an
    error unless ``mode="overwrite"``.
    """
    counts.select(F.concat_ws(",", F.col("word"), F.col("cnt").cast("string")).alias("value")).write.mode(
        mode
    ).text(path)


def read_word_count_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word,cnt`` lines written by :func:`write_word_count_text`."""
    raw = spark.read.text(path, lineSep="\n")
    return raw.select(
        F.regexp_extract("value", r"(?s)^(.*),(-?\d+)$", 1).alias("word"),
        F.regexp_extract("value", r"(?s)^(.*),(-?\d+)$", 2).cast("bigint").alias("cnt"),
    )
