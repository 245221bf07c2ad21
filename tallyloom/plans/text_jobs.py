"""Word-frequency jobs over the ``text_lines`` table (``line_id, file_name, line``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import text as X
from tallyloom.operators.sketches import frequent_items
from tallyloom.plans.common import text_lines
from tallyloom.session import scratch_path
from tallyloom.sources.textfiles import read_word_count_text, write_word_count_text


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, pos, word`` for every token of every line."""
    return X.tokenize_words(text_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, cnt`` over all lines."""
    return X.word_count(text_lines(spark, data_dir))


def word_count_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Count all tokens and write unquoted ``word,cnt`` text lines to
    ``out_dir``; returns the counts read back from the written text."""
    out_dir = out_dir or scratch_path(spark, "word-count")
    write_word_count_text(X.word_count(text_lines(spark, data_dir)), out_dir, mode)
    return read_word_count_text(spark, out_dir)


def word_count_text_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the counts as ``word,cnt`` text lines; returns the written lines."""
    out_dir = out_dir or scratch_path(spark, "word-count-text")
    write_word_count_text(X.word_count(text_lines(spark, data_dir)), out_dir)
    return spark.read.text(out_dir, lineSep="\n").select(F.col("value").alias("line"))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``rank, word, cnt`` of the ``k`` most frequent tokens."""
    return X.top_words(X.word_count(text_lines(spark, data_dir)), k)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, word, cnt``: occurrences of each token per file."""
    return X.word_count_by_file(text_lines(spark, data_dir))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, rank, word, cnt, score``: ten words frequent in a file and rare in others."""
    return X.file_keywords(text_lines(spark, data_dir))


def text_search_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index ``word, file_name, cnt, places`` of all texts to ``out_dir``,
    in ranges of words; returns it read back."""
    out_dir = out_dir or scratch_path(spark, "search-index")
    index = X.search_index(text_lines(spark, data_dir))
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def places_of(spark: SparkSession, index_dir: str, word: str) -> DataFrame:
    """Where ``word`` stands, from a written index; only the files of its range are read."""
    return spark.read.parquet(index_dir).where(F.col("word") == word)


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, files, cnt``: files containing each token and its total count."""
    return X.word_document_frequency(text_lines(spark, data_dir))


def text_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, lines, blank_lines, tokens, distinct_words`` per file."""
    return X.text_file_stats(text_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """``tokens`` exact and ``distinct_words`` estimated by HyperLogLog++."""
    w = X.words(text_lines(spark, data_dir))
    return w.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"),
    )


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20, error: float = 0.0002) -> DataFrame:
    """``word, cnt_est`` for the ``k`` most frequent tokens, from one pass of
    per-task Misra-Gries summaries with ``1/error`` counters (each estimate at
    most ``error * N`` below the true count of ``N`` tokens)."""
    summary, _ = frequent_items(X.words(text_lines(spark, data_dir)), "word", int(1 / error))
    top = X.top_words(summary.select(F.col("item").alias("word"), F.col("est").alias("cnt")), k)
    return top.select("word", F.col("cnt").alias("cnt_est"))


def create_word_count_tables(spark: SparkSession, counts_table: str, files_table: str) -> None:
    """Create the stored word-count table and its log of merged files."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {counts_table} (word STRING, cnt BIGINT) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {files_table} (file_name STRING) USING parquet")


PENDING = "tallyloom.merge.pending"
APPLIED = "tallyloom.merge.applied"


def _table_property(spark: SparkSession, table: str, key: str) -> str | None:
    for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if r["key"] == key:
            return r["value"]
    return None


def _staged_names(counts_table: str, merge_id: str) -> tuple[str, str]:
    return f"{counts_table}__files_{merge_id}", f"{counts_table}__counts_{merge_id}"


def _finish_pending_merge(spark: SparkSession, counts_table: str, files_table: str) -> None:
    """Complete a merge whose staged results were fully written.

    Each step can be repeated: the overwrite is skipped once the counts table
    records the merge as applied, and only file names not yet logged are
    added.
    """
    merge_id = _table_property(spark, counts_table, PENDING)
    if not merge_id:
        return
    staged_files, staged_counts = _staged_names(counts_table, merge_id)
    if _table_property(spark, counts_table, APPLIED) != merge_id:
        spark.sql(f"INSERT OVERWRITE TABLE {counts_table} SELECT word, cnt FROM {staged_counts}")
        spark.sql(f"ALTER TABLE {counts_table} SET TBLPROPERTIES ('{APPLIED}' = '{merge_id}')")
    spark.sql(
        f"""INSERT INTO {files_table}
            SELECT s.file_name FROM {staged_files} s LEFT ANTI JOIN {files_table} f USING (file_name)"""
    )
    spark.sql(f"ALTER TABLE {counts_table} UNSET TBLPROPERTIES ('{PENDING}')")
    spark.sql(f"DROP TABLE IF EXISTS {staged_counts}")
    spark.sql(f"DROP TABLE IF EXISTS {staged_files}")


def stage_word_count_merge(
    spark: SparkSession, counts_table: str, files_table: str, lines: DataFrame
) -> str | None:
    """Stage a merge: the names of files not merged yet and the merged counts
    go to tables of their own, then the counts table is marked with the
    pending merge.  Returns the merge id, or None when no file is new."""
    _finish_pending_merge(spark, counts_table, files_table)
    merge_id = uuid.uuid4().hex[:12]
    staged_files, staged_counts = _staged_names(counts_table, merge_id)
    fresh = lines.join(spark.table(files_table), "file_name", "left_anti")
    fresh.select("file_name").distinct().write.format("parquet").saveAsTable(staged_files)
    if spark.table(staged_files).limit(1).count() == 0:
        spark.sql(f"DROP TABLE {staged_files}")
        return None
    fresh_lines = lines.join(spark.table(staged_files), "file_name", "left_semi")
    merged = X.merge_counts(spark.table(counts_table), X.word_count(fresh_lines))
    merged.write.format("parquet").saveAsTable(staged_counts)
    spark.sql(f"ALTER TABLE {counts_table} SET TBLPROPERTIES ('{PENDING}' = '{merge_id}')")
    return merge_id


def merge_word_counts(spark: SparkSession, counts_table: str, files_table: str, lines: DataFrame) -> bool:
    """Add the counts of newly arrived files to the stored counts.

    Lines of files already logged in ``files_table`` are skipped, so merging
    the same batch again adds nothing.  The merged counts are staged and the
    stored table is overwritten from the staged copy, never from itself.  A
    merge interrupted at any step is completed by the next call, without
    losing or double counting a file.  Returns whether any file was merged.
    """
    merge_id = stage_word_count_merge(spark, counts_table, files_table, lines)
    _finish_pending_merge(spark, counts_table, files_table)
    return merge_id is not None


# Reference SQL (DuckDB dialect) over the raw ``text_lines`` table.
TOKENS_SQL = """
WITH l AS (
  SELECT line_id, file_name,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM text_lines),
tok AS (
  SELECT line_id, file_name, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM l),
words AS (
  SELECT line_id, file_name, CAST(p AS INTEGER) AS pos, t[p] AS word
  FROM tok, LATERAL (SELECT unnest(generate_series(1, len(t))) AS p) WHERE len(t) > 0)
"""

TOKENIZE_WORDS_SQL = TOKENS_SQL + "SELECT line_id, pos, word FROM words"

WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS cnt FROM words GROUP BY word"

WORD_COUNT_TEXT_SINK_SQL = TOKENS_SQL + """
SELECT word || ',' || CAST(count(*) AS VARCHAR) AS line FROM words GROUP BY word"""

TOP_WORDS_SQL = TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank, word, cnt
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word)
QUALIFY rank <= 100"""

WORD_COUNT_BY_FILE_SQL = TOKENS_SQL + """
SELECT file_name, word, count(*) AS cnt FROM words GROUP BY file_name, word"""

WORD_DOCUMENT_FREQUENCY_SQL = TOKENS_SQL + """
SELECT word, count(DISTINCT file_name) AS files, count(*) AS cnt FROM words GROUP BY word"""

TEXT_FILE_STATS_SQL = TOKENS_SQL + """
SELECT f.file_name, f.lines, f.blank_lines, coalesce(w.tokens, 0) AS tokens,
       coalesce(w.distinct_words, 0) AS distinct_words
FROM (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line = '') AS blank_lines
      FROM tok GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS tokens, count(DISTINCT word) AS distinct_words
           FROM words GROUP BY file_name) w USING (file_name)"""

FILE_KEYWORDS_SQL = TOKENS_SQL + """
, c AS (SELECT file_name, word, count(*) AS cnt FROM words GROUP BY file_name, word),
scored AS (
  SELECT file_name, word, cnt,
         round(cnt * ln((SELECT count(DISTINCT file_name) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM c)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank, word, cnt, score
FROM scored QUALIFY rank <= 10"""

TEXT_SEARCH_INDEX_SQL = TOKENS_SQL + """
, numbered AS (
  SELECT line_id, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS INTEGER) AS number FROM text_lines)
SELECT word, file_name, count(*) AS cnt, list({'line': number, 'pos': pos} ORDER BY number, pos) AS places
FROM words JOIN numbered USING (line_id) WHERE word <> '' GROUP BY word, file_name"""
