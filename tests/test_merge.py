"""Word-count merge: equals a recount, reruns add nothing, and an interrupted
merge is completed by the next call."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyloom.operators import text as X
from tallyloom.plans import text_jobs as XJ
from tallyloom.plans.common import scratch_database
from comparing import rows_of

SCHEMA = "line_id bigint, file_name string, line string"
A = [(0, "shelf000/vol_00000.txt", "the cat the"), (1, "shelf000/vol_00000.txt", "")]
B = [(2, "shelf000/vol_00001.txt", "the dog"), (3, "shelf000/vol_00002.txt", "a,b  c")]


def _tables(spark):
    db = scratch_database(spark, "merge")
    counts, files = f"{db}.word_counts", f"{db}.merged_files"
    XJ.create_word_count_tables(spark, counts, files)
    return counts, files


def test_merge_twice_equals_recount(spark):
    counts, files = _tables(spark)
    a, b = spark.createDataFrame(A, SCHEMA), spark.createDataFrame(B, SCHEMA)
    assert XJ.merge_word_counts(spark, counts, files, a)
    assert XJ.merge_word_counts(spark, counts, files, b)
    assert not XJ.merge_word_counts(spark, counts, files, b)
    assert rows_of(spark.table(counts)) == rows_of(X.word_count(spark.createDataFrame(A + B, SCHEMA)))


def test_interrupted_merge_is_completed(spark):
    counts, files = _tables(spark)
    a, b = spark.createDataFrame(A, SCHEMA), spark.createDataFrame(B, SCHEMA)
    XJ.merge_word_counts(spark, counts, files, a)
    # Stop after staging: counts not yet overwritten, files not yet logged.
    XJ.stage_word_count_merge(spark, counts, files, b)
    XJ.merge_word_counts(spark, counts, files, b)
    want = rows_of(X.word_count(spark.createDataFrame(A + B, SCHEMA)))
    assert rows_of(spark.table(counts)) == want
    # Stop after the overwrite but before the files are logged.
    counts2, files2 = _tables(spark)
    XJ.merge_word_counts(spark, counts2, files2, a)
    merge_id = XJ.stage_word_count_merge(spark, counts2, files2, b)
    staged_counts = f"{counts2}__counts_{merge_id}"
    spark.sql(f"INSERT OVERWRITE TABLE {counts2} SELECT word, cnt FROM {staged_counts}")
    spark.sql(f"ALTER TABLE {counts2} SET TBLPROPERTIES ('{XJ.APPLIED}' = '{merge_id}')")
    XJ.merge_word_counts(spark, counts2, files2, b)
    assert rows_of(spark.table(counts2)) == want
    assert spark.table(files2).where(F.col("file_name").endswith("00001.txt")).count() == 1
