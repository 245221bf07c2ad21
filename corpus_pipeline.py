"""From raw documents to token files: five steps that each work on what the one before kept.

Run it with :func:`run`, or step by step with :data:`STAGES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.decontamination import decontaminated
from tallyloom.llm.languages import in_known_languages
from tallyloom.llm.mixing import mixed_documents
from tallyloom.llm.neardups import one_of_each
from tallyloom.llm.tokenfiles import row_order, tokenized
from tallyloom.session import stored
from tallyloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which one language makes at least half; texts without letters go."""
    return in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files in the order of the mix, and each document's place in them."""
    return tokenized(docs, order=row_order(docs))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mix", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of :data:`STAGES` over ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
