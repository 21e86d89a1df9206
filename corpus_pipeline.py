"""Prepare the ``documents`` table for training a language model.

Every stage takes the session, the documents that are left and the folder of tables,
and returns a DataFrame.  Its result is written before the next stage reads it, so no
work is repeated and a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import byte_bpe, decontaminate, line_dedup, near_duplicates, quality_rules
from rivulet.llm.staging import staged
from rivulet.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove boilerplate lines; documents of which nothing is left go too."""
    rest = line_dedup.drop_shared_lines(docs).where("trim(text) != ''")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return rest.select(*[n_chars if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs, size=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return byte_bpe.tokenize(docs, byte_bpe.default_ranks())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over all documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "documents")
    return docs
