"""File inputs: JSON Lines (one file or a whole folder), CSV, Parquet and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """JSON Lines; without ``schema`` a nested schema is inferred (one extra pass)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def read_json_folder(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Every file under a folder as one flow, with one schema covering all of them."""
    r = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """CSV with a header line; all columns text unless a schema is given."""
    r = spark.read.option("header", "true")
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of every file under ``path``; nothing is parsed.

    ``\\n``, ``\\r\\n`` and ``\\r`` end a line; blank lines give empty values.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path)


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every file that appears in a watched folder, including files already there."""
    r = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.text(folder)
