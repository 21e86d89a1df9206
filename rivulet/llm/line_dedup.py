"""Drop lines that many documents share, such as menus, notices and boilerplate.

Lines are compared by a normalised key.  Only hashes, document ids and line numbers
are grouped and joined; the texts move once, when each document is put together
again from the lines that stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.staging import staged
from rivulet.sources.tables import table_path

#: Shorter lines (in code points, normalised) recur by chance and always stay.
MIN_CHARS = 40
#: A line found in this many documents goes from all but one of them.
MIN_DOCS = 5

_BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n", -1)


def shared_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, drop)``: the numbers of the lines that each document loses.

    ``version`` is a hash of the text, which tells apart rows that repeat a doc_id.
    """
    trimmed = F.btrim("line", F.lit(_BLANKS))
    key = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    lines = staged(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines("text")).alias("at", "line"))
        .where(F.length(trimmed) >= MIN_CHARS)
        # two hashes of different seeds make 128 bits
        .select("doc_id", "version", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")),
        "lines",
    )
    shared = (
        lines.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= MIN_DOCS)
    )
    return (
        lines.join(shared, ["h1", "h2"]).where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "version").agg(F.collect_set("at").alias("drop"))
    )


def _remaining(lines: Column, drop: Column) -> Column:
    """The lines whose numbers aren't in ``drop``, in order, as one text."""
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop)
    return F.array_join(F.transform(numbers, lambda i: lines[i]), "\n")


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` replaced by the lines that stay, and ``n_lines`` and ``n_dropped`` added.

    A null or empty text is one empty line and becomes empty.  Rows without a doc_id
    keep all lines and don't count as documents; rows that repeat a doc_id count as
    one document, and each keeps or loses its own lines.  Columns named n_lines or
    n_dropped are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # the row travels as one column, so no name in it can clash
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")).join(
        shared_lines(docs.select("doc_id", "text")), (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version")), "left")
    # the one-element array binds the split text to a variable, so that it is split once
    rest = F.transform(F.array(_lines(F.col("row.text"))), lambda lines: _remaining(lines, F.col("drop")))[0]
    return joined.select(
        *[F.when(F.col("drop").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(rest).alias("text") if c == "text"
          else F.col("row").getField(c).alias(c) for c in columns],
        F.size(_lines(F.col("row.text"))).cast("bigint").alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("bigint").alias("n_dropped"),
    )


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, with a digest of the text that is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
