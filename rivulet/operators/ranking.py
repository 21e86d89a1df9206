"""Distributed dense ranking and deterministic splitting.

Both replace driver-side tools: ``StringIndexer`` collects every label to the
driver, and ``randomSplit`` depends on partitioning.  Here, labels are numbered
by a range-partitioned sort plus per-partition offsets, and splits are decided by
a hash of the row's key, cut at an exact rank found from a small histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def dense_index(df: DataFrame, order: list, index_col: str = "index") -> DataFrame:
    """Number rows 0..n-1 in ``order`` (which must be a total order), without a single-task sort.

    Rows are range-partitioned and sorted within partitions; the position inside a
    partition comes from ``monotonically_increasing_id`` (partition id in the high
    bits, row number in the low 33 bits), and each partition's start is a prefix
    sum over partition sizes, a table with one row per partition.  The sorted rows
    are checkpointed so both uses see the same partitioning, and so the numbering
    survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_start")
    # one row per partition: a size bound known before the join
    return (
        ordered.join(F.broadcast(starts), "_pid")
        .withColumn(index_col, F.col("_start") + F.col("_pos"))
        .drop("_mid", "_pid", "_pos", "_start")
    )


def frequency_index(values: DataFrame, column: str, index_col: str | None = None) -> DataFrame:
    """Dictionary ``(column, index_col)``: values numbered from 0, most frequent first,
    ties by ascending text (code point order).  ``values`` has one row per occurrence.
    """
    index_col = index_col or f"{column}_indexed"
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    indexed = dense_index(counts, [F.col("_n").desc(), F.col(column).asc()], index_col)
    return indexed.select(column, F.col(index_col).cast("double").alias(index_col))


def frequency_indexes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Dictionaries of several columns at once: ``(column, value, index, rows)``, rows being how many have the value.

    Each column's text values are numbered from 0, most frequent first, ties by
    ascending text.  All columns share one sort (ordered by column name first) and
    one checkpoint; each column's numbering is rebased at its first index.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    counts = (
        df.select(cells.alias("c")).select("c.column", "c.value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked = dense_index(counts, [F.col("column").asc(), F.col("_n").desc(), F.col("value").asc()], "_g")
    starts = ranked.groupBy("column").agg(F.min("_g").alias("_start"))
    # one row per column: a size bound known before the join
    return ranked.join(F.broadcast(starts), "column").select(
        "column", "value", (F.col("_g") - F.col("_start")).cast("double").alias("index"), F.col("_n").alias("rows")
    )


def hash_split(df: DataFrame, keys: list[str], fraction: float = 0.2, side_col: str = "side",
               chosen: str = "test", other: str = "train") -> DataFrame:
    """Put exactly ``round(fraction * n)`` rows, those with the smallest key hash, on one side.

    The hash of the key decides, so the split does not depend on row order,
    partitioning or cluster size.  The cut is exact: a histogram over the top 16
    hash bits (at most 65,536 rows) locates the bucket holding the cut, and only
    that bucket is ranked row by row.
    """
    order = [F.col("_h")] + [F.col(k) for k in keys]
    base = df.withColumn("_h", F.xxhash64(*[F.col(k) for k in keys])).withColumn("_b", F.shiftright("_h", 48))
    hist = base.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    k = hist.select(F.round(F.sum("_c") * F.lit(fraction)).cast("bigint")).scalar()
    cum = hist.withColumn(
        "_before",
        F.coalesce(F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    pivot = cum.where((F.col("_before") < k) & (F.col("_before") + F.col("_c") >= k))
    cut_bucket = pivot.select(F.max("_b")).scalar()
    need = pivot.select(F.max(k - F.col("_before"))).scalar()
    in_cut = (
        base.where(F.col("_b") == cut_bucket)
        .withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
        .where(F.col("_rn") <= need)
        .select(*keys, F.lit(True).alias("_in_cut"))
    )
    marked = base.join(in_cut, keys, "left")
    is_chosen = (F.col("_b") < cut_bucket) | F.coalesce(F.col("_in_cut"), F.lit(False))
    return marked.withColumn(
        side_col, F.when(F.coalesce(is_chosen, F.lit(False)), F.lit(chosen)).otherwise(F.lit(other))
    ).drop("_h", "_b", "_in_cut")
