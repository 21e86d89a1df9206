"""Inner equi-joins on one key between flows, or between a flow and index hits.

Null keys never match and duplicate keys multiply rows.  The physical strategy
(broadcast, shuffled hash, sort-merge) is left to the planner and adaptive query
execution, which broadcasts a side only once its measured size is under the
threshold and splits skewed partitions of a sort-merge join at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import col_path

RIGHT_SUFFIX = "_right"


def _rename_clashes(left: DataFrame, right: DataFrame, keep: set[str]) -> DataFrame:
    clashes = (set(left.columns) & set(right.columns)) - keep
    for c in clashes:
        right = right.withColumnRenamed(c, c + RIGHT_SUFFIX)
    return right


def join_same_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on a top-level key present on both sides: the key once, then the left's
    columns, then the right's (clashing right names get ``_right``)."""
    right = _rename_clashes(left, right, {key})
    return left.join(right, key, "inner")


def join_two_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Join on differently named (possibly nested) keys, keeping both sides' columns."""
    if left_key == right_key and "." not in left_key:
        return join_same_key(left, right, left_key)
    lk = left.select("*", col_path(left_key).alias("__lkey"))
    rk = right.select("*", col_path(right_key).alias("__rkey"))
    rk = _rename_clashes(lk, rk, set())
    return lk.join(rk, lk["__lkey"] == rk["__rkey"], "inner").drop("__lkey", "__rkey")


def lookup_join(df: DataFrame, hits: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Enrich a flow with index hits; unmatched rows are dropped."""
    if right_key is None or right_key == left_key:
        return join_same_key(df, hits, left_key)
    return join_two_keys(df, hits, left_key, right_key)


#: Rows of one key from which it counts as frequent.
FREQUENT = 1_000_000


def join_frequent(rows: DataFrame, lookup: DataFrame, key: str, count: str, how: str = "inner", frequent: int = FREQUENT) -> DataFrame:
    """Join with a lookup of one row per key when a few keys may hold most of the rows.

    ``count`` is the lookup's number of rows per key.  There can't be many frequent keys,
    so these are broadcast and their rows stay where they are; only other rows are shuffled.
    """
    often = F.broadcast(lookup.where(F.col(count) >= frequent))
    rest = rows.join(often.select(key), key, "left_anti").join(lookup.where(F.col(count) < frequent), key, how)
    return rows.join(often, key).unionByName(rest)
