"""Gap-based sessionization of events per key, without a hot single-key task.

A new run starts when an event comes ``gap`` or more after the previous event of
its key.  That needs two running scans per key in time order: the latest earlier
event time, and the count of run starts so far.  Both are computed in two levels:
windows keyed by (key, time block) handle rows inside a block, and a prefix scan
over one row per (key, block) carries values across blocks.  A key with a third of
all events is thus spread over its blocks instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400 * 1_000_000


def sessionize(
    events: DataFrame, key: str, ts: str, gap_seconds: int = 1800, block_micros: int = DAY_MICROS
) -> DataFrame:
    """One row per run: ``key, window_start`` (first event), ``window_end`` (last event
    plus the gap) and ``views`` (events in the run).  Null times are ignored."""
    gap = gap_seconds * 1_000_000
    e = events.select(F.col(key).alias("_k"), F.unix_micros(F.col(ts)).alias("_e")).where(F.col("_e").isNotNull())
    e = e.withColumn("_blk", F.floor(F.col("_e") / F.lit(block_micros)))
    in_block = Window.partitionBy("_k", "_blk").orderBy("_e")
    across = Window.partitionBy("_k").orderBy("_blk")

    # level 1: latest earlier event time
    block_max = e.groupBy("_k", "_blk").agg(F.max("_e").alias("_bmax"))
    block_max = block_max.withColumn(
        "_before", F.max("_bmax").over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).select("_k", "_blk", "_before")
    # RANGE frames treat events at the same instant as peers, so ties never depend
    # on the order in which a window happens to see them
    e = e.withColumn("_prev_in", F.max("_e").over(in_block.rangeBetween(Window.unboundedPreceding, -1)))
    e = e.join(block_max, ["_k", "_blk"], "inner")
    prior = F.greatest("_prev_in", "_before")
    e = e.withColumn("_start", (prior.isNull() | (F.col("_e") - prior >= gap)).cast("int"))

    # level 2: run number = number of run starts up to this event
    e = e.withColumn("_runs_in", F.sum("_start").over(in_block.rangeBetween(Window.unboundedPreceding, 0)))
    block_runs = e.groupBy("_k", "_blk").agg(F.sum("_start").alias("_bruns"))
    block_runs = block_runs.withColumn(
        "_runs_before", F.coalesce(F.sum("_bruns").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_k", "_blk", "_runs_before")
    e = e.join(block_runs, ["_k", "_blk"], "inner").withColumn("_run", F.col("_runs_before") + F.col("_runs_in"))

    return e.groupBy("_k", "_run").agg(
        F.min("_e").alias("_first"), F.max("_e").alias("_last"), F.count(F.lit(1)).alias("views")
    ).select(
        F.col("_k").alias(key),
        F.timestamp_micros("_first").alias("window_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("window_end"),
        "views",
    )


def merge_runs(runs: DataFrame, key: str) -> DataFrame:
    """Join runs of the form :func:`sessionize` gives that are less than the gap apart, or overlap.

    Runs of one call of ``sessionize`` are at least a gap apart, so a key has few of them
    however many events it has.
    """
    in_order = Window.partitionBy(key).orderBy("window_start", "window_end")
    before = F.max("window_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (before.isNull() | (F.col("window_start") >= before)).cast("int")
    numbered = runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_run").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"), F.sum("views").alias("views")).drop("_run")
