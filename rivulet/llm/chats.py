"""Turn logged conversations into training texts, without the shorter snapshots of longer ones.

A chat service that logs the whole conversation after every turn leaves each
conversation many times over, every time a little longer.  A rolling hash over the
turns so far identifies such beginnings without comparing texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.staging import staged
from rivulet.sources.tables import table_path

#: Turns whose hashes are summed in one task; longer conversations are summed in parts.
BLOCK = 4096
_LANES = ["s0", "s1", "s2", "s3"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, p1, p2, n_turns, whole)``: the hash of every conversation up to each of its turns.

    The hash is a running sum of hashes of (turn number, role, text), kept in four lanes
    of 32 bits so that it can't overflow.  Turn numbers count from a conversation's first.
    """
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"),
        F.xxhash64("role", "text").alias("content"), F.xxhash64(F.lit(1), "role", "text").alias("content2"))
    first = hashed.groupBy("conv_id").agg(F.min("turn").alias("first"))
    number = F.col("turn") - F.col("first")
    low = F.lit(0xFFFFFFFF)
    a, b = F.xxhash64(number, "content"), F.xxhash64(number, "content2")
    lanes = [a.bitwiseAND(low), F.shiftrightunsigned(a, 32), b.bitwiseAND(low), F.shiftrightunsigned(b, 32)]
    numbered = hashed.join(first, "conv_id").select(
        "conv_id", number.alias("number"), F.floor(number / BLOCK).alias("block"), *[x.alias(s) for x, s in zip(lanes, _LANES)])
    each = staged(numbered.groupBy("conv_id", "block", "number").agg(
        F.count(F.lit(1)).alias("n_turns"), *[F.sum(s).alias(s) for s in _LANES]), "turns")

    sums = ["n_turns", *_LANES]
    blocks = each.groupBy("conv_id", "block").agg(F.max("number").alias("last"), *[F.sum(s).alias(s) for s in sums])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("conv_id", "block", F.max("last").over(Window.partitionBy("conv_id")).alias("last"),
                           *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sums])
    so_far = Window.partitionBy("conv_id", "block").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = each.select("conv_id", "block", "number", *[F.sum(s).over(so_far).alias(s) for s in sums]).join(
        starts, ["conv_id", "block"]).select(
        "conv_id", (F.col("number") == F.col("last")).alias("whole"), *[(F.col(s) + F.col(f"{s}_before")).alias(s) for s in sums])
    return running.select("conv_id", F.xxhash64(*_LANES).alias("p1"), F.xxhash64(F.lit(1), *_LANES).alias("p2"), "n_turns", "whole")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns)`` of the conversations that don't begin a longer one.  Equal conversations all stay."""
    prefixes = staged(turn_prefixes(turns), "prefixes")
    begun = prefixes.where(~F.col("whole")).select("p1", "p2").distinct()
    return prefixes.where("whole").join(begun, ["p1", "p2"], "left_anti").select("conv_id", "n_turns")


def render_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, text)``: every maximal conversation as one text in ChatML.

    Turns without a conv_id belong to no conversation and are left out; a null turn
    number comes first; a null role or text is empty; repeated turns are all shown; an
    empty table gives no rows; other columns are ignored.  A text can't close its own
    turn: markers in it are broken by a space.
    """
    def shown(column: str):
        return F.regexp_replace(F.coalesce(column, F.lit("")), r"<\|(im_(?:start|end)\|>)", "<| $1")

    kept = maximal_conversations(turns)
    spoken = F.concat(F.lit("<|im_start|>"), shown("role"), F.lit("\n"), shown("text"), F.lit("<|im_end|>\n"))
    return (
        turns.select("conv_id", "turn", spoken.alias("spoken")).join(kept, "conv_id")
        .groupBy("conv_id", "n_turns")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "spoken"))).alias("turns"))
        .select("conv_id", "n_turns", F.array_join("turns.spoken", "").alias("text"))
    )


def run_chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that isn't the beginning of a longer one, rendered for training."""
    return render_chats(spark.read.parquet(table_path(tables_dir, "conversations")))
