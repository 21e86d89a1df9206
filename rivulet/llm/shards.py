"""Place rows on shards so that adding or losing a shard moves few of them.

Every shard has a preference order over the slots of a table of prime size, and the
shards take turns claiming their next free slot until none is left.  A row's key
hashes to a slot, and the slot names the shard.  All shards get nearly equal shares,
and a change of the shard list leaves most slots with their owner.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import table_path

#: Slots; a prime at least a hundred times the number of shards keeps shares within a percent or so.
TABLE_SIZE = 65_537
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def fill_slots(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The shard number that owns each slot.  ``size`` must be a prime of at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("needs distinct shards, and a prime number of slots that is no smaller than their number")
    # in name order, so that the order of the list doesn't matter
    turns = sorted(range(len(shards)), key=shards.__getitem__)
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    first = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    slots, taken, owner = list(first), 0, [-1] * size
    while True:
        for s in turns:
            while owner[slots[s]] >= 0:
                slots[s] = (slots[s] + skip[s]) % size
            owner[slots[s]] = s
            taken += 1
            if taken == size:
                return np.array(owner)


def place(df: DataFrame, key: str, shards: list[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard``, in place of columns of these names.

    Equal keys share a shard, and so do all null keys.  The table of slots has
    ``size`` rows whatever the data, so every executor gets a copy and no row moves.
    """
    owner = pd.DataFrame({"slot": np.arange(size), "shard": np.array(shards, dtype=object)[fill_slots(shards, size)]})
    slots = df.sparkSession.createDataFrame(owner, "slot bigint, shard string")
    return df.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size))).join(F.broadcast(slots), "slot").select(
        *[F.col(f"`{c}`") for c in df.columns if c not in ("slot", "shard")], "slot", "shard")


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return place(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "n_chars"), "doc_id")
