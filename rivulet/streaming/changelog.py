"""Keyed results of streaming queries, kept as an append-only changelog.

Update-mode aggregations emit, per micro-batch, the rows whose value changed.
Each batch lands as its own ``batch_id=N`` partition, overwritten if the batch is
replayed after a failure, so writes are idempotent.  The current table is the
row of the greatest batch per key, computed by a keyed aggregation at read time.

A long log is folded now and then: a snapshot beside it holds the current row of
every key as of some batch, and readers take that and the batches after it.
Older batches stay where they are and may be expired by whoever owns the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import folder_names, path_kind

BATCH = "batch_id"
#: Batches between two snapshots.
FOLD_EVERY = 100


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` (replacing a replayed one)."""
    (
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def changelog_writer(path: str, keys: list[str], fold_every: int = FOLD_EVERY):
    """A ``foreachBatch`` function appending each batch to the changelog at ``path`` and folding it every ``fold_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % fold_every == 0:
            fold(batch.sparkSession, path, keys, batch_id)
        write_batch(batch, batch_id, path)

    return write


def _snapshots(spark: SparkSession, path: str) -> dict[int, str]:
    """Finished snapshots by the first batch that they don't cover."""
    folder = f"{path.rstrip('/')}-snapshots"
    return {int(name.split("-")[0]): f"{folder}/{name}" for name in folder_names(spark, folder)
            if path_kind(spark, f"{folder}/{name}/_SUCCESS")}


def fold(spark: SparkSession, path: str, keys: list[str], before: int) -> None:
    """Snapshot the current row per key over all batches under ``before``, which must be final.

    An interrupted snapshot is never read, and the next attempt goes to a folder of its own.
    """
    if before in _snapshots(spark, path) or not path_kind(spark, path):
        return
    log = rows(spark, path).where(F.col(BATCH) < before)
    columns = [F.col(c) for c in log.columns if c not in keys]
    row = F.max_by(F.struct(*columns), F.col(BATCH)).alias("_row")
    log.groupBy(*keys).agg(row).select(*keys, "_row.*").write.parquet(f"{path.rstrip('/')}-snapshots/{before}-{uuid.uuid4().hex}")


def rows(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot and the batches after it, with their ``batch_id``."""
    log = spark.read.parquet(path).withColumn(BATCH, F.col(BATCH).cast("bigint"))
    snapshots = _snapshots(spark, path)
    if not snapshots:
        return log
    newest = max(snapshots)
    return log.where(F.col(BATCH) >= newest).unionByName(spark.read.parquet(snapshots[newest]))


def next_batch(spark: SparkSession, path: str) -> int:
    """The number after the greatest batch; for logs that bounded jobs write."""
    numbers = [int(name.split("=")[1]) for name in folder_names(spark, path) if name.startswith(f"{BATCH}=")]
    return max(numbers, default=-1) + 1


def latest(spark: SparkSession, path: str, keys: list[str], columns: list[str] | None = None, before: int | None = None) -> DataFrame:
    """Current value per key: the row of the greatest batch, or of the greatest one under ``before``.

    A batch that works with earlier results reads them as of before itself, so that its replay finds the same.
    """
    log = rows(spark, path)
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    cols = columns or [c for c in log.columns if c not in keys and c != BATCH]
    row = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(BATCH)).alias("_row")
    return log.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def write_count(spark: SparkSession, path: str, batch_id: int, n: int) -> None:
    """Record one number for a micro-batch (replacing a replayed one)."""
    write_batch(spark.createDataFrame([(n,)], "n bigint").coalesce(1), batch_id, path)


def total(spark: SparkSession, path: str) -> int:
    """Sum of the numbers recorded by :func:`write_count`; 0 before the first."""
    if not path_kind(spark, path):
        return 0
    return spark.read.schema("n bigint").parquet(path).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
