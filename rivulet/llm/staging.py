"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.session import run_dir


#: Spark's setting to remove a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, *, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and read it back: computed once, and safe when executors are lost.

    With ``free_shuffles`` its shuffle files go as soon as it is written; else they fill
    the executors' disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    folder = f"{run_dir(spark)}/{name}"
    before = spark.conf.get(FREE_SHUFFLES, None)
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is not None:
            spark.conf.set(FREE_SHUFFLES, before)
        elif free_shuffles:
            spark.conf.unset(FREE_SHUFFLES)
    return spark.read.schema(df.schema).parquet(folder)
