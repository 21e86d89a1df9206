"""Archive topics before the broker deletes their old messages.

An archive is a folder with ``messages`` (Parquet by run, topic and day) and a
``ledger`` that says which offsets each finished run has archived.  A run continues
where the ledger ends.  Readers take the runs in the ledger only, so a run that was
interrupted leaves nothing that counts, and the next one archives its messages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from rivulet.session import path_kind, run_dir
from rivulet.sources.tables import table_path
from rivulet.sources.topics import Offsets, end_offsets, read_messages

LEDGER = "run string, topic string, partition int, first_offset bigint, end_offset bigint"
_ARCHIVED = T.StructType([*MESSAGE_SCHEMA, T.StructField("run", T.StringType()), T.StructField("day", T.DateType())])


def _ledger(spark: SparkSession, archive: str) -> DataFrame:
    path = f"{archive}/ledger"
    return spark.read.schema(LEDGER).parquet(path) if path_kind(spark, path) else spark.createDataFrame([], LEDGER)


def archive_topics(spark: SparkSession, archive: str, topics: list[str] | None = None, *, conf: dict | None = None, export_path: str | None = None) -> None:
    """Add the messages of ``topics`` (all if None) that ``archive`` doesn't hold yet, each offset once.

    The end offsets are fixed before anything is read.  Messages are spread over tasks by
    offset ranges, so copies of one offset meet, and each task writes few files.
    """
    begun: Offsets = {}
    for r in _ledger(spark, archive).groupBy("topic", "partition").agg(F.max("end_offset").alias("end")).collect():  # one row per partition
        begun.setdefault(r.topic, {})[r.partition] = r.end
    ends = end_offsets(spark, topics, conf=conf, export_path=export_path)
    news = [(t, p, begun.get(t, {}).get(p, 0), end) for t, parts in ends.items() for p, end in parts.items() if end > begun.get(t, {}).get(p, 0)]
    if not news:
        return
    run = uuid.uuid4().hex
    (
        read_messages(spark, ends, begun, conf=conf, export_path=export_path)
        .repartitionByRange("topic", "partition", "offset")
        .dropDuplicates(["topic", "partition", "offset"])
        .withColumn("day", F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())))
        .write.partitionBy("topic", "day").parquet(f"{archive}/messages/run={run}")
    )
    spark.createDataFrame([(run, *x) for x in news], LEDGER).coalesce(1).write.mode("append").parquet(f"{archive}/ledger")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived messages with their seven broker columns and ``day``."""
    runs = [r.run for r in _ledger(spark, archive).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], _ARCHIVED).select(*MESSAGE_COLUMNS, "day")
    return spark.read.schema(_ARCHIVED).parquet(f"{archive}/messages").where(F.col("run").isin(runs)).select(*MESSAGE_COLUMNS, "day")


def archive_report(archived: DataFrame) -> DataFrame:
    """What the archive holds per topic, partition and UTC day."""
    return archived.groupBy("topic", "partition", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if(F.col("value").isNull()).alias("null_values"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes"))


TOPIC_ARCHIVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM topic_messages)
SELECT topic, "partition", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, count(*) FILTER (WHERE value IS NULL) AS null_values, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM d GROUP BY 1, 2, 3
"""


def run_topic_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all topics and report what each day holds."""
    archive = run_dir(spark, "archive")
    archive_topics(spark, archive, export_path=table_path(tables_dir, "topic_messages"))
    return archive_report(read_archive(spark, archive))
