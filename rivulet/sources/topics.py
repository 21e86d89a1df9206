"""Message topics, read as a bounded snapshot or as an unbounded stream.

Live topics go through Spark's ``kafka`` source.  The same functions also replay a
topic from an export table holding the broker columns (one Parquet file or
folder), so jobs and tests run unchanged without a broker; a file export read as
a stream picks up new files as they land.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from rivulet.session import path_kind

CONNECTOR_PREFIXES = ("kafka.",)


def connector_options(conf: dict[str, str] | None) -> dict[str, str]:
    """Only connector settings are forwarded, never the whole job configuration."""
    return {k: str(v) for k, v in (conf or {}).items() if k.startswith(CONNECTOR_PREFIXES)}


#: ``{topic: {partition: offset}}``
Offsets = dict[str, dict[int, int]]


def end_offsets(
    spark: SparkSession,
    topics: list[str] | None = None,
    *,
    conf: dict[str, str] | None = None,
    export_path: str | None = None,
) -> Offsets:
    """The offset behind each partition's last message right now, of ``topics`` or of all.

    Passes that read up to these see the same messages, however many arrive meanwhile.
    """
    ends: Offsets = {}
    if export_path:
        messages = spark.read.parquet(export_path)
        if topics is not None:
            messages = messages.where(F.col("topic").isin(topics))
        # one row per partition
        for r in messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end")).collect():
            ends.setdefault(r.topic, {})[r.partition] = r.end
        return ends
    kafka = spark._jvm.org.apache.kafka
    settings = {k.removeprefix("kafka."): v for k, v in connector_options(conf).items()}
    settings |= {f"{x}.deserializer": "org.apache.kafka.common.serialization.ByteArrayDeserializer" for x in ("key", "value")}
    consumer = kafka.clients.consumer.KafkaConsumer(spark._jvm.java.util.HashMap(settings))
    try:
        for topic in topics if topics is not None else [t for t in consumer.listTopics() if not t.startswith("__")]:
            partitions = [kafka.common.TopicPartition(topic, p.partition()) for p in consumer.partitionsFor(topic)]
            ends[topic] = {p.partition(): end for p, end in dict(consumer.endOffsets(partitions)).items()}
    finally:
        consumer.close()
    return ends


def _limit(offsets: Offsets) -> Column:
    """The row's entry of ``offsets``, null if it has none."""
    entries = [F.lit(x) for topic, parts in offsets.items() for p, offset in parts.items() for x in (f"{topic}/{p}", offset)]
    return F.try_element_at(F.create_map(*entries), F.concat("topic", F.lit("/"), "partition")) if entries else F.lit(None).cast("bigint")


def read_messages(
    spark: SparkSession,
    ends: Offsets,
    starts: Offsets | None = None,
    *,
    conf: dict[str, str] | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Bounded read of the topics in ``ends`` from ``starts`` (the earliest offset where it has none) up to ``ends``."""
    starts = {t: {p: (starts or {}).get(t, {}).get(p) for p in parts} for t, parts in ends.items()}
    if export_path:
        begun = {t: {p: o for p, o in parts.items() if o is not None} for t, parts in starts.items()}
        return (
            spark.read.parquet(export_path).where(F.col("topic").isin(list(ends)))
            .where((F.col("offset") < _limit(ends)) & (F.col("offset") >= F.coalesce(_limit(begun), F.lit(0)))).select(*MESSAGE_COLUMNS)
        )
    earliest = {t: {p: -2 if o is None else o for p, o in parts.items()} for t, parts in starts.items()}
    return (
        spark.read.format("kafka")
        .options(**connector_options(conf))
        .option("subscribe", ",".join(ends))
        .option("startingOffsets", json.dumps(earliest))
        .option("endingOffsets", json.dumps(ends))
        .load()
        .select(*MESSAGE_COLUMNS)
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    conf: dict[str, str] | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Bounded read of a whole topic: every message that it holds now, the same ones in every pass."""
    return read_messages(spark, end_offsets(spark, [topic], conf=conf, export_path=export_path), conf=conf, export_path=export_path)


def _file_stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    kind = path_kind(spark, path)
    if kind is None:
        raise FileNotFoundError(f"no topic export at {path}")
    if kind == "folder":
        return reader.parquet(path)
    folder, name = posixpath.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    conf: dict[str, str] | None = None,
    export_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a topic from ``earliest``, ``latest`` or per-partition offsets."""
    if export_path:
        return _file_stream(spark, export_path, max_files_per_trigger).where(F.col("topic") == topic)
    return (
        spark.readStream.format("kafka")
        .options(**connector_options(conf))
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*MESSAGE_COLUMNS)
    )
