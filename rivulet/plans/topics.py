"""Reports and keyed state over message topics.

Messages carry broker columns; a redelivery is an identical row with the same
``(topic, partition, offset)``.  Deduplication is a keyed aggregation, so it
partially aggregates before the shuffle and never gathers a partition's messages
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.messages import (
    decode_json_schema,
    is_json_object,
    merge_original_document,
    payload_text,
)
from rivulet.functions.records import SchemaRegistry, json_field, long_fields
from rivulet.session import run_dir
from rivulet.sources.tables import read_table

MESSAGE_KEY = ["topic", "partition", "offset"]
FILES_TOPIC = "files-sync"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def registry(spark: SparkSession, tables_dir: str) -> SchemaRegistry:
    return SchemaRegistry.from_table(read_table(spark, tables_dir, "record_schemas"))


# --- redeliveries ---------------------------------------------------------------

def dedupe_redelivered_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical, so any may stay."""
    return messages.dropDuplicates(MESSAGE_KEY)


def run_dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_redelivered_messages(_messages(spark, tables_dir))


DEDUPE_REDELIVERED_MESSAGES_SQL = "SELECT DISTINCT * FROM topic_messages"


def topic_offset_summary(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Per topic partition: messages, redeliveries, offset range, gaps, time range, late messages.

    A message is late when its timestamp is earlier than the largest timestamp
    among lower offsets of its partition.  That running maximum is computed in two
    levels so that a hot partition never lands in one task: a window keyed by
    (partition, block of ``block`` offsets) gives the maximum inside the block, and a
    prefix over one summary row per block carries it across blocks; all totals
    come from one aggregation after joining the two.
    """
    d = messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("ts"))
    d = d.withColumn("block", F.floor(F.col("offset") / F.lit(block)))
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    w = d.withColumn("within_block", F.max("ts").over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
    before = (
        d.groupBy("topic", "partition", "block")
        .agg(F.max("ts").alias("block_max"))
        .withColumn(
            "before_block",
            F.max("block_max").over(
                Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("topic", "partition", "block", "before_block")
    )
    out = (
        w.join(before, ["topic", "partition", "block"], "inner")
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(F.col("ts") < F.greatest("within_block", "before_block")).alias("late"),
        )
    )
    return out.select(
        "topic",
        "partition",
        "messages",
        "redelivered",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        "first_ts",
        "last_ts",
        "late",
    )


def run_topic_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_offset_summary(_messages(spark, tables_dir))


TOPIC_OFFSET_SUMMARY_SQL = """
WITH d AS (SELECT topic, "partition", "offset", count(*) AS copies, max("timestamp") AS ts
           FROM topic_messages GROUP BY 1, 2, 3),
l AS (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT topic, "partition", count(*) AS messages, sum(copies) - count(*) AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE ts < prior) AS late
FROM l GROUP BY 1, 2
"""


# --- validation against declared records ----------------------------------------

def _reject_reason(text: Column, doc: Column, schema: T.StructType) -> Column:
    longs = [json_field(doc, names) for names in long_fields(schema)]
    mismatches = [~F.schema_of_variant(v).isin("BIGINT", "VOID") & v.isNotNull() for v in longs]
    fields = [json_field(doc, (f.name,)) for f in schema.fields]
    missing = [v.isNull() | F.is_variant_null(v) for v in fields]
    reason = F.when(~F.coalesce(doc.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False)), F.lit("not_json"))
    if mismatches:
        reason = reason.when(_any(mismatches), F.lit("type_mismatch"))
    if missing:
        reason = reason.when(_any(missing), F.lit("missing_field"))
    return reason


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def with_reject_reason(messages: DataFrame, reg: SchemaRegistry) -> DataFrame:
    """Add ``reason``: null when a message is accepted, else the first check it fails.

    Tombstones (null values) pass; topics with no declared record are not checked.
    A payload is parsed once, into a column that all checks read.
    """
    declared = sorted(reg.topics.items())
    text = F.when(F.col("topic").isin([topic for topic, _ in declared]), payload_text("value"))
    parsed = messages.withColumn("_text", text).withColumn("_doc", F.try_parse_json("_text"))
    reason = F.lit(None).cast("string")
    for topic, name in declared:
        reason = F.when(F.col("topic") == topic, _reject_reason(F.col("_text"), F.col("_doc"), reg.record(name))).otherwise(reason)
    return parsed.select(*messages.columns, F.when(F.col("value").isNotNull(), reason).alias("reason"))


def quarantine_messages(messages: DataFrame, reg: SchemaRegistry, folder: str) -> DataFrame:
    """Write accepted messages on unchanged, and rejected ones apart from them.

    Every message is checked and written once, by the task that reads it, into
    ``verdict=accepted`` or a folder for the reason.  Returns the rejected ones, one row per
    message with its ``reason``; redelivered copies are identical and so have the same.
    """
    verdict = F.coalesce("reason", F.lit("accepted"))
    with_reject_reason(messages, reg).withColumn("verdict", verdict).drop("reason").write.mode("errorifexists").partitionBy("verdict").parquet(folder)
    written = messages.sparkSession.read.schema(T.StructType([*messages.schema, T.StructField("verdict", T.StringType())])).parquet(folder)
    return written.where("verdict != 'accepted'").withColumnRenamed("verdict", "reason").dropDuplicates(MESSAGE_KEY)


def run_quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the topic's rejected messages; returns their keys and reasons."""
    folder = run_dir(spark, "quarantine") + "/messages"
    return quarantine_messages(_messages(spark, tables_dir), registry(spark, tables_dir), folder).select(*MESSAGE_KEY, "reason")


# --- document-sync events ---------------------------------------------------------

def file_events(messages: DataFrame, schema: T.StructType, topic: str = FILES_TOPIC) -> DataFrame:
    """Document-sync messages decoded by their declared record, envelope kept."""
    return decode_json_schema(messages.where(F.col("topic") == topic), schema, keep_envelope=True)


def file_activity_by_folder(messages: DataFrame, schema: T.StructType, topic: str = FILES_TOPIC) -> DataFrame:
    """Events, distinct files and bytes per shared folder and UTC day of ``synced``.

    Payloads are decoded before deduplication (copies are identical), so the
    shuffle that removes redeliveries carries five small columns, not payloads.
    """
    m = messages.where(F.col("topic") == topic)
    ev = decode_json_schema(m.where(is_json_object(payload_text("value"))), schema, keep_envelope=True)
    day = F.date_from_unix_date(F.floor(F.col("synced") / F.lit(86_400_000)).cast("int"))
    return (
        ev.select(
            F.col("kafka.partition").alias("partition"),
            F.col("kafka.offset").alias("offset"),
            F.try_element_at(F.split(F.col("path"), "/", -1), F.lit(3)).alias("folder"),
            day.alias("day"),
            "id",
            F.col("content.length").alias("length"),
        )
        .where(F.col("folder").isNotNull() & F.col("day").isNotNull())
        .dropDuplicates(["partition", "offset"])
        .groupBy("folder", "day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("id").alias("files"),
            F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


FILE_ACTIVITY_BY_FOLDER_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", decode(value) AS j FROM topic_messages
           WHERE topic = 'files-sync' AND value IS NOT NULL),
o AS (SELECT j FROM d WHERE json_valid(j) AND json_type(j::JSON) = 'OBJECT'),
e AS (SELECT string_split(json_extract_string(j, '$.path'), '/')[3] AS folder,
             CASE WHEN json_type(json_extract(j, '$.synced')) IN ('BIGINT', 'UBIGINT')
                  THEN CAST(to_timestamp(CAST(json_extract(j, '$.synced') AS BIGINT) / 1000.0) AT TIME ZONE 'UTC' AS DATE) END AS day,
             json_extract_string(j, '$.id') AS id,
             CASE WHEN json_type(json_extract(j, '$.content.length')) IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(j, '$.content.length') AS BIGINT) END AS length
      FROM o)
SELECT folder, day, count(*) AS events, count(DISTINCT id) AS files, CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes
FROM e WHERE folder IS NOT NULL AND folder <> '' AND day IS NOT NULL GROUP BY 1, 2
"""


def run_file_activity_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = registry(spark, tables_dir)
    return file_activity_by_folder(_messages(spark, tables_dir), reg.for_topic(FILES_TOPIC))


FILE_STATE_COLUMNS = ["id", "version", "type", "path", "content_hash", "synced", "offset"]


def file_state_changes(messages: DataFrame, schema: T.StructType, topic: str = FILES_TOPIC) -> DataFrame:
    """Decoded state changes: file events (with id and version) and tombstones.

    A null value is a tombstone for the file whose id is the message key; events
    with a null id or version (a version written as text is rejected by the
    declared type) carry no state.
    """
    needed = T.StructType([f for f in schema.fields if f.name in (*FILE_STATE_COLUMNS, "content")])
    m = messages.where(F.col("topic") == topic).select(
        F.when(F.col("value").isNull(), F.col("key").cast("string")).alias("removed"), F.col("value").isNull().alias("tombstone"), "offset", "value")
    return decode_json_schema(m, needed, keep_envelope=False, also=("removed", "tombstone", "offset")).select(
        F.when(F.col("tombstone"), F.col("removed")).otherwise(F.col("id")).alias("id"),
        "version",
        "type",
        "path",
        F.col("content.hash").alias("content_hash"),
        "synced",
        "offset",
        "tombstone",
    ).where(F.col("id").isNotNull() & (F.col("tombstone") | F.col("version").isNotNull()))


def file_state_aggregates() -> list[Column]:
    """Per-id state: the greatest (version, offset) event, and the last tombstone offset.

    Both are order-free maxima, so arrival order does not matter, redeliveries
    change nothing, and the same expressions serve batch and streaming.
    """
    latest = F.struct("version", "offset", "type", "path", "content_hash", "synced")
    return [
        F.max(F.when(~F.col("tombstone"), latest)).alias("latest"),
        F.max(F.when(F.col("tombstone"), F.col("offset"))).alias("tombstone_offset"),
    ]


def live_files(state: DataFrame) -> DataFrame:
    """Documents of files whose latest event is not a delete and has no later tombstone."""
    alive = (
        F.col("latest").isNotNull()
        & (F.col("latest.type") != "delete")
        & (F.col("tombstone_offset").isNull() | (F.col("tombstone_offset") < F.col("latest.offset")))
    )
    return state.where(F.coalesce(alive, F.lit(False))).select(
        "id", *[F.col(f"latest.{c}").alias(c) for c in FILE_STATE_COLUMNS if c != "id"]
    )


def latest_file_state(messages: DataFrame, schema: T.StructType, topic: str = FILES_TOPIC) -> DataFrame:
    """Per-id state over all state changes."""
    return file_state_changes(messages, schema, topic).groupBy("id").agg(*file_state_aggregates())


def merge_file_state(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Two per-id states as one (idempotent, order-free)."""
    return previous.unionByName(new).groupBy("id").agg(*[F.max(c).alias(c) for c in ("latest", "tombstone_offset")])


FILE_LATEST_STATE_SQL = """
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS j
           FROM topic_messages WHERE topic = 'files-sync'),
ev AS (SELECT json_extract_string(j, '$.id') AS id,
              CASE WHEN json_type(json_extract(j, '$.version')) IN ('BIGINT', 'UBIGINT')
                   THEN CAST(json_extract(j, '$.version') AS BIGINT) END AS version,
              json_extract_string(j, '$.type') AS type,
              json_extract_string(j, '$.path') AS path,
              json_extract_string(j, '$.content.hash') AS content_hash,
              CASE WHEN json_type(json_extract(j, '$.synced')) IN ('BIGINT', 'UBIGINT')
                   THEN CAST(json_extract(j, '$.synced') AS BIGINT) END AS synced,
              "offset"
       FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
e AS (SELECT * FROM ev WHERE id IS NOT NULL AND version IS NOT NULL),
t AS (SELECT decode(key) AS id, max("offset") AS tomb FROM m WHERE value IS NULL AND key IS NOT NULL GROUP BY 1),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC, "offset" DESC) AS rn FROM e)
SELECT l.id, l.version, l.type, l.path, l.content_hash, l.synced, l."offset"
FROM l LEFT JOIN t ON t.id = l.id
WHERE rn = 1 AND l.type <> 'delete' AND (t.tomb IS NULL OR t.tomb < l."offset")
"""


# --- documents laid over their raw payload ----------------------------------------

def merged_file_documents(
    messages: DataFrame, schema: T.StructType, *, drop: tuple[str, ...] = ("fulltext",), keep_original: bool = True
) -> DataFrame:
    """Decode document-sync events, drop columns, add ``doc_key``, and merge over the raw payload."""
    ev = file_events(messages, schema)
    for c in drop:
        ev = ev.drop(c)
    ev = ev.withColumn("doc_key", F.concat(F.col("id"), F.col("path")))
    return merge_original_document(ev, keep_original=keep_original)


def run_merge_original_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = registry(spark, tables_dir)
    return merged_file_documents(_messages(spark, tables_dir), reg.for_topic(FILES_TOPIC))


# --- version history ------------------------------------------------------------

def file_version_history(messages: DataFrame, schema: T.StructType, topic: str = FILES_TOPIC,
                         block: int = 1024) -> DataFrame:
    """Every version event of each file, with the event that superseded it.

    Events are ordered per file by (version, offset); ``superseded_by`` and
    ``superseded_at`` are the next event's version and ``synced`` time (null for the
    current one).  Redeliveries count once.  The "next event" lookup runs in two
    levels so a very hot file is spread over blocks of ``block`` versions: a window
    keyed by (file, block) finds the next event inside a block, and the first
    event of the following non-empty block covers a block's last event.
    """
    ev = (
        file_state_changes(messages, schema, topic)
        .where(~F.col("tombstone"))
        .select("id", "version", "offset", "type", "synced")
        .dropDuplicates(["id", "version", "offset"])
        .withColumn("blk", F.floor(F.col("version") / F.lit(block)))
    )
    nxt = F.struct("version", "offset", "synced")
    in_block = Window.partitionBy("id", "blk").orderBy("version", "offset")
    ev = ev.withColumn("next_in_block", F.lead(nxt).over(in_block))
    firsts = ev.groupBy("id", "blk").agg(F.min(nxt).alias("first"))
    firsts = firsts.withColumn("next_block_first", F.lead("first").over(Window.partitionBy("id").orderBy("blk")))
    nb = firsts.select("id", "blk", "next_block_first")
    following = F.coalesce(F.col("next_in_block"), F.col("next_block_first"))
    return ev.join(nb, ["id", "blk"], "inner").select(
        "id",
        "version",
        "offset",
        "type",
        "synced",
        following["version"].alias("superseded_by"),
        following["synced"].alias("superseded_at"),
    )


def run_file_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = registry(spark, tables_dir)
    return file_version_history(_messages(spark, tables_dir), reg.for_topic(FILES_TOPIC))


FILE_VERSION_HISTORY_SQL = """
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS j
           FROM topic_messages WHERE topic = 'files-sync'),
e AS (SELECT DISTINCT json_extract_string(j, '$.id') AS id,
             CASE WHEN json_type(json_extract(j, '$.version')) IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(j, '$.version') AS BIGINT) END AS version,
             "offset", json_extract_string(j, '$.type') AS type,
             CASE WHEN json_type(json_extract(j, '$.synced')) IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(j, '$.synced') AS BIGINT) END AS synced
      FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
v AS (SELECT * FROM e WHERE id IS NOT NULL AND version IS NOT NULL)
SELECT id, version, "offset", type, synced,
       lead(version) OVER (PARTITION BY id ORDER BY version, "offset") AS superseded_by,
       lead(synced) OVER (PARTITION BY id ORDER BY version, "offset") AS superseded_at
FROM v
"""
