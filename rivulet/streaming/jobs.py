"""Structured Streaming jobs over message topics and landing folders.

Each job starts queries with a checkpoint per (output, flow), so a restarted job
resumes after its last committed micro-batch; ``availableNow`` processes what is
there and stops, a processing-time trigger keeps running.  The ``run_*`` entry
points replay a topic export as a stream and return the final result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.messages import decode_json_schema, payload_text
from rivulet.functions.timeparse import view_instant
from rivulet.operators.sessions import merge_runs, sessionize
from rivulet.plans import topics as TP
from rivulet.plans.job import run_job
from rivulet.session import await_queries, path_kind, run_dir
from rivulet.sinks.search import index_folder, read_documents
from rivulet.sources.tables import read_table, table_path
from rivulet.sources.topics import read_topic_stream
from rivulet.streaming import changelog
from rivulet.streaming.offsets import unseen

log = logging.getLogger(__name__)

PAGE_VIEWS_TOPIC = "page-views"
AVAILABLE_NOW = {"availableNow": True}
HOURLY_KEYS = ["site", "window_start"]
SESSION_KEYS = ["visitor_id", "window_start"]


def wait(*queries) -> None:
    """Block until the queries stop; the first that fails raises here, even while others run."""
    await_queries(queries)


# --- relays -------------------------------------------------------------------------

def topic_relay_spec(source: str, target: str, schema: str, *, source_export: str | None = None,
                     target_export: str | None = None, trigger: str | None = "availableNow") -> dict:
    """Decoded relay: payloads typed by a declared record, keys kept, nulls left out."""
    conf = {"trigger": trigger} if trigger else {}
    return {
        "conf": conf,
        "in": [{"nom": "relay", "type": "KAFKA_STREAM", "topic": source, "schema": schema, "startingOffsets": "earliest",
                **({"path": source_export} if source_export else {})}],
        "out": [{"nom": target, "type": "KAFKA_STREAM", "topic": target, "from": ["relay"],
                 **({"path": target_export} if target_export else {})}],
    }


def run_stream_topic_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the page-view topic, decoded by its declared record, to ``page-views-copy``."""
    reg = TP.registry(spark, tables_dir)
    out = run_dir(spark, "relay")
    spec = topic_relay_spec(PAGE_VIEWS_TOPIC, "page-views-copy", reg.topics[PAGE_VIEWS_TOPIC],
                            source_export=table_path(tables_dir, "topic_messages"), target_export=out)
    res = run_job(spark, spec, registry=reg, checkpoint_dir=out + "/_checkpoints")
    res.await_streams()
    return spark.read.parquet(f"{out}/page-views-copy").select("key", "value", "topic")


def dual_topic_relay(messages: DataFrame, targets: list[str], checkpoint_root: str, *,
                     export_dir: str | None = None, trigger: dict | None = None, conf: dict | None = None):
    """Relay undecoded messages to several topics; each target has its own checkpoint,
    so stopping or failing one neither delays nor repeats another."""
    from rivulet.sinks.topics import start_topic_stream

    body = messages.select("key", "value")
    return [
        start_topic_stream(body, t, f"{checkpoint_root}/{t}", conf=conf, export_dir=export_dir,
                           trigger=trigger or AVAILABLE_NOW, query_name=f"relay-to-{t}")
        for t in targets
    ]


def run_dual_topic_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "dual-relay")
    src = read_topic_stream(spark, PAGE_VIEWS_TOPIC, export_path=table_path(tables_dir, "topic_messages"))
    wait(*dual_topic_relay(src, ["relay-a", "relay-b"], out + "/_checkpoints", export_dir=out))
    a = spark.read.parquet(f"{out}/relay-a")
    b = spark.read.parquet(f"{out}/relay-b")
    return a.unionByName(b).select("topic", "key", "value")


# --- event-time aggregations -------------------------------------------------------

def page_view_events(stream: DataFrame, schema: T.StructType) -> DataFrame:
    """Decoded page views with their event time (the instant written in page.date),
    keeping the message key and broker time so redeliveries can be removed after
    decoding, on small rows instead of payloads."""
    v = decode_json_schema(stream, schema, keep_envelope=True)
    return v.select(
        F.col("page.site").alias("site"),
        F.col("visit.visitor_id").alias("visitor_id"),
        view_instant(F.col("page.date")).alias("event_time"),
        F.col("kafka.topic").alias("topic"),
        F.col("kafka.partition").alias("partition"),
        F.col("kafka.offset").alias("offset"),
        F.col("kafka.timestamp").alias("timestamp"),
    )


def add_hourly_views(batch: DataFrame, batch_id: int, output: str) -> None:
    """Add a micro-batch of events to the views per site and hourly event-time window.

    No view is dropped for lateness, and no redelivered message counts twice, however late it comes.
    """
    events = unseen(batch.where("event_time is not null and site is not null"), batch_id, f"{output}/seen")
    counts = events.groupBy("site", F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("views")).select(
        "site", F.col("w.start").alias("window_start"), "views")
    if path_kind(batch.sparkSession, f"{output}/counts"):
        earlier = changelog.latest(batch.sparkSession, f"{output}/counts", HOURLY_KEYS, ["views"], before=batch_id)
        counts = counts.unionByName(earlier.join(counts.select(*HOURLY_KEYS), HOURLY_KEYS, "left_semi")).groupBy(*HOURLY_KEYS).agg(F.sum("views").alias("views"))
    changelog.changelog_writer(f"{output}/counts", HOURLY_KEYS)(counts, batch_id)


def current_hourly_views(spark: SparkSession, output: str) -> DataFrame:
    """Views per site and hour, as of the latest batch of :func:`start_hourly_views`."""
    return changelog.latest(spark, f"{output}/counts", HOURLY_KEYS, ["views"]).select(
        "site", "window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"), "views")


def start_hourly_views(stream: DataFrame, schema: T.StructType, output: str, checkpoint: str, trigger=None):
    events = page_view_events(stream, schema).select("site", "event_time", "partition", "offset")
    return (
        events.writeStream.foreachBatch(lambda batch, batch_id: add_hourly_views(batch, batch_id, output))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).queryName("hourly-views").start()
    )


def run_hourly_views_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = TP.registry(spark, tables_dir)
    out = run_dir(spark, "hourly-views")
    src = read_topic_stream(spark, PAGE_VIEWS_TOPIC, export_path=table_path(tables_dir, "topic_messages"))
    wait(start_hourly_views(src, reg.for_topic(PAGE_VIEWS_TOPIC), out, out + "/_checkpoint"))
    return current_hourly_views(spark, out)


def add_sessions(batch: DataFrame, batch_id: int, output: str, gap_seconds: int) -> None:
    """Merge a micro-batch of views into the sessions of their visitors.

    Only sessions are kept, no views.  New views form runs of their own, and these are
    merged with the stored sessions of the same visitors.  What changed is written: new
    and longer sessions, and those without views that became part of another one.
    """
    spark, log = batch.sparkSession, f"{output}/sessions"
    runs = sessionize(unseen(batch, batch_id, f"{output}/seen"), "visitor_id", "event_time", gap_seconds)
    if path_kind(spark, log):
        runs = runs.checkpoint()
        stored = changelog.latest(spark, log, SESSION_KEYS, ["window_end", "views"], before=batch_id).where("views > 0").join(
            runs.select("visitor_id").distinct(), "visitor_id", "left_semi").checkpoint()
        merged = merge_runs(runs.unionByName(stored), "visitor_id").checkpoint()
        absorbed = stored.join(merged, SESSION_KEYS, "left_anti").withColumn("views", F.lit(0).cast("bigint"))
        runs = merged.join(stored, stored.columns, "left_anti").unionByName(absorbed)
    changelog.changelog_writer(log, SESSION_KEYS)(runs, batch_id)


def start_session_windows(stream: DataFrame, schema: T.StructType, output: str, checkpoint: str,
                          gap_seconds: int = 1800, trigger=None):
    """Visitor sessions (runs with gaps under ``gap_seconds``), exact under late data.

    A late view can extend or join sessions that earlier batches already reported, which
    Spark's append-only session windows cannot do without dropping it.
    """
    events = page_view_events(stream, schema).where("event_time is not null and visitor_id is not null").select(
        "visitor_id", "event_time", "partition", "offset")
    return (
        events.writeStream.foreachBatch(lambda batch, batch_id: add_sessions(batch, batch_id, output, gap_seconds))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).queryName("session-windows").start()
    )


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Each visitor's sessions as of the latest batch."""
    return changelog.latest(spark, f"{output}/sessions", SESSION_KEYS, ["window_end", "views"]).where("views > 0")


def run_session_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = TP.registry(spark, tables_dir)
    out = run_dir(spark, "session-windows")
    src = read_topic_stream(spark, PAGE_VIEWS_TOPIC, export_path=table_path(tables_dir, "topic_messages"))
    wait(start_session_windows(src, reg.for_topic(PAGE_VIEWS_TOPIC), out, out + "/_checkpoint"))
    return current_sessions(spark, out)


# --- enrichment against a fixed table -------------------------------------------------

PAGE_FIELDS = T.StructType([
    T.StructField("page", T.StructType([T.StructField("site", T.StringType()), T.StructField("url", T.StringType())])),
])


def guide_enrichment(stream: DataFrame, guide_entries: DataFrame) -> DataFrame:
    """Each streamed page view joined to every guide entry with its exact (site, path).

    A stream-static inner join: the planner broadcasts the guide table when its
    measured size allows, else shuffles both sides on (site, path).
    """
    v = stream.select(
        "partition", "offset",
        F.from_json(payload_text("value"), PAGE_FIELDS).alias("p"),
    ).select("partition", "offset", F.col("p.page.site").alias("site"), F.col("p.page.url").alias("path"))
    g = guide_entries.select("site", "path", "doc_id", "product", "license")
    return v.join(g, ["site", "path"], "inner").select("partition", "offset", "site", "path", "doc_id", "product",
                                                       "license")


def run_stream_guide_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "guide-enrichment")
    src = read_topic_stream(spark, PAGE_VIEWS_TOPIC, export_path=table_path(tables_dir, "topic_messages"))
    q = (guide_enrichment(src, read_table(spark, tables_dir, "guide_entries")).writeStream.format("parquet")
         .option("path", out + "/rows").option("checkpointLocation", out + "/_checkpoint")
         .trigger(**AVAILABLE_NOW).start())
    wait(q)
    return spark.read.parquet(out + "/rows")


# --- keyed state ------------------------------------------------------------------------

def start_file_latest_state(stream: DataFrame, schema: T.StructType, output: str, checkpoint: str, trigger=None):
    """Per-file state (latest event by version then offset, last tombstone) in the state store.

    Both aggregates are maxima, so arrival order and redeliveries do not matter;
    each batch's changed keys go to the changelog.
    """
    state = TP.file_state_changes(stream, schema).groupBy("id").agg(*TP.file_state_aggregates())
    return (
        state.writeStream.outputMode("update").foreachBatch(changelog.changelog_writer(output, ["id"]))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).queryName("file-state").start()
    )


def current_files(spark: SparkSession, output: str) -> DataFrame:
    return TP.live_files(changelog.latest(spark, output, ["id"], ["latest", "tombstone_offset"]))


def run_stream_file_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = TP.registry(spark, tables_dir)
    out = run_dir(spark, "file-state")
    src = read_topic_stream(spark, TP.FILES_TOPIC, export_path=table_path(tables_dir, "topic_messages"))
    wait(start_file_latest_state(src, reg.for_topic(TP.FILES_TOPIC), out + "/changelog", out + "/_checkpoint"))
    return current_files(spark, out + "/changelog")


# --- streaming index ---------------------------------------------------------------------

def files_to_index_spec(schema: str, *, source_export: str | None = None, index_export: str | None = None,
                        keep_original: bool = True, trigger: str | None = "availableNow") -> dict:
    return {
        "conf": {"trigger": trigger} if trigger else {},
        "in": [{"nom": "files", "type": "KAFKA_STREAM", "topic": TP.FILES_TOPIC, "schema": schema,
                **({"path": source_export} if source_export else {})}],
        "out": [{"nom": "files-index", "type": "ELASTICSEARCH", "index": "files/doc", "from": ["files"],
                 "keepOriginal": keep_original, **({"path": index_export} if index_export else {})}],
    }


def run_stream_files_to_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index document-sync events laid over their raw payload; returns the documents."""
    reg = TP.registry(spark, tables_dir)
    out = run_dir(spark, "files-index")
    spec = files_to_index_spec(reg.topics[TP.FILES_TOPIC], source_export=table_path(tables_dir, "topic_messages"),
                               index_export=out)
    res = run_job(spark, spec, registry=reg, checkpoint_dir=out + "/_checkpoints")
    res.await_streams()
    log.warning("streaming file index: %s", {k: v for k, v in res.metrics.items() if "skipped" in k})
    return spark.read.parquet(index_folder(out, "files/doc")).select("document")


PUBLISHED_VIEWS = "page-views-enriched"
VIEWS_INDEX = "views/doc"


def publish_views_spec(schema: str, *, source_export: str | None = None, output: str | None = None, trigger: str | None = "availableNow") -> dict:
    """Page views with their address, to an index under the id of their message and to a topic."""
    to = {"path": output} if output else {}
    return {
        "conf": {"trigger": trigger} if trigger else {},
        "in": [{"nom": "views", "type": "KAFKA_STREAM", "topic": PAGE_VIEWS_TOPIC, "schema": schema,
                **({"path": source_export} if source_export else {})}],
        "operations": [
            {"input_source": "views", "processors": ["append page.site page.url url"]},
            # a message that holds no JSON object has no view to pass on; the index output counts those
            {"input_source": "views", "output_source": "published", "processors": [
                r"SQL views SELECT * FROM views WHERE try_parse_json(string(kafka.value)) IS NOT NULL"
                r" AND string(kafka.value) RLIKE '^\\s*\\{'"]},
        ],
        "out": [
            {"nom": "views-index", "type": "ELASTICSEARCH", "index": VIEWS_INDEX, "from": ["views"],
             "key": "concat(kafka.partition, '-', kafka.offset)", **to},
            {"nom": PUBLISHED_VIEWS, "type": "KAFKA_STREAM", "topic": PUBLISHED_VIEWS, "from": ["published"], **to},
        ],
    }


def indexed_views(spark: SparkSession, schema: T.StructType, output: str) -> DataFrame:
    """``(doc_id, url, document)``: the indexed views with the address worked out for each."""
    documents = read_documents(spark, VIEWS_INDEX, output)
    view = decode_json_schema(documents.select("doc_id", "document", F.col("document").alias("value")), schema, also=("doc_id", "document"), keep_envelope=False)
    return view.select("doc_id", F.concat("page.site", "page.url").alias("url"), "document")


def run_stream_views_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index and publish the page-view topic; returns the indexed documents."""
    reg = TP.registry(spark, tables_dir)
    out = run_dir(spark, "publish-views")
    spec = publish_views_spec(reg.topics[PAGE_VIEWS_TOPIC], source_export=table_path(tables_dir, "topic_messages"), output=out)
    res = run_job(spark, spec, registry=reg, checkpoint_dir=out + "/_checkpoints")
    res.await_streams()
    log.warning("published views: %s", {k: v for k, v in res.metrics.items() if "skipped" in k})
    return indexed_views(spark, reg.for_topic(PAGE_VIEWS_TOPIC), out)


# --- landing folder ------------------------------------------------------------------------

def start_landing_lines(spark: SparkSession, folder: str, output: str, checkpoint: str, trigger=None):
    """Every line of every file that appears in ``folder`` (files already there included)."""
    from rivulet.sources.files import read_text_stream

    return (
        read_text_stream(spark, folder).writeStream.format("parquet").option("path", output)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).queryName("landing").start()
    )
