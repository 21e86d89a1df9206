"""One query per job operator, applied to the project's tables.

Each source, step, join, message function and sink of the job language has a
small query here that exercises it on real tables, so every operator can be run,
timed and checked on its own.  Sinks write to a fresh folder under the
checkpoint root and return what a later job would read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import columns as C
from rivulet.functions import messages as M
from rivulet.operators import joins as J
from rivulet.operators import recommend as R
from rivulet.operators import transforms as X
from rivulet.plans import topics as TP
from rivulet.plans.job import run_job
from rivulet.session import run_dir
from rivulet.sinks.files import write_files
from rivulet.sinks.search import index_folder, write_index
from rivulet.sinks.topics import start_topic_stream, write_topic
from rivulet.sources.files import read_parquet
from rivulet.sources.search import read_search_index
from rivulet.sources.tables import read_table, table_path
from rivulet.sources.topics import read_topic, read_topic_stream
from rivulet.streaming.jobs import AVAILABLE_NOW, wait

PROBE, FILES, PAGE_VIEWS = "probe", "files-sync", "page-views"


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return read_topic(spark, topic, export_path=table_path(tables_dir, "topic_messages"))


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_views")


# --- sources ----------------------------------------------------------------------

def run_source_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "guide_entries"))


SOURCE_PARQUET_SQL = "SELECT * FROM guide_entries"


def run_source_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guide documents narrowed at the index by a request: listing pages."""
    return read_search_index(spark, "guide", "type_of_page = 'Liste'", export_path=table_path(tables_dir, "guide_entries"))


SOURCE_SEARCH_INDEX_SQL = """
SELECT site, path, url, title, product, product_category, language, license, type_of_page, keywords, updated_ms
FROM guide_entries WHERE index_name = 'guide' AND type_of_page = 'Liste'
"""


def run_source_kafka_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bounded snapshot of topic ``probe``, payload fields inferred."""
    return M.decode_json_inferred(_topic(spark, tables_dir, PROBE))


def run_source_kafka_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic ``files-sync`` as a stream, typed by its declared record, envelope kept."""
    reg = TP.registry(spark, tables_dir)
    out = run_dir(spark, "source-stream")
    stream = read_topic_stream(spark, FILES, export_path=table_path(tables_dir, "topic_messages"))
    decoded = M.decode_json_schema(stream, reg.for_topic(FILES), keep_envelope=True).select(
        "id", "version", "type", F.col("kafka.partition").alias("partition"), F.col("kafka.offset").alias("offset"))
    q = (decoded.writeStream.format("parquet").option("path", out + "/rows")
         .option("checkpointLocation", out + "/_checkpoint").trigger(**AVAILABLE_NOW).start())
    wait(q)
    return spark.read.parquet(out + "/rows")


# --- message shaping ----------------------------------------------------------------

def run_decode_json_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_json_inferred(_topic(spark, tables_dir, FILES)).select("id", "type", "version", "path")


def run_decode_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = TP.registry(spark, tables_dir)
    return M.decode_json_schema(_topic(spark, tables_dir, FILES), reg.for_topic(FILES), keep_envelope=False).select(
        "id", "type", "version", "synced", "path", F.col("content.length").alias("content_length"))


def run_attach_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = TP.registry(spark, tables_dir)
    v = M.decode_json_schema(_topic(spark, tables_dir, PAGE_VIEWS), reg.for_topic(PAGE_VIEWS), keep_envelope=True)
    return v.select(F.col("page.site").alias("site"), F.col("kafka.key").alias("key"), F.col("kafka.topic").alias("topic"),
                    F.col("kafka.partition").alias("partition"), F.col("kafka.offset").alias("offset"))


ATTACH_ENVELOPE_SQL = """
SELECT CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.page.site') END AS site,
       key, topic, "partition", "offset"
FROM topic_messages WHERE topic = 'page-views'
"""


def run_strip_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = TP.registry(spark, tables_dir)
    v = M.decode_json_schema(_topic(spark, tables_dir, PROBE), reg.for_topic(PROBE), keep_envelope=True)
    return M.strip_envelope(v)


def run_encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.encode_messages(M.decode_json_inferred(_topic(spark, tables_dir, PROBE)), "probe-copy")


def run_encode_messages_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = TP.registry(spark, tables_dir)
    v = M.decode_json_schema(_topic(spark, tables_dir, PAGE_VIEWS), reg.for_topic(PAGE_VIEWS), keep_envelope=True)
    return M.encode_messages_keyed(v, "page-views-copy")


# --- SQL and row steps ----------------------------------------------------------------

PRODUCT_VIEWS_QUERY = (
    "SELECT page.product AS product, count(*) AS views FROM page_views "
    "WHERE page.product IS NOT NULL GROUP BY page.product"
)


def run_input_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.input_sql(spark, {"page_views": _views(spark, tables_dir)}, "page_views", PRODUCT_VIEWS_QUERY)


INPUT_SQL_SQL = PRODUCT_VIEWS_QUERY


def run_input_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = X.input_where(read_table(spark, tables_dir, "visitor_profiles"), "newsletter = 'yes' AND country IS NOT NULL")
    return X.input_select(spark, df, "visitor_id, upper(country) AS country")


INPUT_WHERE_SQL = """
SELECT visitor_id, upper(country) AS country FROM visitor_profiles WHERE newsletter = 'yes' AND country IS NOT NULL
"""


def run_drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.drop_column(read_table(spark, tables_dir, "visitor_profiles"), "email", "display_name", "no_such_column")


DROP_COLUMN_SQL = "SELECT visitor_id, segment, interests, country, signup_date, newsletter FROM visitor_profiles"


# --- column steps -----------------------------------------------------------------

def run_append_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.append_columns(_views(spark, tables_dir), "page.site", "page.url", "url").select("url")


APPEND_COLUMNS_SQL = "SELECT page.site || page.url AS url FROM page_views"


def run_split_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = C.split_column(read_table(spark, tables_dir, "visitor_profiles"), "interests", "interest_list", r"\|")
    return df.select("visitor_id", "interest_list")


SPLIT_COLUMN_SQL = r"SELECT visitor_id, string_split_regex(interests, '\|') AS interest_list FROM visitor_profiles"


def run_string_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.string_to_date(read_table(spark, tables_dir, "account_links"), "linked_at", "linked_local").select(
        "account_ref", "linked_at", "linked_local")


def run_add_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.add_timestamp(read_table(spark, tables_dir, "account_links"), "processed_at")


def run_add_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.add_uid(read_table(spark, tables_dir, "account_links"), "uid")


# --- joins ------------------------------------------------------------------------

def run_join_same_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.join_same_key(read_table(spark, tables_dir, "visitor_profiles"),
                           read_table(spark, tables_dir, "account_links"), "visitor_id")


JOIN_SAME_KEY_SQL = """
SELECT p.visitor_id, p.email, p.display_name, p.segment, p.interests, p.country, p.signup_date, p.newsletter,
       a.account_ref, a.plan, a.channel, a.linked_at
FROM visitor_profiles p JOIN account_links a ON p.visitor_id = a.visitor_id
"""


def _keyed_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.append_columns(_views(spark, tables_dir), "page.site", "page.url", "page_key").select(
        F.col("session.session_id").alias("session_id"), "page_key")


def run_join_two_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    guide = read_table(spark, tables_dir, "guide_entries").select("url", "doc_id", "license")
    return J.join_two_keys(_keyed_views(spark, tables_dir), guide, "page_key", "url")


JOIN_TWO_KEYS_SQL = """
SELECT p.session.session_id AS session_id, p.page.site || p.page.url AS page_key, g.url, g.doc_id, g.license
FROM page_views p JOIN guide_entries g ON p.page.site || p.page.url = g.url
"""


def run_lookup_join_same_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = read_search_index(spark, "guide", "product IS NOT NULL", export_path=table_path(tables_dir, "guide_entries"))
    views = _keyed_views(spark, tables_dir).withColumnRenamed("page_key", "url")
    return J.lookup_join(views, hits.select("url", "product", "license"), "url")


LOOKUP_JOIN_SAME_KEY_SQL = """
SELECT g.url, p.session.session_id AS session_id, g.product, g.license
FROM page_views p JOIN guide_entries g ON p.page.site || p.page.url = g.url
WHERE g.index_name = 'guide' AND g.product IS NOT NULL
"""


def run_lookup_join_two_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = read_search_index(spark, "guide", "license IS NOT NULL", export_path=table_path(tables_dir, "guide_entries"))
    return J.lookup_join(_keyed_views(spark, tables_dir), hits.select("url", "license"), "page_key", "url")


LOOKUP_JOIN_TWO_KEYS_SQL = """
SELECT p.session.session_id AS session_id, p.page.site || p.page.url AS page_key, g.url, g.license
FROM page_views p JOIN guide_entries g ON p.page.site || p.page.url = g.url
WHERE g.index_name = 'guide' AND g.license IS NOT NULL
"""


# --- recommender stages ---------------------------------------------------------------

def run_restore_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index session labels, then map the indexes back to their text."""
    ratings = R.interaction_counts(_views(spark, tables_dir), ordered=False)
    d = R.label_dictionaries(ratings, (R.USER,))
    indexed = R.index_labels(ratings, d)
    return R.restore_labels(indexed, d[R.USER], R.USER).select("session_id", "session_id_indexed", "session_id_unindexed")


def run_drop_unscored(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = R.interaction_counts(_views(spark, tables_dir), ordered=False)
    return R.drop_unscored(R.item_mean_predictions(ratings))


# --- sinks ------------------------------------------------------------------------

def run_sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_dir(spark, "sink-json") + "/visitor_profiles"
    df = read_table(spark, tables_dir, "visitor_profiles")
    write_files(df, path, "json")
    return spark.read.schema(df.schema).json(path)


def run_sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_dir(spark, "sink-parquet") + "/account_links"
    write_files(read_table(spark, tables_dir, "account_links"), path, "parquet")
    return spark.read.parquet(path)


SINK_PARQUET_SQL = "SELECT * FROM account_links"


def run_sink_kafka_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "sink-topic")
    write_topic(M.encode_messages(M.decode_json_inferred(_topic(spark, tables_dir, PROBE)), "probe-copy"), "probe-copy",
                export_dir=out)
    return spark.read.parquet(f"{out}/probe-copy")


def run_sink_kafka_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = TP.registry(spark, tables_dir)
    out = run_dir(spark, "sink-topic-stream")
    stream = read_topic_stream(spark, PAGE_VIEWS, export_path=table_path(tables_dir, "topic_messages"))
    msgs = M.encode_messages_keyed(M.decode_json_schema(stream, reg.for_topic(PAGE_VIEWS)), "page-views-copy")
    wait(start_topic_stream(msgs, "page-views-copy", out + "/_checkpoint", export_dir=out))
    return spark.read.parquet(f"{out}/page-views-copy")


def run_sink_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "sink-index")
    docs = read_search_index(spark, "guide", export_path=table_path(tables_dir, "guide_entries"))
    write_index(docs, "guide-copy/doc", export_dir=out)
    return spark.read.schema(docs.schema).json(index_folder(out, "guide-copy/doc"))


# --- job routing --------------------------------------------------------------------

def run_pipeline_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A step list whose result is a new flow; the input flow stays as read."""
    spec = {
        "in": [{"nom": "profiles", "type": "PARQUET", "path": table_path(tables_dir, "visitor_profiles")}],
        "operations": [{"input_source": "profiles", "output_source": "tagged",
                        "processors": ["append email segment contact_tag", "drop interests"]}],
    }
    res = run_job(spark, spec)
    return res.flows["tagged"].select("visitor_id", "contact_tag")


PIPELINE_BRANCH_SQL = "SELECT visitor_id, email || segment AS contact_tag FROM visitor_profiles"


def run_pipeline_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flow written to two outputs (a folder and a topic); returns the folder's rows."""
    out = run_dir(spark, "fan-out")
    spec = {
        "in": [{"nom": "accounts", "type": "PARQUET", "path": table_path(tables_dir, "account_links"),
                "filtreSQL": {"select": "account_ref, visitor_id, lower(trim(plan)) AS plan"}}],
        "out": [{"nom": "folder", "type": "PARQUET", "from": ["accounts"]},
                {"nom": "topic", "type": "KAFKA", "topic": "accounts", "from": ["accounts"], "path": out + "/topics"}],
    }
    res = run_job(spark, spec, output_prefix=out + "/files/")
    path = next(w["path"] for w in res.written if w["output"] == "folder")
    return spark.read.parquet(path)


PIPELINE_FAN_OUT_SQL = "SELECT account_ref, visitor_id, lower(trim(plan)) AS plan FROM account_links"
