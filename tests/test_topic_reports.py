import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.records import SchemaRegistry, long_fields
from rivulet.plans import topics as TP
from rivulet.session import run_dir
from tests.oracle import assert_same, duck


def test_dedupe_keeps_one_row_per_message(spark, tables):
    assert_same(TP.run_dedupe_redelivered_messages(spark, tables), tables, TP.DEDUPE_REDELIVERED_MESSAGES_SQL)


def test_offset_summary_matches_reference_sql(spark, tables):
    assert_same(TP.run_topic_offset_summary(spark, tables), tables, TP.TOPIC_OFFSET_SUMMARY_SQL)


def test_offset_summary_small_blocks_give_same_late_counts(spark, tables):
    m = spark.read.parquet(f"{tables}/topic_messages.parquet")
    a = {(r.topic, r.partition): r.late for r in TP.topic_offset_summary(m).collect()}
    b = {(r.topic, r.partition): r.late for r in TP.topic_offset_summary(m, block=7).collect()}
    assert a == b


def test_file_activity_matches_reference_sql(spark, tables):
    assert_same(TP.run_file_activity_by_folder(spark, tables), tables, TP.FILE_ACTIVITY_BY_FOLDER_SQL)


def test_latest_file_state_matches_reference_sql(spark, tables):
    reg = TP.registry(spark, tables)
    m = spark.read.parquet(f"{tables}/topic_messages.parquet")
    got = TP.live_files(TP.latest_file_state(m, reg.for_topic("files-sync")))
    assert_same(got, tables, TP.FILE_LATEST_STATE_SQL)


def test_file_state_merge_is_idempotent_and_order_free(spark, tables):
    reg = TP.registry(spark, tables)
    schema = reg.for_topic("files-sync")
    m = spark.read.parquet(f"{tables}/topic_messages.parquet")
    first, second = m.where(F.col("offset") % 2 == 0), m.where(F.col("offset") % 2 == 1)
    s1 = TP.latest_file_state(second, schema)
    s2 = TP.merge_file_state(s1, TP.latest_file_state(first, schema))
    s3 = TP.merge_file_state(s2, TP.latest_file_state(m, schema))
    whole = TP.live_files(TP.latest_file_state(m, schema)).collect()
    assert sorted(TP.live_files(s2).collect()) == sorted(whole)
    assert sorted(TP.live_files(s3).collect()) == sorted(whole)


def _reason(value, schema):
    """Brute-force validation of one payload against a declared record."""
    if value is None:
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    for names in long_fields(schema):
        cur = doc
        for part in names:
            cur = cur.get(part) if isinstance(cur, dict) else None
        if cur is not None and (isinstance(cur, bool) or not isinstance(cur, int)):
            return "type_mismatch"
    for f in schema.fields:
        if doc.get(f.name) is None:
            return "missing_field"
    return None


def test_quarantine_matches_brute_force(spark, tables):
    reg = TP.registry(spark, tables)
    got = {(r.topic, r.partition, r.offset): r.reason for r in TP.run_quarantine_bad_messages(spark, tables).collect()}
    rows = duck(tables).execute(
        'SELECT DISTINCT topic, "partition", "offset", decode(value) FROM topic_messages'
    ).fetchall()
    want = {}
    for topic, part, off, value in rows:
        schema = reg.for_topic(topic)
        if schema is None:
            continue
        r = _reason(value, schema)
        if r:
            want[(topic, part, off)] = r
    assert got == want
    assert set(want.values()) >= {"not_json", "missing_field", "type_mismatch"}


def _without_nulls(doc):
    return doc


def test_merged_documents_parse_to_payload_plus_key(spark, tables):
    docs = [json.loads(r.document) for r in TP.run_merge_original_document(spark, tables).collect()]
    rows = duck(tables).execute(
        "SELECT decode(value) FROM topic_messages WHERE topic = 'files-sync' AND value IS NOT NULL"
    ).fetchall()
    originals = []
    for (v,) in rows:
        try:
            d = json.loads(v)
        except ValueError:
            continue
        if isinstance(d, dict):
            if isinstance(d.get("id"), str) and isinstance(d.get("path"), str):
                d["doc_key"] = d["id"] + d["path"]
            originals.append(d)
    canon = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(map(canon, docs)) == sorted(map(canon, originals))


def test_merge_rules_on_made_up_payload(spark):
    from pyspark.sql import types as T
    from rivulet.functions.messages import decode_json_schema, merge_original_document
    # made-up payload for the test
    original = '{"a":1,"x":[1,"s"],"n":{"p":1,"q":2},"l":[1],"z":"kept"}'
    msgs = spark.createDataFrame([(None, bytearray(original.encode()), "t", 0, 1)],
                                 "key binary, value binary, topic string, partition int, offset bigint")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.StructType([T.StructField("p", T.LongType())])),
                           T.StructField("l", T.ArrayType(T.LongType())), T.StructField("z", T.StringType())])
    ev = decode_json_schema(msgs, schema).select(
        F.lit("2").alias("a"), F.struct(F.lit(9).cast("bigint").alias("p")).alias("n"),
        F.array(F.lit(7)).alias("l"), F.lit(None).cast("string").alias("z"), "kafka")
    on = json.loads(merge_original_document(ev).first().document)
    off = json.loads(merge_original_document(ev, keep_original=False).first().document)
    assert on == {"a": "2", "x": [1, "s"], "n": {"p": 9, "q": 2}, "l": [7], "z": "kept"}
    assert off == {"a": "2", "n": {"p": 9}, "l": [7]}


def test_file_version_history_matches_sql_for_any_block_size(spark, tables):
    assert_same(TP.run_file_version_history(spark, tables), tables, TP.FILE_VERSION_HISTORY_SQL)
    reg = TP.registry(spark, tables)
    m = spark.read.parquet(f"{tables}/topic_messages.parquet")
    small = TP.file_version_history(m, reg.for_topic("files-sync"), block=2)
    assert_same(small, tables, TP.FILE_VERSION_HISTORY_SQL)


def test_quarantine_passes_accepted_messages_on_unchanged(spark, tables):
    reg = TP.registry(spark, tables)
    m = spark.read.parquet(f"{tables}/topic_messages.parquet")
    out = run_dir(spark, "quarantine-test")
    rejected = TP.quarantine_messages(m, reg, f"{out}/q")
    accepted = spark.read.parquet(f"{out}/q/verdict=accepted")
    assert accepted.columns == m.columns
    keys = rejected.select("topic", "partition", "offset")
    assert accepted.count() + m.join(keys, ["topic", "partition", "offset"], "left_semi").count() == m.count()


def test_fields_of_any_name_are_checked(spark):
    both = "it's \"n\""
    nested = T.StructType([T.StructField(both, T.LongType())])
    reg = SchemaRegistry({"r": T.StructType([T.StructField(both, nested), T.StructField("o'k", T.LongType())])}, {"t": "r"})
    payloads = {"[1]": "not_json", "{": "not_json", None: None}
    for inner, other, reason in [(1, 2, None), ("1", 2, "type_mismatch"), (None, 2, None), (1, 2.5, "type_mismatch"), (1, None, "missing_field")]:
        payloads[json.dumps({both: {both: inner}, "o'k": other})] = reason
    payloads[json.dumps({"o'k": 1})] = "missing_field"
    rows = spark.createDataFrame([("t", p) for p in payloads] + [("undeclared", "{")], "topic string, text string").select("topic", "text", F.encode("text", "utf-8").alias("value"))
    got = {(r.topic, r.text): r.reason for r in TP.with_reject_reason(rows, reg).collect()}
    assert got == {("t", p): reason for p, reason in payloads.items()} | {("undeclared", "{"): None}


def test_an_empty_topic_has_no_rejects(spark, tables):
    none = spark.read.parquet(f"{tables}/topic_messages.parquet").where("false")
    assert TP.quarantine_messages(none, TP.registry(spark, tables), run_dir(spark) + "/none").count() == 0
