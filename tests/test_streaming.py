import json
import time

import pytest
from pyspark.sql import functions as F

from rivulet.operators.sessions import sessionize
from rivulet.plans import clickstream as C
from rivulet.plans import topics as TP
from rivulet.functions.messages import MESSAGE_SCHEMA
from rivulet.plans.job import run_job
from rivulet.session import run_dir
from rivulet.sources.topics import read_topic_stream
from rivulet.streaming import changelog
from rivulet.streaming import jobs as SJ
from tests.oracle import assert_same, duck

HOURLY_VIEWS_SQL = f"""
WITH d AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM topic_messages WHERE topic = 'page-views'),
j AS (SELECT CASE WHEN v IS NOT NULL AND json_valid(v) THEN v::JSON END AS j FROM d),
e AS (SELECT json_extract_string(j, '$.page.site') AS site, json_extract_string(j, '$.page.date') AS date FROM j),
t AS (SELECT site, {C.duck_view_instant('date')} AS t FROM e)
SELECT site, time_bucket(INTERVAL 1 HOUR, t) AS window_start, time_bucket(INTERVAL 1 HOUR, t) + INTERVAL 1 HOUR AS window_end,
       count(*) AS views
FROM t WHERE t IS NOT NULL AND site IS NOT NULL GROUP BY 1, 2, 3
"""

SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM topic_messages WHERE topic = 'page-views'),
j AS (SELECT CASE WHEN v IS NOT NULL AND json_valid(v) THEN v::JSON END AS j FROM d),
e AS (SELECT json_extract_string(j, '$.visit.visitor_id') AS vid,
             {C.duck_view_instant("json_extract_string(j, '$.page.date')")} AS t FROM j),
f AS (SELECT vid, t, CASE WHEN lag(t) OVER (PARTITION BY vid ORDER BY t) IS NULL
                            OR t - lag(t) OVER (PARTITION BY vid ORDER BY t) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WHERE vid IS NOT NULL AND t IS NOT NULL),
r AS (SELECT vid, t, sum(s) OVER (PARTITION BY vid ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT vid AS visitor_id, min(t) AS window_start, max(t) + INTERVAL 30 MINUTE AS window_end, count(*) AS views
FROM r GROUP BY vid, run
"""

GUIDE_ENRICHMENT_SQL = """
WITH m AS (SELECT "partition", "offset", CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS j
           FROM topic_messages WHERE topic = 'page-views')
SELECT m."partition", m."offset", g.site, g.path, g.doc_id, g.product, g.license
FROM m JOIN guide_entries g ON g.site = json_extract_string(m.j, '$.page.site') AND g.path = json_extract_string(m.j, '$.page.url')
"""


def test_hourly_views_match_sql(spark, tables):
    assert_same(SJ.run_hourly_views_stream(spark, tables), tables, HOURLY_VIEWS_SQL)


def test_session_windows_match_sql(spark, tables):
    assert_same(SJ.run_session_window_stream(spark, tables), tables, SESSIONS_SQL)


def test_sessionize_exact_gap_starts_new_run_and_blocks_do_not_matter(spark):
    rows = [("a", "2026-03-01 10:00:00"), ("a", "2026-03-01 10:29:59"), ("a", "2026-03-01 10:59:59"),
            ("a", "2026-03-01 23:50:00"), ("a", "2026-03-02 00:10:00"), ("b", "2026-03-01 10:00:00"),
            ("b", "2026-03-01 10:00:00")]
    df = spark.createDataFrame(rows, "k string, t string").withColumn("t", F.to_timestamp("t"))
    for block in [3_600_000_000, 86_400_000_000, 60_000_000]:
        got = sorted((r.k, str(r.window_start), r.views) for r in sessionize(df, "k", "t", 1800, block).collect())
        assert got == [("a", "2026-03-01 10:00:00", 2), ("a", "2026-03-01 10:59:59", 1),
                       ("a", "2026-03-01 23:50:00", 2), ("b", "2026-03-01 10:00:00", 2)]


def test_guide_enrichment_matches_sql(spark, tables):
    assert_same(SJ.run_stream_guide_enrichment(spark, tables), tables, GUIDE_ENRICHMENT_SQL)


def test_file_latest_state_matches_sql(spark, tables):
    assert_same(SJ.run_stream_file_latest_state(spark, tables), tables, TP.FILE_LATEST_STATE_SQL)


# what arrives first: everything before a day, or all of the topic but one partition, which comes weeks late
DROPS = {"by time": "timestamp < timestamp '2026-03-23'", "late partition": "partition != 1"}


@pytest.mark.parametrize("first_drop", DROPS.values(), ids=DROPS)
def test_restarted_streams_neither_lose_nor_double_state(spark, tables, first_drop):
    reg = TP.registry(spark, tables)
    root = run_dir(spark, "restart")
    export = f"{root}/topic"
    messages = spark.read.parquet(f"{tables}/topic_messages.parquet")
    first, second = messages.where(first_drop), messages.where(f"not ({first_drop})")
    first.write.parquet(export)
    hv_ck, fs_ck, sw_ck = f"{root}/hv_ck", f"{root}/fs_ck", f"{root}/sw_ck"
    pv, fs = reg.for_topic("page-views"), reg.for_topic("files-sync")

    def run_all():
        SJ.wait(SJ.start_hourly_views(read_topic_stream(spark, "page-views", export_path=export), pv,
                                      f"{root}/hv", hv_ck))
        SJ.wait(SJ.start_file_latest_state(read_topic_stream(spark, "files-sync", export_path=export), fs,
                                           f"{root}/fs", fs_ck))
        SJ.wait(SJ.start_session_windows(read_topic_stream(spark, "page-views", export_path=export), pv,
                                         f"{root}/sw", sw_ck))

    run_all()
    second.write.mode("append").parquet(export)
    run_all()
    hv = SJ.current_hourly_views(spark, f"{root}/hv")
    assert_same(hv.select("site", "window_start", "window_end", "views"), tables, HOURLY_VIEWS_SQL)
    assert_same(SJ.current_files(spark, f"{root}/fs"), tables, TP.FILE_LATEST_STATE_SQL)
    assert_same(SJ.current_sessions(spark, f"{root}/sw"), tables, SESSIONS_SQL)


def _declared_projection(doc, schema):
    out = {}
    for f in schema.fields:
        v = doc.get(f.name) if isinstance(doc, dict) else None
        if v is None:
            continue
        if hasattr(f.dataType, "fields"):
            if isinstance(v, dict):
                out[f.name] = _declared_projection(v, f.dataType)
        else:
            out[f.name] = v
    return out


def test_topic_relay_keeps_keys_and_declared_fields(spark, tables):
    reg = TP.registry(spark, tables)
    schema = reg.for_topic("page-views")
    got = sorted((bytes(r.key) if r.key is not None else b"<null>", json.dumps(json.loads(r.value), sort_keys=True), r.topic)
                 for r in SJ.run_stream_topic_relay_job(spark, tables).collect())
    want = []
    for key, value in duck(tables).execute("SELECT key, decode(value) FROM topic_messages WHERE topic = 'page-views'").fetchall():
        try:
            doc = json.loads(value) if value is not None else None
        except ValueError:
            doc = None
        body = _declared_projection(doc, schema) if isinstance(doc, dict) else {}
        want.append((bytes(key) if key is not None else b"<null>", json.dumps(body, sort_keys=True), "page-views-copy"))
    assert got == sorted(want)


def test_dual_relay_copies_every_message_to_each_target(spark, tables):
    rows = SJ.run_dual_topic_relay_job(spark, tables).collect()
    src = duck(tables).execute("SELECT key, value FROM topic_messages WHERE topic = 'page-views'").fetchall()
    def norm(k, v):
        return (bytes(k) if k is not None else b"<null>", bytes(v) if v is not None else b"<null>")

    for target in ["relay-a", "relay-b"]:
        got = sorted(norm(r.key, r.value) for r in rows if r.topic == target)
        assert got == sorted(norm(k, v) for k, v in src)


def test_streamed_documents_equal_their_payloads(spark, tables):
    docs = sorted(json.dumps(json.loads(r.document), sort_keys=True)
                  for r in SJ.run_stream_files_to_index_job(spark, tables).collect())
    want = []
    for (v,) in duck(tables).execute("SELECT decode(value) FROM topic_messages WHERE topic = 'files-sync'").fetchall():
        try:
            d = json.loads(v) if v is not None else None
        except ValueError:
            continue
        if isinstance(d, dict):
            want.append(json.dumps(d, sort_keys=True))
    assert docs == sorted(want)


def test_landing_stream_emits_each_line_once_across_restarts(spark):
    from rivulet.streaming.jobs import start_landing_lines
    root = run_dir(spark, "landing")
    folder, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    # made-up landed files for the test: a blank line, trailing spaces with a carriage return
    import os
    os.makedirs(folder)
    with open(f"{folder}/event-a.json", "w", newline="") as fh:
        fh.write('{"x": 1}\n\n{"y": 2}  \r\n')
    SJ.wait(start_landing_lines(spark, folder, out, ck))
    with open(f"{folder}/event-b.json", "w", newline="") as fh:
        fh.write('{"x": 1}\n')
    SJ.wait(start_landing_lines(spark, folder, out, ck))
    SJ.wait(start_landing_lines(spark, folder, out, ck))
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == sorted(['{"x": 1}', "", '{"y": 2}  ', '{"x": 1}'])


def test_streaming_index_counts_skipped_payloads(spark, tables):
    from rivulet.plans.job import run_job
    from rivulet.streaming.jobs import files_to_index_spec
    reg = TP.registry(spark, tables)
    out = run_dir(spark, "skipped")
    spec = files_to_index_spec(reg.topics["files-sync"], source_export=f"{tables}/topic_messages.parquet",
                               index_export=out)
    res = run_job(spark, spec, registry=reg, checkpoint_dir=out + "/ck")
    res.await_streams()
    want = duck(tables).execute(
        "SELECT count(*) FROM topic_messages WHERE topic = 'files-sync' AND (value IS NULL "
        "OR NOT json_valid(decode(value)) OR NOT starts_with(ltrim(decode(value)), '{'))").fetchone()[0]
    assert res.metrics["files-index.files.skipped.skipped"] == want


def test_stream_safe_steps_match_batch(spark, tables):
    from rivulet.plans.job import run_job
    reg = TP.registry(spark, tables)
    export = f"{tables}/topic_messages.parquet"
    steps = ["append page.site page.url url", "split page.language languages \\\\|", "stringToDate page.date seen",
             "drop visit", "SQL v SELECT url, languages, seen, session.session_id AS sid FROM v WHERE url IS NOT NULL"]

    def spec(kind, out_type):
        return {
            "conf": {"trigger": "availableNow"},
            "in": [{"nom": "pv", "type": kind, "topic": "page-views", "schema": "page_view", "path": export}],
            "operations": [{"input_source": "pv", "processors": steps}],
            "out": [{"nom": "o", "type": out_type, "from": ["pv"]}],
        }

    root = run_dir(spark, "parity")
    run_job(spark, spec("KAFKA", "PARQUET"), output_prefix=f"{root}/batch/", registry=reg)
    run_job(spark, spec("KAFKA_STREAM", "PARQUET"), output_prefix=f"{root}/stream/", registry=reg,
            checkpoint_dir=f"{root}/ck").await_streams()
    batch = sorted(spark.read.parquet(f"{root}/batch/o/pv").collect(), key=repr)
    stream = sorted(spark.read.parquet(f"{root}/stream/o/pv").collect(), key=repr)
    assert batch == stream and len(batch) > 0


def test_late_views_merge_sessions_reported_by_earlier_batches(spark):
    root = run_dir(spark, "bounded")

    def batch(rows):
        df = spark.createDataFrame(rows, "visitor_id string, t string, partition int, offset bigint")
        return df.withColumn("event_time", F.to_timestamp("t")).drop("t")

    # made-up views for the test, in micro-batches; the last one delivers earlier messages again
    drops = [
        [("a", "2026-03-01 10:00:00", 0, 1), ("a", "2026-03-01 11:00:00", 0, 2), ("b", "2026-03-02 09:00:00", 0, 3)],
        [("a", "2026-03-01 10:29:00", 0, 4), ("a", "2026-03-01 23:59:00", 0, 5), ("c", "2026-03-01 08:00:00", 0, 6)],
        [("a", "2026-03-01 10:45:00", 0, 7), ("a", "2026-03-02 00:20:00", 0, 40_000), ("a", "2026-03-01 09:45:00", 1, 7)],
        [("a", "2026-03-01 10:00:00", 0, 1), ("b", "2026-03-02 08:40:00", 0, 0), ("a", "2026-03-02 00:20:00", 0, 40_000)],
    ]
    for i in (0, 1, 2, 2, 3, 3):  # replays included
        SJ.add_sessions(batch(drops[i]), i, root, 1800)
    got = sorted((r.visitor_id, str(r.window_start), str(r.window_end), r.views) for r in SJ.current_sessions(spark, root).collect())
    every = batch(list({r[2:]: r for d in drops for r in d}.values()))
    want = sorted((r.visitor_id, str(r.window_start), str(r.window_end), r.views) for r in sessionize(every, "visitor_id", "event_time", 1800).collect())
    assert got == want
    assert ("a", "2026-03-01 09:45:00", "2026-03-01 11:30:00", 5) in got and len(got) == 4


def test_failure_of_one_stream_is_raised_while_another_runs(spark, tables):
    root = run_dir(spark, "failing")
    source = read_topic_stream(spark, "page-views", export_path=f"{tables}/topic_messages.parquet")

    def fail(batch, batch_id):
        raise ValueError("made-up failure")

    def start(write, name):
        return (source.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/{name}")
                .trigger(processingTime="1 second").start())

    steady, failing = start(lambda batch, batch_id: None, "steady"), start(fail, "failing")
    began = time.monotonic()
    try:
        with pytest.raises(Exception, match="made-up failure"):
            SJ.wait(steady, failing)
        assert steady.isActive and time.monotonic() - began < 60
    finally:
        steady.stop()


def test_topic_folder_and_file_stream_alike_and_a_missing_one_raises(spark, tables):
    root = run_dir(spark, "exports")
    messages = spark.read.parquet(f"{tables}/topic_messages.parquet")
    messages.write.parquet(f"{root}/folder")
    want = messages.where("topic = 'probe'").count()
    for k, path in enumerate([f"file://{root}/folder".replace("file://file:", "file:"), f"{tables}/topic_messages.parquet"]):
        SJ.wait(read_topic_stream(spark, "probe", export_path=path).writeStream.format("parquet").option("path", f"{root}/out{k}")
                .option("checkpointLocation", f"{root}/ck{k}").trigger(availableNow=True).start())
        assert spark.read.parquet(f"{root}/out{k}").count() == want
    with pytest.raises(FileNotFoundError):
        read_topic_stream(spark, "probe", export_path=f"{root}/none.parquet")


def test_published_views_have_one_document_each_also_when_batches_repeat(spark, tables):
    reg = TP.registry(spark, tables)
    root = run_dir(spark, "publish")
    messages = spark.read.parquet(f"{tables}/topic_messages.parquet").where("topic = 'page-views'")
    odd = spark.createDataFrame([(b"k", v, "page-views", 99, o, None, 0) for o, v in enumerate(
        [b'{"page": {"site": "s", "url": 5}, "url": "own", "new": [1]}', b'{"page": {"site": "s", "url": "/u"}}', b"[1]", None])], MESSAGE_SCHEMA)  # made up for the test
    messages.unionByName(odd).write.parquet(f"{root}/topic")
    spec = SJ.publish_views_spec("page_view", source_export=f"{root}/topic", output=root)

    def publish(checkpoints):
        res = run_job(spark, spec, registry=reg, checkpoint_dir=f"{root}/{checkpoints}")
        res.await_streams()
        return res.metrics["views-index.views.skipped.skipped"]

    skipped = publish("ck")
    docs = {r.doc_id: r for r in SJ.indexed_views(spark, reg.for_topic("page-views"), root).collect()}
    good = {}
    for r in messages.unionByName(odd).collect():
        try:
            payload = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        if isinstance(payload, dict):
            good[f"{r.partition}-{r.offset}"] = payload
    assert docs.keys() == good.keys() and skipped >= 2
    for k, payload in good.items():
        page = payload.get("page") or {}
        url = page["site"] + page["url"] if isinstance(page.get("site"), str) and isinstance(page.get("url"), str) else None
        assert docs[k].url == url
        assert json.loads(docs[k].document) == (payload | {"url": url} if url else payload)
    sent = spark.read.parquet(f"{root}/{SJ.PUBLISHED_VIEWS}")
    n = sent.count()
    assert n == messages.unionByName(odd).where("try_parse_json(string(value)) is not null and string(value) like '{%'").count()
    assert publish("ck") == skipped and sent.count() == n  # nothing new
    publish("other")  # the same batches once more
    assert SJ.indexed_views(spark, reg.for_topic("page-views"), root).count() == len(docs)


def test_folded_changelog_reads_like_the_whole_one(spark):
    path = run_dir(spark, "fold") + "/log"
    write = changelog.changelog_writer(path, ["k"], fold_every=3)
    for batch in range(8):
        df = spark.createDataFrame([(k, f"{k}{batch}") for k in range(batch % 4, 4)], "k int, v string")
        write(df, batch)
        write(df, batch)  # a replayed batch
    assert len(changelog._snapshots(spark, path)) == 2
    want = {k: f"{k}{max(b for b in range(8) if b % 4 <= k)}" for k in range(4)}
    assert {r.k: r.v for r in changelog.latest(spark, path, ["k"]).collect()} == want
    assert changelog.rows(spark, path).where("batch_id < 6").groupBy("k").count().where("count > 1").isEmpty()
