import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import columns as C
from rivulet.functions import messages as M
from rivulet.functions.records import SchemaRegistry, parse_avsc, strip_comments
from rivulet.operators import joins as J
from rivulet.operators import transforms as X
from rivulet.plans.job import JobError, load_job, register_step, run_job
from rivulet.session import run_dir


def test_append_columns(spark):
    df = spark.createDataFrame([("a", None, 1, 2, ["x"], ["y"])], "s string, n string, i int, j int, a array<string>, b array<string>")
    r = C.append_columns(C.append_columns(C.append_columns(df, "s", "n"), "i", "j", "ij"), "a", "b", "ab").first()
    assert r["s-n"] is None and r["ij"] == "12" and r["ab"] == ["x", "y"]


def test_split_column(spark):
    df = spark.createDataFrame([("a|b||",), ("",), (None,)], "v string")
    got = [r.out for r in C.split_column(df, "v", "out", r"\|").collect()]
    assert got == [["a", "b", "", ""], [""], None]


def test_string_to_date_shifts_one_hour_and_nulls_bad_text(spark):
    df = spark.createDataFrame([("2017-02-01T00:00:34+01:00",), ("2017-07-01 12:00:00",), ("x",)], "v string")
    got = [str(r.t) if r.t else None for r in C.string_to_date(df, "v", "t").collect()]
    assert got == ["2017-02-01 00:00:34", "2017-07-01 13:00:00", None]


def test_add_timestamp_is_one_value_per_query(spark):
    df = C.add_timestamp(spark.range(1000).repartition(7), "t")
    assert df.select("t").distinct().count() == 1
    pretty = C.add_timestamp(spark.range(3), "t", pretty=True).first().t
    assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", pretty)


def test_add_uid_is_unique_and_batch_only(spark, tables):
    df = C.add_uid(spark.range(5000).repartition(9), "uid")
    assert df.select("uid").distinct().count() == 5000
    stream = spark.readStream.schema("value string").text(run_dir(spark, "empty"))
    with pytest.raises(ValueError):
        C.add_uid(stream, "uid")
    with pytest.raises(ValueError):
        X.order_by(stream, "value")


def test_odd_names_are_quoted(spark):
    df = spark.createDataFrame([({"site": "s", "url": "/u"},)], "page struct<site:string,url:string>")
    out = C.append_columns(df, "page.site", "page.url")
    assert out.first()["page.site-page.url"] == "s/u"
    flows = {"event-2017-02-01.json": df}
    got = X.input_sql(spark, flows, "event-2017-02-01.json", "SELECT page.site FROM `event-2017-02-01.json`")
    assert got.first().site == "s"


def test_decode_declared_schema_keeps_partial_rows(spark):
    # made-up payloads for the test, one of them corrupted on purpose
    msgs = spark.createDataFrame([(bytearray(b'{"a":"x","b":"no","c":1}'),), (bytearray(b"{bad"),)], "value binary")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    rows = M.decode_json_schema(msgs, schema, keep_envelope=False).collect()
    assert [(r.a, r.b) for r in rows] == [("x", None), (None, None)]


def test_inferred_schema_follows_json_reader_types(spark):
    # made-up payloads for the test
    vals = ['{"n": 1, "m": 1.5, "v": 3, "z": null, "o": {"b": 1, "a": "x"}, "l": ["p"]}', '{"v": "3"}', "[1]", None]
    msgs = spark.createDataFrame([(v,) for v in vals], "value string")
    ddl, skipped = M.infer_payload_schema_counted(msgs)
    assert skipped == 2
    df = M.decode_json_inferred(msgs, schema=ddl)
    types = dict(df.dtypes)
    assert df.columns == sorted(df.columns)
    assert types == {"l": "array<string>", "m": "double", "n": "bigint", "o": "struct<a:string,b:bigint>",
                     "v": "string", "z": "string"}
    assert sorted(r.v for r in df.collect()) == ["3", "3"]


def test_encode_messages_omit_nulls_and_reuse_keys(spark):
    msgs = spark.createDataFrame([(bytearray(b"k1"), bytearray(b'{"a": "x"}'), "t", 0, 5)],
                                 "key binary, value binary, topic string, partition int, offset bigint")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    dec = M.decode_json_schema(msgs, schema)
    keyed = M.encode_messages_keyed(dec, "out").first()
    assert bytes(keyed.key) == b"k1" and json.loads(keyed.value) == {"a": "x"} and keyed.topic == "out"
    assert M.encode_messages(dec, "o").columns == ["value", "topic"]
    assert "kafka" not in M.strip_envelope(dec).columns


def test_avro_records_with_comments_and_references():
    text = """[ /* a comment */ {"type": "record", "name": "inner", "fields": [{"name": "x", "type": "long",
               "logicalType": "timestamp-millis"}]},
              {"type": "record", "name": "outer", "fields": [{"name": "i", "type": "inner"},
               {"name": "tags", "type": {"type": "array", "items": "string"}},
               {"name": "u", "type": ["null", "string"]}, {"name": "s", "type": "string", "doc": "/* not a comment */"}]}]"""
    recs = parse_avsc(text)
    assert recs["outer"]["i"].dataType == T.StructType([T.StructField("x", T.LongType())])
    assert recs["outer"]["tags"].dataType == T.ArrayType(T.StringType())
    assert recs["outer"]["u"].dataType == T.StringType()
    assert "/* not a comment */" in strip_comments(text)
    reg = SchemaRegistry.from_texts({"o": text}, {"topic-o": "outer"})
    assert reg.for_topic("topic-o") == recs["outer"] and reg.for_topic("other") is None


@pytest.mark.parametrize("filt,expected", [
    ({}, {("1", "a", "x"), ("2", "b", "y"), ("3", "c", "x")}),
    ({"select": "id, name"}, {("1", "a"), ("2", "b"), ("3", "c")}),
    ({"where": "tag = 'x'"}, {("1", "a", "x"), ("3", "c", "x")}),
    ({"select": "name", "where": "tag = 'x'"}, {("a",), ("c",)}),
    ({"select": "DISTINCT tag", "where": "tag = 'x' OR (id = '2' AND name = 'b')"}, {("x",), ("y",)}),
    ({"all": "SELECT id FROM t WHERE id > '1'", "select": "name"}, {("2",), ("3",)}),
])
def test_input_filters(spark, filt, expected):
    t = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y"), ("3", "c", "x")], "id string, name string, tag string")
    got = X.apply_input_filter(spark, {"t": t}, "t", filt.get("all"), filt.get("select"), filt.get("where"))
    assert {tuple(r) for r in got.collect()} == expected


def test_drop_ignores_unknown_and_nested_names(spark):
    df = spark.createDataFrame([("a", {"x": 1})], "a string, s struct<x:int>")
    assert X.drop_column(df, "nope", "s.x").columns == ["a", "s"]


def test_joins_order_columns_and_suffix_clashes(spark):
    left = spark.createDataFrame([("k1", "l1", "c"), ("k1", "l2", "c"), (None, "l3", "c")], "k string, lv string, clash string")
    right = spark.createDataFrame([("k1", "r1", "d"), ("k1", "r2", "d"), (None, "r3", "d")], "k string, rv string, clash string")
    j = J.join_same_key(left, right, "k")
    assert j.columns == ["k", "lv", "clash", "rv", "clash_right"]
    assert j.count() == 4
    nested = spark.createDataFrame([({"id": "k1"}, "n")], "s struct<id:string>, v string")
    j2 = J.join_two_keys(nested, right, "s.id", "k")
    assert j2.count() == 2 and "s" in j2.columns and "k" in j2.columns


def test_job_steps_parse_rest_of_line(spark, tables):
    register_step("keep_segment", lambda df, seg: df.where(F.lower(F.trim("segment")) == seg))
    spec = {
        "in": [{"nom": "p", "type": "PARQUET", "path": f"{tables}/visitor_profiles.parquet"}],
        "operations": [{"input_source": "p", "output_source": "q", "processors": [
            "keep_segment pro",
            "addUID uid ignored",
            "drop email display_name",
            "SQL v SELECT visitor_id, uid, count(*) OVER () AS n FROM v WHERE visitor_id IS NOT NULL",
        ]}],
    }
    res = run_job(spark, spec)
    assert res.flows["q"].columns == ["visitor_id", "uid", "n"]
    assert "email" in res.flows["p"].columns


def test_join_in_with_request(spark, tables):
    spec = {
        "conf": {"rivulet.index.export": f"{tables}/guide_entries.parquet"},
        "in": [{"nom": "v", "type": "PARQUET", "path": f"{tables}/page_views.parquet"}],
        "operations": [{"input_source": "v", "processors": [
            "append page.site page.url url",
            "joinIn guide 1 url license = 'MIT' AND product IS NOT NULL",
        ]}],
    }
    df = run_job(spark, spec).flows["v"]
    assert df.count() > 0 and {r.license for r in df.select("license").distinct().collect()} == {"MIT"}


def test_yaml_job_with_fan_out(spark, tables):
    import os
    root = run_dir(spark, "yaml-job")
    for t in ["visitor_profiles", "account_links"]:
        spark.read.parquet(f"{tables}/{t}.parquet").write.json(f"{root}/in/{t}")
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    with open(os.path.join(here, "examples", "flat_records.yml")) as fh:
        spec = load_job(fh.read())
    res = run_job(spark, spec, f"{root}/in/", f"{root}/out/")
    assert sorted(os.listdir(f"{root}/out/one")) == ["account_links", "profile_accounts"]
    assert spark.read.parquet(f"{root}/out/two/profile_accounts").count() == res.flows["profile_accounts"].count()
    with pytest.raises(JobError):
        load_job("- just a list")


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_prune_columns_and_stay_in_the_jvm(spark, tables):
    from rivulet.plans import clickstream, profiles
    from rivulet.plans.operator_queries import run_input_where
    where = _plan(run_input_where(spark, tables))
    assert "EqualTo(newsletter,yes)" in where
    assert "ReadSchema: struct<visitor_id:string,country:string,newsletter:string>" in where
    top = _plan(clickstream.run_top_pages_per_site(spark, tables))
    assert "WindowGroupLimit" in top
    assert "ReadSchema: struct<page:struct<site:string,url:string>>" in top
    for run in [clickstream.run_session_summary, clickstream.run_daily_site_rollup, profiles.run_profile_conflicts]:
        assert not PYTHON_NODES.search(_plan(run(spark, tables)))


def test_shared_flow_with_ids_is_written_once_and_agrees_across_outputs(spark, tables):
    root = run_dir(spark, "volatile")
    spec = {
        "in": [{"nom": "a", "type": "PARQUET", "path": f"{tables}/account_links.parquet"}],
        "operations": [{"input_source": "a", "processors": ["addUID uid", "addTimeStamp seen"]}],
        "out": [{"nom": "one", "type": "PARQUET", "from": ["a"]},
                {"nom": "two", "type": "KAFKA", "topic": "accounts", "key": "account_ref", "from": ["a"],
                 "path": f"{root}/topics"}],
    }
    run_job(spark, spec, output_prefix=f"{root}/files/")
    files = {(r.account_ref, r.uid) for r in spark.read.parquet(f"{root}/files/one/a").collect()}
    msgs = spark.read.parquet(f"{root}/topics/accounts").collect()
    topic = {(bytes(r.key).decode(), json.loads(r.value)["uid"]) for r in msgs}
    assert files == topic and len(files) == spark.read.parquet(f"{tables}/account_links.parquet").count()


def test_streaming_job_writes_file_output_and_resumes(spark):
    import os
    root = run_dir(spark, "stream-job")
    folder = f"{root}/in"
    os.makedirs(folder)
    # made-up landed lines for the test
    with open(f"{folder}/a.txt", "w") as fh:
        fh.write("one\ntwo\n")
    spec = {
        "conf": {"trigger": "availableNow"},
        "in": [{"nom": "lines", "type": "TEXT_STREAM", "path": folder}],
        "operations": [{"input_source": "lines", "processors": ["append value value twice"]}],
        "out": [{"nom": "copy", "type": "FILE", "from": ["lines"]}],
    }
    run_job(spark, spec, output_prefix=f"{root}/out/", checkpoint_dir=f"{root}/ck").await_streams()
    with open(f"{folder}/b.txt", "w") as fh:
        fh.write("three\n")
    run_job(spark, spec, output_prefix=f"{root}/out/", checkpoint_dir=f"{root}/ck").await_streams()
    got = sorted((r.value, r.twice) for r in spark.read.json(f"{root}/out/copy/lines").collect())
    assert got == [("one", "oneone"), ("three", "threethree"), ("two", "twotwo")]


def test_input_sql_sees_every_raw_input_and_settings_layer(spark, tables):
    from rivulet.plans.job import Job
    spec = {
        "conf": {"spark.sql.shuffle.partitions": "5", "duration": "1000"},
        "in": [
            {"nom": "links", "type": "PARQUET", "path": f"{tables}/account_links.parquet"},
            {"nom": "profiles", "type": "PARQUET", "path": f"{tables}/visitor_profiles.parquet", "filtreSQL": {
                "all": "SELECT DISTINCT p.visitor_id FROM profiles p JOIN links l ON p.visitor_id = l.visitor_id"}},
        ],
    }
    job = Job(spark, spec, overrides={"duration": "2000"})
    res = job.run()
    want = duck_count(tables, "SELECT count(DISTINCT p.visitor_id) FROM visitor_profiles p "
                              "JOIN account_links l ON p.visitor_id = l.visitor_id")
    assert res.flows["profiles"].count() == want
    assert job.conf["kafka.bootstrap.servers"] == "localhost:9092"
    assert job.trigger() == {"processingTime": "2000 milliseconds"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def duck_count(tables, sql):
    from tests.oracle import duck
    return duck(tables).execute(sql).fetchone()[0]


def test_csv_and_folder_inputs(spark):
    import os
    root = run_dir(spark, "inputs")
    os.makedirs(f"{root}/in/events/sub")
    # made-up input files for the test
    with open(f"{root}/in/accounts", "w") as fh:
        fh.write("account_ref,plan\nAC-1,pro\nAC-2,\n")
    with open(f"{root}/in/events/a.json", "w") as fh:
        fh.write('{"k": 1}\n')
    with open(f"{root}/in/events/sub/b.json", "w") as fh:
        fh.write('{"k": 2, "extra": "x"}\n')
    spec = {"in": [{"nom": "accounts", "type": "FILE", "format": "csv"}, {"nom": "events", "type": "FOLDER"}]}
    flows = run_job(spark, spec, f"{root}/in/").flows
    assert sorted(tuple(r) for r in flows["accounts"].collect()) == [("AC-1", "pro"), ("AC-2", None)]
    assert sorted((r.k, r.extra) for r in flows["events"].collect()) == [(1, None), (2, "x")]


def test_missing_connector_fails_naming_the_input(spark):
    import os
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    with open(os.path.join(here, "examples", "topic_to_index_stream.yml")) as fh:
        spec = load_job(fh.read())
    with pytest.raises(JobError, match="input probe"):
        run_job(spark, spec)


def test_declared_text_takes_json_strings_only(spark):
    schema = T.StructType.fromDDL("id string, n bigint, m struct<t: string, u: array<string>>")
    rows = [(b'{"id": 7, "n": 1, "m": {"t": true, "u": ["a", 2]}}',), (b'{"id": "7", "m": {"t": "x"}}',), (b"[1]",)]
    got = M.decode_json_schema(spark.createDataFrame(rows, "value binary"), schema, keep_envelope=False).collect()
    assert [r.asDict(recursive=True) for r in got] == [
        {"id": None, "n": 1, "m": {"t": None, "u": ["a", None]}}, {"id": "7", "n": None, "m": {"t": "x", "u": None}},
        {"id": None, "n": None, "m": None}]
