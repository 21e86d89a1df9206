import json

from rivulet.plans import guide
from rivulet.session import run_dir
from rivulet.sinks.search import index_folder, read_documents, update_documents, write_documents
from rivulet.sources.tables import read_table
from rivulet.streaming.changelog import next_batch
from tests.oracle import assert_same


def test_related_pages_match_sql(spark, tables):
    assert_same(guide.run_guide_related_pages_job(spark, tables), tables, guide.GUIDE_RELATED_PAGES_SQL)


def test_long_sessions_are_paired_in_parts(spark, tables):
    views = read_table(spark, tables, "page_views")
    whole = {(r.page, r.other): r.sessions for r in guide.shared_sessions(views).collect()}
    for stretch in (1, 3):
        assert {(r.page, r.other): r.sessions for r in guide.shared_sessions(views, stretch).collect()} == whole


def test_updates_keep_other_fields_and_repeat_without_effect(spark):
    index = run_dir(spark, "updates")
    docs = {"a": {"x": 1, "n": {"k": [1, None]}}, "b": {"x": 2, "views": 3}, "c": {}}
    write_documents(spark.createDataFrame([(k, json.dumps(v)) for k, v in docs.items()], "doc_id string, document string"), "i/doc", 0, export_dir=index)
    changes = spark.createDataFrame([("a", 7, ["p"]), ("b", None, None), ("missing", 1, [])], "doc_id string, views bigint, related array<string>")
    for _ in range(2):
        update_documents(changes, "i/doc", export_dir=index)
        got = {r.doc_id: json.loads(r.document) for r in read_documents(spark, "i/doc", index).collect()}
        assert got == {"a": docs["a"] | {"views": 7, "related": ["p"]}, "b": {"x": 2}, "c": {}}
        assert next_batch(spark, index_folder(index, "i/doc")) == 2
