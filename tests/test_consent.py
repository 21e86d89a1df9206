import json

import pytest
from pyspark.sql import functions as F

from rivulet.plans import consent
from rivulet.session import run_dir
from tests.oracle import assert_same

LINES = "file_name string, line_no long, value string"


def line(visitor, date, analytics=None):
    # made up for the test
    return json.dumps({"visit": {"visitor_id": visitor}, "page": {"date": date}} | ({} if analytics is None else {"consent": {"analytics": analytics}}))


def test_report_matches_sql(spark, tables):
    assert_same(consent.run_consent_purge_job(spark, tables), tables, consent.CONSENT_PURGE_SQL)


def test_later_runs_remove_late_views(spark):
    refusals, out = run_dir(spark) + "/refusals", run_dir(spark)
    views = spark.createDataFrame([(("a",), 1), (("A",), 2), ((None,), 3), (None, 4), (("a",), 1), (("b",), 5)], "visit struct<visitor_id:string>, n int")
    sent = [("page-views", 1, "a"), ("page-views", 1, "a"), ("page-views", 2, "b"), ("other", 3, "a"), ("page-views", 4, None)]
    messages = spark.createDataFrame([(t, 0, o, line(v, "x").encode() if v else None) for t, o, v in sent], "topic string, partition int, offset long, value binary")

    def purge(run, values):
        lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], LINES)
        report = consent.purge_withdrawn_consent(views, messages, lines, refusals, f"{out}/{run}")
        kept = [sorted(map(str, spark.read.parquet(f"{out}/{run}/{t}").select(c).toPandas()[c])) for t, c in
                (("page_views", "n"), ("topic_messages", "offset"), ("landing_lines", "line_no"))]
        return {r.visitor_id: tuple(r)[2:] for r in report.collect()}, kept

    first = [line("a", "2026-03-02T10:00Z", True), " " + line("a", "2026-03-02T11:00+01:00", False) + " ", line("a", "2026-03-01", False), "[1]", None,
             line("b", "2026-03-02T10:00Z", "false"), line(7, "2026-03-02T10:00Z", False)]
    assert purge(1, first) == ({"a": (2, 1, 3)}, [["2", "3", "4", "5"], ["2", "3", "4"], ["3", "4", "5", "6"]])
    # the refusal itself was removed with the lines, but is remembered
    assert purge(2, [line("a", "2026-01-01T00:00Z"), "x"]) == ({"a": (2, 1, 1)}, [["2", "3", "4", "5"], ["2", "3", "4"], ["1"]])
    # consent given again later counts, also once its line is gone
    assert purge(3, [line("a", "2026-04-01T00:00Z", True)])[0] == {}
    assert purge(4, [line("a", "2026-01-01T00:00Z")])[0] == {}


@pytest.mark.parametrize("few", [consent.FEW, 0])
def test_rows_of_nobody_are_not_gathered_in_one_task(spark, few, monkeypatch):
    monkeypatch.setattr(consent, "FEW", few)
    out = run_dir(spark)
    views = spark.createDataFrame([(("a",), 1), (("b",), 2), (("b",), 2), (None, 3)], "visit struct<visitor_id:string>, n int")
    messages = spark.range(0, 4000, 1, 4).select(
        F.lit("other").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(b"x").alias("value"))
    lines = spark.createDataFrame([("f", 1, line("a", "2026-03-02T10:00Z", False)), ("f", 2, line("b", "2026-03-02T10:00Z", True))], LINES)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables of any size
    try:
        report = consent.purge_withdrawn_consent(views, messages, lines, f"{out}/refusals", f"{out}/purged").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [(r.visitor_id, r.logged_views, r.topic_views, r.landed_views) for r in report] == [("a", 1, 0, 1)]
    files = spark.read.parquet(f"{out}/purged/topic_messages").groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [1000] * 4
    assert sorted(r.n for r in spark.read.parquet(f"{out}/purged/page_views").collect()) == [2, 2, 3]
