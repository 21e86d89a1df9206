from pyspark.sql import functions as F

from rivulet.plans import archive as A
from rivulet.session import run_dir
from rivulet.sources.topics import end_offsets, read_messages
from tests.oracle import assert_same


def test_archive_report_matches_sql(spark, tables):
    assert_same(A.run_topic_archive_job(spark, tables), tables, A.TOPIC_ARCHIVE_SQL)


def test_later_runs_add_only_new_messages(spark, tables):
    root = run_dir(spark, "archive-test")
    messages = spark.read.parquet(f"{tables}/topic_messages.parquet")
    half = messages.groupBy("topic").agg((F.max("offset") / 2).alias("half"))
    cut = messages.join(half, "topic").select(*messages.columns, (F.col("offset") <= F.col("half")).alias("first")).cache()
    cut.where("first").drop("first").write.parquet(f"{root}/topic")

    def archived():
        return A.read_archive(spark, f"{root}/archive").drop("day")

    assert archived().count() == 0
    A.archive_topics(spark, f"{root}/archive", export_path=f"{root}/topic")
    before = archived().count()
    ends = end_offsets(spark, ["probe"], export_path=f"{root}/topic")
    pinned = read_messages(spark, ends, export_path=f"{root}/topic").count()
    cut.where("not first").drop("first").write.mode("append").parquet(f"{root}/topic")
    assert read_messages(spark, ends, export_path=f"{root}/topic").count() == pinned
    messages.limit(5).write.parquet(f"{root}/archive/messages/run=interrupted/topic=x/day=2026-01-01")  # an unfinished run, made up for the test
    for _ in range(2):
        A.archive_topics(spark, f"{root}/archive", export_path=f"{root}/topic")
        now = archived()
        assert before < now.count() == messages.distinct().count()
        assert now.exceptAll(messages.distinct()).isEmpty()
    assert len({r.run for r in A._ledger(spark, f"{root}/archive").collect()}) == 2
