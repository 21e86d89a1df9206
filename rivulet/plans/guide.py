"""Jobs that add what visitors do to the documents of the guide's search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.recommend import page_url
from rivulet.session import checkpoint_root, run_dir
from rivulet.sinks.search import read_documents, update_documents, write_documents
from rivulet.sources.tables import read_table

GUIDE_INDEX = "guide/doc"
#: Pages of one session that are paired in one row; longer sessions are split.
STRETCH = 500


def shared_sessions(page_views: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``(page, other, sessions)``: how many sessions viewed both of two different pages.

    Each session counts every page once, so its pairs depend on how many pages there are
    and not on its views.  Pairs are counted where they arise, before the shuffle, so a
    popular page is never gathered in one task.  A session of very many pages, such as a
    crawler's, is cut into stretches of pages, and other tasks pair one stretch with another.
    """
    seen = page_views.select(F.col("session.session_id").alias("session_id"), page_url().alias("page")).where(
        "session_id is not null and page is not null").distinct()
    sessions = seen.groupBy("session_id").agg(F.collect_list("page").alias("pages")).where(F.size("pages") > 1)
    short = sessions.where(F.size("pages") <= stretch).select(F.col("pages").alias("left"), F.col("pages").alias("right"))
    starts = F.sequence(F.lit(1), F.size("pages"), F.lit(stretch))
    long = (
        sessions.where(F.size("pages") > stretch).select("session_id", "pages", F.explode(starts).alias("i")).select("*", F.explode(starts).alias("j"))
        .select("session_id", "i", "j", F.slice("pages", F.col("i"), stretch).alias("left"), F.slice("pages", F.col("j"), stretch).alias("right"))
        .repartition("session_id", "i", "j").select("left", "right")
    )
    pairs = short.unionByName(long).select(F.explode("left").alias("page"), "right").select("page", F.explode("right").alias("other")).where("page != other")
    return pairs.groupBy("page", "other").agg(F.count(F.lit(1)).alias("sessions"))


def related_pages(page_views: DataFrame, most: int = 10) -> DataFrame:
    """``(page, related)``: the pages that most sessions viewed together with a page, ties by page."""
    order = [F.col("sessions").desc(), F.col("other")]
    best = shared_sessions(page_views).withColumn("rank", F.row_number().over(Window.partitionBy("page").orderBy(*order))).where(F.col("rank") <= most)
    return best.groupBy("page").agg(F.array_sort(F.collect_list(F.struct("rank", "other")))["other"].alias("related"))


def guide_popularity(guide_entries: DataFrame, page_views: DataFrame) -> DataFrame:
    """``(doc_id, url, views, visitors, related)`` for every guide entry, by the exact address of its page."""
    traffic = page_views.select(page_url().alias("url"), F.col("visit.visitor_id").alias("visitor_id")).where("url is not null").groupBy(
        "url", "visitor_id").agg(F.count(F.lit(1)).alias("views")).groupBy("url").agg(F.sum("views").alias("views"), F.count("visitor_id").alias("visitors"))
    zero = F.lit(0).cast("bigint")
    return (
        guide_entries.select("doc_id", "url").join(traffic, "url", "left").join(related_pages(page_views).withColumnRenamed("page", "url"), "url", "left")
        .select("doc_id", "url", F.coalesce("views", zero).alias("views"), F.coalesce("visitors", zero).alias("visitors"),
                F.coalesce("related", F.array().cast("array<string>")).alias("related"))
    )


GUIDE_RELATED_PAGES_SQL = """
WITH v AS (SELECT page.site || page.url AS page, session.session_id AS s, visit.visitor_id AS visitor FROM page_views WHERE page.site || page.url IS NOT NULL),
t AS (SELECT page, count(*) AS views, count(DISTINCT visitor) AS visitors FROM v GROUP BY page),
d AS (SELECT DISTINCT page, s FROM v WHERE s IS NOT NULL),
p AS (SELECT a.page, b.page AS other, count(*) AS n FROM d a JOIN d b ON a.s = b.s AND a.page <> b.page GROUP BY 1, 2),
k AS (SELECT page, other, row_number() OVER (PARTITION BY page ORDER BY n DESC, encode(other)) AS rank FROM p),
r AS (SELECT page, list(other ORDER BY rank) AS related FROM k WHERE rank <= 10 GROUP BY page)
SELECT g.doc_id, g.url, coalesce(t.views, 0) AS views, coalesce(t.visitors, 0) AS visitors, coalesce(r.related, []) AS related
FROM guide_entries g LEFT JOIN t ON t.page = g.url LEFT JOIN r ON r.page = g.url
"""


def load_guide(guide_entries: DataFrame, export_dir: str) -> None:
    """Start a keyed copy of the guide index from its exported entries."""
    fields = [c for c in guide_entries.columns if c not in ("doc_id", "index_name")]
    write_documents(guide_entries.select("doc_id", F.to_json(F.struct(*fields)).alias("document")), GUIDE_INDEX, 0, export_dir=export_dir)


def run_guide_related_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add popularity and related pages to the guide index; returns these fields of its documents."""
    checkpoint_root(spark)
    index = run_dir(spark, "guide-related")
    entries = read_table(spark, tables_dir, "guide_entries")
    load_guide(entries, index)
    found = guide_popularity(entries, read_table(spark, tables_dir, "page_views"))
    update_documents(found.drop("url"), GUIDE_INDEX, export_dir=index)
    fields = "url string, views bigint, visitors bigint, related array<string>"
    return read_documents(spark, GUIDE_INDEX, index).select("doc_id", F.from_json("document", fields).alias("d")).select("doc_id", "d.*")
