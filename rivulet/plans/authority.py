"""Authority of pages: how likely a visitor who follows others' moves ends up on each page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.timeparse import view_instant
from rivulet.operators.recommend import page_url
from rivulet.plans.guide import GUIDE_INDEX, load_guide
from rivulet.session import checkpoint_root, run_dir
from rivulet.sinks.search import update_documents
from rivulet.sources.tables import read_table

#: Share of visitors who follow a move rather than start anywhere.
DAMPING = 0.85
#: Relative error that scores may have before they are scaled to sum to one.
TOLERANCE = 3e-4


def page_visits(page_views: DataFrame) -> DataFrame:
    """``(session_id, at, page)`` of the views that have all three."""
    return page_views.select(F.col("session.session_id").alias("session_id"), view_instant("page.date").alias("at"), page_url().alias("page")).where(
        "session_id is not null and at is not null and page is not null")


def page_moves(visits: DataFrame) -> DataFrame:
    """``(page, after, moves)``: how often a session views another page right after a page.

    Views at the same instant are in the order of their pages.  Sessions are ordered hour
    by hour, and the last page of an hour is followed by the first of the session's next,
    so an endless session is spread over its hours.
    """
    visits = visits.withColumn("hour", F.date_trunc("hour", "at"))
    within = visits.select("page", F.lead("page").over(Window.partitionBy("session_id", "hour").orderBy("at", "page")).alias("after"))
    view = F.struct("at", "page")
    hours = visits.groupBy("session_id", "hour").agg(F.min(view)["page"].alias("first"), F.max(view)["page"].alias("last"))
    between = hours.select(F.col("last").alias("page"), F.lead("first").over(Window.partitionBy("session_id").orderBy("hour")).alias("after"))
    return within.union(between).where("page != after").groupBy("page", "after").agg(F.count(F.lit(1)).alias("moves"))


def page_authority(page_views: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(page, score)``: the stationary share of visitors on each page; scores sum to one.

    Up to a common factor, scores are the sum of what every page passes on in 0, 1, 2, ...
    moves.  Pages without moves onward spread their visitors evenly, which changes only
    that factor.  When the terms of all pages shrink by ratios between ``low`` and ``high``,
    so do all later ones, which bounds the rest of the sum on both sides; and the rest is
    never more than the largest term times the score.  The sum ends when either bound is
    within the tolerance.
    """
    checkpoint_root(page_views.sparkSession)
    visits = page_visits(page_views)
    moves = page_moves(visits).checkpoint()
    onward = moves.groupBy("page").agg(F.sum("moves").alias("total"))
    links = moves.join(onward, "page").select("page", "after", (F.lit(damping) * F.col("moves") / F.col("total")).alias("share")).checkpoint()
    scores = visits.select("page").distinct().select("page", F.lit(1.0).alias("score"), F.lit(1.0).alias("term")).checkpoint()
    rest = 0.0
    while True:
        passed = links.join(scores, "page").groupBy(F.col("after").alias("page")).agg(F.sum(F.col("share") * F.col("term")).alias("next"))
        following = F.coalesce("next", F.lit(0.0))
        scores = scores.join(passed, "page", "left").select(
            "page", (F.col("score") + following).alias("score"), following.alias("term"), F.col("term").alias("last")).checkpoint()
        ratio = F.when(F.col("last") > 0, F.col("term") / F.col("last"))
        low, high, largest, part = scores.agg(F.min(ratio), F.max(ratio), F.max("term"), F.max(F.col("term") / F.col("score"))).first()
        if not largest or largest <= tolerance:
            break
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if part * (most - least) <= 2 * tolerance:
                rest = (least + most) / 2
                break
    # rounded, so that sums in another order give the same scores
    whole = scores.select("page", F.round(F.col("score") + F.lit(rest) * F.col("term"), 6).alias("score"))
    total = whole.select(F.sum(F.col("score").cast("decimal(38,6)")).cast("double")).first()[0]
    return whole.select("page", (F.col("score") / F.lit(total)).alias("score"))


def index_page_authority(scores: DataFrame, guide_entries: DataFrame, index_dir: str) -> None:
    """Set ``score`` in the guide documents of the scored pages."""
    update_documents(guide_entries.join(scores, F.col("url") == F.col("page")).select("doc_id", "score"), GUIDE_INDEX, export_dir=index_dir)


def run_page_authority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all viewed pages and add the scores to the guide index; returns the scores."""
    scores = page_authority(read_table(spark, tables_dir, "page_views"))
    entries = read_table(spark, tables_dir, "guide_entries")
    index = run_dir(spark, "page-authority")
    load_guide(entries, index)
    index_page_authority(scores, entries, index)
    return scores
