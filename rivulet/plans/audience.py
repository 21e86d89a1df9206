"""Reports on how many visitors are on the sites at once, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.timeparse import view_day, view_instant
from rivulet.plans.clickstream import duck_view_day, duck_view_instant
from rivulet.sources.tables import read_table

MINUTE_MICROS = 60 * 1_000_000
DAY_MICROS = 86_400 * 1_000_000


def peak_concurrent_sessions(page_views: DataFrame) -> DataFrame:
    """Per site and UTC day with a view: the most sessions open at one instant, and the first such instant.

    A session is open on a site from its first to its last view there.  Openings and
    closings are summed per instant and counted up in two levels, within each minute and
    over a site's minutes, so the busiest site is spread over many tasks.
    """
    views = page_views.select(
        F.col("page.site").alias("site"), F.col("session.session_id").alias("session_id"), F.unix_micros(view_instant("page.date")).alias("at")
    ).where("site is not null and session_id is not null and at is not null")
    spans = views.groupBy("site", "session_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    opened = F.struct(F.col("first").alias("at"), F.lit(1).alias("change"))
    closed = F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = spans.select("site", F.explode(F.array(opened, closed)).alias("c")).select("site", "c.*", F.lit(False).alias("viewed"))
    # every reported day also counts the sessions that its midnight finds open
    midnight = (F.floor(F.col("at") / DAY_MICROS) * DAY_MICROS).alias("at")
    midnights = views.select("site", midnight).distinct().select("site", "at", F.lit(0).alias("change"), F.lit(True).alias("viewed"))
    steps = changes.union(midnights).groupBy("site", "at").agg(F.sum("change").alias("change"), F.bool_or("viewed").alias("viewed"))
    steps = steps.withColumn("minute", F.floor(F.col("at") / MINUTE_MICROS))

    so_far = Window.partitionBy("site").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    minutes = steps.groupBy("site", "minute").agg(F.sum("change").alias("total")).select(
        "site", "minute", (F.sum("total").over(so_far) - F.col("total")).alias("before"))
    in_minute = Window.partitionBy("site", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.withColumn("open", F.sum("change").over(in_minute)).join(minutes, ["site", "minute"]).withColumn("open", F.col("open") + F.col("before"))
    return (
        counted.groupBy("site", F.floor(F.col("at") / DAY_MICROS).cast("int").alias("day"))
        .agg(F.max(F.struct("open", -F.col("at"))).alias("peak"), F.bool_or("viewed").alias("viewed")).where("viewed")
        .select("site", F.date_from_unix_date("day").alias("day"), F.col("peak.open").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.col2")).alias("peak_at"))
    )


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH v AS (SELECT page.site AS site, session.session_id AS sid, {duck_view_instant('page.date')} AS t FROM page_views),
u AS (SELECT * FROM v WHERE site IS NOT NULL AND sid IS NOT NULL AND t IS NOT NULL),
s AS (SELECT site, sid, min(t) AS a, max(t) AS b FROM u GROUP BY 1, 2),
d AS (SELECT DISTINCT site, CAST(t AS DATE) AS day FROM u),
c AS (SELECT site, a AS t FROM s UNION SELECT site, CAST(day AS TIMESTAMP) FROM d),
n AS (SELECT c.site, c.t, count(*) AS open FROM c JOIN s ON s.site = c.site AND s.a <= c.t AND s.b >= c.t GROUP BY 1, 2),
r AS (SELECT d.site, d.day, n.open, n.t, row_number() OVER (PARTITION BY d.site, d.day ORDER BY n.open DESC, n.t) AS rank
      FROM d JOIN n ON n.site = d.site AND CAST(n.t AS DATE) = d.day)
SELECT site, day, open AS peak_sessions, t AS peak_at FROM r WHERE rank = 1
"""


def run_peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_concurrent_sessions(read_table(spark, tables_dir, "page_views"))


def visitor_retention_cohorts(page_views: DataFrame) -> DataFrame:
    """Of the visitors first seen in each week, how many view a page that many weeks later.

    Weeks begin on Monday and follow the date written in each view.  Every visitor is
    reduced to their weeks before the shuffle, so nobody's views are gathered in one task.
    """
    week = F.trunc(view_day("page.date"), "week")
    seen = page_views.select(F.col("visit.visitor_id").alias("visitor_id"), week.alias("week")).where("visitor_id is not null and week is not null").distinct()
    cohort = F.min("week").over(Window.partitionBy("visitor_id")).alias("cohort_week")
    counts = seen.select(cohort, "week").groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("visitors"))
    # every visitor of a cohort is there in its first week, so that is the largest count
    everyone = F.max("visitors").over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", "visitors", (F.lit(100.0) * F.col("visitors") / everyone).alias("retention_pct"))


VISITOR_RETENTION_COHORTS_SQL = f"""
WITH v AS (SELECT DISTINCT visit.visitor_id AS id, CAST(date_trunc('week', {duck_view_day('page.date')}) AS DATE) AS week FROM page_views),
c AS (SELECT id, min(week) AS cohort_week FROM v WHERE id IS NOT NULL AND week IS NOT NULL GROUP BY id),
n AS (SELECT cohort_week, count(*) AS everyone FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS visitors, 100.0 * count(*) / any_value(everyone) AS retention_pct
FROM v JOIN c USING (id) JOIN n USING (cohort_week) WHERE week IS NOT NULL GROUP BY 1, 2
"""


def run_visitor_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_retention_cohorts(read_table(spark, tables_dir, "page_views"))
