"""Reports tying page views to visitor profiles and linked accounts.

Joins on ``visitor_id`` are exact and case-sensitive; null ids never match.  Views
are pre-aggregated per visitor before any join, so a crawler visitor with a large
share of traffic contributes one row to the shuffle rather than all of its views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.components import connected_components
from rivulet.session import checkpoint_root
from rivulet.sources.tables import read_table

PROFILE_COLUMNS = ["visitor_id", "email", "display_name", "segment", "interests", "country", "signup_date", "newsletter"]


def normalised(c: str) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(F.trim(F.col(c)))


def _views_per_visitor(page_views: DataFrame) -> DataFrame:
    return (
        page_views.select(F.col("visit.visitor_id").alias("visitor_id"), F.col("session.session_id").alias("sid"))
        .where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("sid").alias("sessions"))
    )


def account_plan_by_segment(visitor_profiles: DataFrame, account_links: DataFrame) -> DataFrame:
    """Distinct accounts and visitors per normalised (segment, plan)."""
    seg = (
        visitor_profiles.where(F.col("visitor_id").isNotNull())
        .select("visitor_id", normalised("segment").alias("segment"))
        .distinct()
    )
    acc = account_links.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", "account_ref", normalised("plan").alias("plan")
    )
    return (
        seg.join(acc, "visitor_id", "inner")
        .groupBy("segment", "plan")
        .agg(F.count_distinct("account_ref").alias("accounts"), F.count_distinct("visitor_id").alias("visitors"))
    )


def run_account_plan_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_plan_by_segment(
        read_table(spark, tables_dir, "visitor_profiles"), read_table(spark, tables_dir, "account_links")
    )


ACCOUNT_PLAN_BY_SEGMENT_SQL = """
SELECT lower(trim(p.segment)) AS segment, lower(trim(a.plan)) AS plan,
       count(DISTINCT a.account_ref) AS accounts, count(DISTINCT a.visitor_id) AS visitors
FROM visitor_profiles p JOIN account_links a ON p.visitor_id = a.visitor_id
GROUP BY 1, 2
"""


def visitor_activity_by_segment(page_views: DataFrame, visitor_profiles: DataFrame) -> DataFrame:
    """Views and visitors per normalised segment, over views that have a profile."""
    seg = (
        visitor_profiles.where(F.col("visitor_id").isNotNull())
        .select("visitor_id", normalised("segment").alias("segment"))
        .distinct()
    )
    return (
        _views_per_visitor(page_views)
        .join(seg, "visitor_id", "inner")
        .groupBy("segment")
        .agg(F.sum("views").alias("views"), F.count_distinct("visitor_id").alias("visitors"))
    )


def run_visitor_activity_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_activity_by_segment(
        read_table(spark, tables_dir, "page_views"), read_table(spark, tables_dir, "visitor_profiles")
    )


VISITOR_ACTIVITY_BY_SEGMENT_SQL = """
WITH s AS (SELECT DISTINCT visitor_id, lower(trim(segment)) AS segment FROM visitor_profiles WHERE visitor_id IS NOT NULL)
SELECT s.segment, count(*) AS views, count(DISTINCT s.visitor_id) AS visitors
FROM page_views p JOIN s ON p.visit.visitor_id = s.visitor_id GROUP BY s.segment
"""


def profile_coverage(page_views: DataFrame, visitor_profiles: DataFrame) -> DataFrame:
    """How many views and visitors can be tied to at least one profile row."""
    profiled = (
        visitor_profiles.where(F.col("visitor_id").isNotNull())
        .select("visitor_id")
        .distinct()
        .withColumn("has_profile", F.lit(True))
    )
    per_visitor = (
        page_views.select(F.col("visit.visitor_id").alias("visitor_id"))
        .groupBy("visitor_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    j = per_visitor.join(profiled, "visitor_id", "left")
    known = F.col("visitor_id").isNotNull()
    matched = F.coalesce(F.col("has_profile"), F.lit(False))
    return j.agg(
        F.sum("views").alias("views_total"),
        F.coalesce(F.sum(F.when(known, F.col("views"))), F.lit(0)).cast("bigint").alias("views_with_visitor"),
        F.coalesce(F.sum(F.when(matched, F.col("views"))), F.lit(0)).cast("bigint").alias("views_with_profile"),
        F.count_if(known).alias("visitors_total"),
        F.count_if(matched).alias("visitors_with_profile"),
    )


def run_profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_coverage(read_table(spark, tables_dir, "page_views"), read_table(spark, tables_dir, "visitor_profiles"))


PROFILE_COVERAGE_SQL = """
WITH pr AS (SELECT DISTINCT visitor_id FROM visitor_profiles WHERE visitor_id IS NOT NULL)
SELECT count(*) AS views_total,
       count(p.visit.visitor_id) AS views_with_visitor,
       count(*) FILTER (WHERE pr.visitor_id IS NOT NULL) AS views_with_profile,
       count(DISTINCT p.visit.visitor_id) AS visitors_total,
       count(DISTINCT pr.visitor_id) AS visitors_with_profile
FROM page_views p LEFT JOIN pr ON p.visit.visitor_id = pr.visitor_id
"""


def unprofiled_visitor_views(page_views: DataFrame, visitor_profiles: DataFrame) -> DataFrame:
    """Visitors with no profile row, with their views and distinct sessions."""
    profiled = visitor_profiles.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    return _views_per_visitor(page_views).join(profiled, "visitor_id", "left_anti")


def run_unprofiled_visitor_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unprofiled_visitor_views(
        read_table(spark, tables_dir, "page_views"), read_table(spark, tables_dir, "visitor_profiles")
    )


UNPROFILED_VISITOR_VIEWS_SQL = """
SELECT visit.visitor_id AS visitor_id, count(*) AS views, count(DISTINCT session.session_id) AS sessions
FROM page_views p WHERE visit.visitor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM visitor_profiles v WHERE v.visitor_id = p.visit.visitor_id)
GROUP BY 1
"""


def profile_conflicts(visitor_profiles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Visitors whose profile rows disagree, naming the columns that differ.

    Rows are first reduced to distinct rows with a multiplicity, then unpivoted to
    (visitor, column, value) triples; every step is a keyed aggregation, so no
    visitor's rows are ever gathered into one list.
    """
    cols = columns or PROFILE_COLUMNS
    others = sorted(c for c in cols if c != "visitor_id")
    rows = (
        visitor_profiles.where(F.col("visitor_id").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    shape = rows.groupBy("visitor_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).where(F.col("n_distinct") >= 2)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in others]))
    differing = (
        rows.select("visitor_id", cells.alias("cell"))
        .select("visitor_id", "cell.name", "cell.value")
        .distinct()
        .groupBy("visitor_id", "name")
        .agg(F.count(F.lit(1)).alias("values"))
        .where(F.col("values") > 1)
        .groupBy("visitor_id")
        .agg(F.sort_array(F.collect_list("name")).alias("differing_columns"))
    )
    return shape.join(differing, "visitor_id", "left").select(
        "visitor_id",
        "n_rows",
        "n_distinct",
        F.coalesce("differing_columns", F.array().cast("array<string>")).alias("differing_columns"),
    )


def run_profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_conflicts(read_table(spark, tables_dir, "visitor_profiles"))


PROFILE_CONFLICTS_SQL = """
WITH p AS (SELECT * FROM visitor_profiles WHERE visitor_id IS NOT NULL),
c AS (SELECT visitor_id, count(*) AS n_rows, count(DISTINCT (email, display_name, segment, interests, country, signup_date, newsletter)) AS n_distinct
      FROM (SELECT visitor_id, email, display_name, segment, interests, country, signup_date, newsletter FROM p) GROUP BY visitor_id),
u AS (SELECT visitor_id, 'country' AS name, country AS value FROM p UNION ALL
      SELECT visitor_id, 'display_name', display_name FROM p UNION ALL
      SELECT visitor_id, 'email', email FROM p UNION ALL
      SELECT visitor_id, 'interests', interests FROM p UNION ALL
      SELECT visitor_id, 'newsletter', newsletter FROM p UNION ALL
      SELECT visitor_id, 'segment', segment FROM p UNION ALL
      SELECT visitor_id, 'signup_date', signup_date FROM p),
d AS (SELECT visitor_id, name FROM (SELECT DISTINCT visitor_id, name, value FROM u) GROUP BY visitor_id, name HAVING count(*) > 1)
SELECT c.visitor_id, c.n_rows, c.n_distinct,
       coalesce((SELECT list(name ORDER BY name) FROM d WHERE d.visitor_id = c.visitor_id), []::VARCHAR[]) AS differing_columns
FROM c WHERE c.n_distinct >= 2
"""


def order_by_column(df: DataFrame, column: str) -> DataFrame:
    """Global ascending sort on one column, nulls first (range-partitioned, no single-task sort)."""
    return df.orderBy(F.col(column).asc_nulls_first())


def run_order_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_by_column(read_table(spark, tables_dir, "visitor_profiles"), "signup_date")


ORDER_BY_COLUMN_SQL = "SELECT * FROM visitor_profiles ORDER BY signup_date NULLS FIRST"


# --- one row per person -----------------------------------------------------------

def visitor_master(visitor_profiles: DataFrame, account_links: DataFrame, page_views: DataFrame) -> DataFrame:
    """One row per person: visitor ids that share an email, directly or through other ids, belong to one.

    Ids, emails, segments and plans are trimmed and lower-cased; empty text counts as
    null.  Columns: ``person_id`` (the smallest id), ``visitor_ids``, ``emails``,
    ``segments``, ``plans`` (distinct, ascending), ``accounts`` and ``views`` (counts).
    Rows are reduced to distinct values per visitor before ids are grouped, so a busy
    visitor or a widespread email adds no weight.
    """
    def clean(column: str) -> Column:
        text = F.lower(F.trim(F.col(column)))
        return F.when(text != "", text)

    def facts(df: DataFrame, visitor: str, views: Column, **values: Column) -> DataFrame:
        cells = [F.struct(F.lit("visitor_ids").alias("kind"), clean(visitor).alias("value"), views.cast("bigint").alias("views"))]
        cells += [F.struct(F.lit(k).alias("kind"), v.alias("value"), F.lit(0).cast("bigint").alias("views")) for k, v in values.items()]
        return df.select(clean(visitor).alias("visitor_id"), F.inline(F.array(*cells))).where("visitor_id is not null and value is not null")

    checkpoint_root(page_views.sparkSession)
    none = F.lit(0)
    known = (
        facts(visitor_profiles, "visitor_id", none, emails=clean("email"), segments=clean("segment"))
        .unionByName(facts(account_links, "visitor_id", none, plans=clean("plan"), accounts=F.col("account_ref")))
        .unionByName(facts(page_views, "visit.visitor_id", F.lit(1), emails=clean("visit.email")))
        .groupBy("visitor_id", "kind", "value").agg(F.sum("views").alias("views")).checkpoint()
    )
    # marks keep ids and emails apart and put ids first, so that an id names each group
    shared = known.where("kind = 'emails'").select(F.concat(F.lit("1"), "visitor_id").alias("a"), F.concat(F.lit("2"), "value").alias("b"))
    person = connected_components(shared).where("node like '1%'").select(
        F.expr("substring(node, 2)").alias("visitor_id"), F.expr("substring(component, 2)").alias("person_id"))
    per_value = known.join(person, "visitor_id", "left").groupBy(
        F.coalesce("person_id", "visitor_id").alias("person_id"), "kind", "value").agg(F.sum("views").alias("views"))
    lists = [F.array_sort(F.collect_list(F.when(F.col("kind") == k, F.col("value")))).alias(k) for k in ("visitor_ids", "emails", "segments", "plans")]
    return per_value.groupBy("person_id").agg(*lists, F.count_if(F.col("kind") == "accounts").alias("accounts"), F.sum("views").alias("views"))
