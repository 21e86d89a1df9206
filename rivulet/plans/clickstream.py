"""Web-analytics reports over logged page views.

Each report is a pure function of DataFrames, followed by a ``run_*`` entry point
that reads the named tables from a directory.  All of them are declarative
aggregations: Spark pre-aggregates on the map side, so a hot page or crawler
session costs one partial row per task instead of a hot shuffle partition.

Reference SQL (DuckDB dialect, tables registered as views under their names) sits
beside each report; the test suite checks the report against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.timeparse import ISO_DATETIME, has_offset, view_day, view_instant
from rivulet.sources.tables import read_table


def page_key() -> Column:
    """Site followed directly by path; null when either is null."""
    return F.concat(F.col("page.site"), F.col("page.url"))


def _page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_views")


# --- DuckDB expressions for the reference SQL --------------------------------

def _duck_part(text: str, group: int) -> str:
    return f"regexp_extract(trim({text}), '{ISO_DATETIME}', {group})"


def duck_view_instant(text: str) -> str:
    """DuckDB twin of :func:`view_instant` (a UTC ``TIMESTAMP``)."""
    off = _duck_part(text, 3)
    zone = (
        f"CASE WHEN {off} = '' THEN '+00:00' "
        f"WHEN regexp_matches({off}, '^[+-][0-9]{{4}}$') THEN substr({off}, 1, 3) || ':' || substr({off}, 4, 2) "
        f"WHEN regexp_matches({off}, '^[+-][0-9]{{2}}$') THEN {off} || ':00' ELSE {off} END"
    )
    iso = f"{_duck_part(text, 1)} || 'T' || {_duck_part(text, 2)} || {zone}"
    return (
        f"(CASE WHEN regexp_matches(trim({text}), '{ISO_DATETIME}') "
        f"THEN timezone('UTC', try_cast({iso} AS TIMESTAMPTZ)) END)"
    )


def duck_view_day(text: str) -> str:
    return f"(CASE WHEN {duck_view_instant(text)} IS NOT NULL THEN try_cast({_duck_part(text, 1)} AS DATE) END)"


def duck_has_offset(text: str) -> str:
    return f"({duck_view_instant(text)} IS NOT NULL AND {_duck_part(text, 3)} <> '')"


# --- approximate distinct counts and quantiles --------------------------------

SKETCH_LG_K = 14


def distinct_estimate(c: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Approximate distinct count from a mergeable HLL sketch (Apache DataSketches).

    Small groups stay in the sketch's exact coupon list; large ones use 2^lg_k
    registers (about 0.8% standard error at lg_k 14).  Partial sketches are
    merged after the shuffle, so the shuffle carries sketches, not values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double")


def approx_daily_visitors(page_views: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct visitors per local day."""
    return (
        page_views.select(view_day("page.date").alias("day"), F.col("visit.visitor_id").alias("visitor_id"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.coalesce(distinct_estimate("visitor_id", lg_k), F.lit(0.0)).alias("visitors_estimate"))
    )


def run_approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_visitors(_page_views(spark, tables_dir))


APPROX_DAILY_VISITORS_EXACT_SQL = f"""
SELECT {duck_view_day('page.date')} AS day, CAST(count(DISTINCT visit.visitor_id) AS DOUBLE) AS visitors_estimate
FROM page_views WHERE {duck_view_day('page.date')} IS NOT NULL GROUP BY 1
"""


def approx_product_reach(page_views: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct sessions per software product."""
    return (
        page_views.select(F.col("page.product").alias("product"), F.col("session.session_id").alias("sid"))
        .where(F.col("product").isNotNull() & F.col("sid").isNotNull())
        .groupBy("product")
        .agg(distinct_estimate("sid", lg_k).alias("sessions_estimate"))
    )


def run_approx_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_product_reach(_page_views(spark, tables_dir))


APPROX_PRODUCT_REACH_EXACT_SQL = """
SELECT page.product AS product, CAST(count(DISTINCT session.session_id) AS DOUBLE) AS sessions_estimate
FROM page_views WHERE page.product IS NOT NULL AND session.session_id IS NOT NULL GROUP BY 1
"""


def _views_per_session(page_views: DataFrame) -> DataFrame:
    return (
        page_views.select(F.col("page.site").alias("site"), F.col("session.session_id").alias("sid"))
        .where(F.col("sid").isNotNull())
        .groupBy("site", "sid")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def approx_session_length_quantiles(page_views: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of views per session for each site.

    ``percentile_approx`` merges bounded quantile summaries, so one site holding
    most sessions still aggregates in parallel; rank error is ``1/accuracy``.
    """
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        _views_per_session(page_views)
        .groupBy("site")
        .agg(q.alias("q"))
        .select(
            "site",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def run_approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_session_length_quantiles(_page_views(spark, tables_dir))


APPROX_SESSION_LENGTH_QUANTILES_EXACT_SQL = """
WITH s AS (SELECT page.site AS site, session.session_id AS sid, count(*) AS n
           FROM page_views WHERE session.session_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT site, n, row_number() OVER (PARTITION BY site ORDER BY n) AS rk, count(*) OVER (PARTITION BY site) AS c FROM s)
SELECT site,
       max(CASE WHEN rk = greatest(1, ceil(0.5 * c)) THEN n END) AS p50,
       max(CASE WHEN rk = greatest(1, ceil(0.9 * c)) THEN n END) AS p90,
       max(CASE WHEN rk = greatest(1, ceil(0.99 * c)) THEN n END) AS p99
FROM r GROUP BY site
"""


# --- sessions -----------------------------------------------------------------

def session_bounce_rate(page_views: DataFrame) -> DataFrame:
    """Share of sessions per site that logged a single page-view row."""
    return (
        _views_per_session(page_views)
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("n") == 1).alias("bounced"))
        .withColumn("bounce_pct", F.col("bounced") * 100.0 / F.col("sessions"))
    )


def run_session_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_bounce_rate(_page_views(spark, tables_dir))


SESSION_BOUNCE_RATE_SQL = """
WITH s AS (SELECT page.site AS site, session.session_id AS sid, count(*) AS n
           FROM page_views WHERE session.session_id IS NOT NULL GROUP BY 1, 2)
SELECT site, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounced,
       100.0 * count(*) FILTER (WHERE n = 1) / count(*) AS bounce_pct
FROM s GROUP BY site
"""


def session_summary(page_views: DataFrame) -> DataFrame:
    """Visitor, views, distinct pages, first/last usable view time and duration per session."""
    base = page_views.select(
        F.col("session.session_id").alias("session_id"),
        F.col("visit.visitor_id").alias("visitor_id"),
        page_key().alias("page_key"),
        view_instant("page.date").alias("t"),
    ).where(F.col("session_id").isNotNull())
    out = base.groupBy("session_id").agg(
        F.min("visitor_id").alias("visitor_id"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("page_key").alias("distinct_pages"),
        F.min("t").alias("first_view"),
        F.max("t").alias("last_view"),
    )
    micros = F.unix_micros("last_view") - F.unix_micros("first_view")
    return out.withColumn("duration_seconds", F.floor(micros / F.lit(1_000_000)).cast("bigint"))


def run_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_summary(_page_views(spark, tables_dir))


SESSION_SUMMARY_SQL = f"""
WITH b AS (SELECT session.session_id AS session_id, visit.visitor_id AS visitor_id,
                  page.site || page.url AS page_key, {duck_view_instant('page.date')} AS t
           FROM page_views WHERE session.session_id IS NOT NULL)
SELECT session_id, min(visitor_id) AS visitor_id, count(*) AS views, count(DISTINCT page_key) AS distinct_pages,
       min(t) AS first_view, max(t) AS last_view,
       CAST(floor((epoch_us(max(t)) - epoch_us(min(t))) / 1000000) AS BIGINT) AS duration_seconds
FROM b GROUP BY session_id
"""


def session_page_sequence(page_views: DataFrame) -> DataFrame:
    """Ordered pages of each session (by view instant, ties by page text).

    A session's list is its own output row, so collecting it is bounded by the
    result; sorting happens inside the aggregate, with no global sort.
    """
    base = page_views.select(
        F.col("session.session_id").alias("session_id"),
        view_instant("page.date").alias("t"),
        page_key().alias("page_key"),
    ).where(F.col("session_id").isNotNull() & F.col("t").isNotNull())
    seq = F.sort_array(F.collect_list(F.struct("t", "page_key")))
    return (
        base.groupBy("session_id")
        .agg(seq.alias("s"))
        .select("session_id", F.transform("s", lambda x: x["page_key"]).alias("pages"))
        .withColumn("n_pages", F.size("pages").cast("bigint"))
    )


def run_session_page_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_page_sequence(_page_views(spark, tables_dir))


SESSION_PAGE_SEQUENCE_SQL = f"""
WITH b AS (SELECT session.session_id AS session_id, {duck_view_instant('page.date')} AS t, page.site || page.url AS k
           FROM page_views WHERE session.session_id IS NOT NULL)
SELECT session_id, list(k ORDER BY t, k NULLS FIRST) AS pages, count(*) AS n_pages
FROM b WHERE t IS NOT NULL GROUP BY session_id
"""


def platform_share(page_views: DataFrame) -> DataFrame:
    """Share of sessions by (operating system, browser); a session counts in each pair it shows."""
    base = page_views.select(
        F.col("session.session_id").alias("sid"),
        F.col("session.platform.operating_system").alias("operating_system"),
        F.col("session.platform.browser").alias("browser"),
    ).where(F.col("sid").isNotNull())
    total = base.select(F.count_distinct("sid")).scalar()
    return (
        base.groupBy("operating_system", "browser")
        .agg(F.count_distinct("sid").alias("sessions"))
        .withColumn("share_pct", F.col("sessions") * 100.0 / total)
    )


def run_platform_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform_share(_page_views(spark, tables_dir))


PLATFORM_SHARE_SQL = """
SELECT session.platform.operating_system AS operating_system, session.platform.browser AS browser,
       count(DISTINCT session.session_id) AS sessions,
       100.0 * count(DISTINCT session.session_id)
             / (SELECT count(DISTINCT session.session_id) FROM page_views) AS share_pct
FROM page_views WHERE session.session_id IS NOT NULL GROUP BY 1, 2
"""


# --- traffic ------------------------------------------------------------------

def referrer_domain_traffic(page_views: DataFrame) -> DataFrame:
    """Views, sessions and share of all views by referring domain; null is direct traffic."""
    base = page_views.select(
        F.col("session.referrer.domain").alias("domain"), F.col("session.session_id").alias("sid")
    )
    total = page_views.select(F.count(F.lit(1))).scalar()
    return (
        base.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("sid").alias("sessions"))
        .withColumn("share_pct", F.col("views") * 100.0 / total)
    )


def run_referrer_domain_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrer_domain_traffic(_page_views(spark, tables_dir))


REFERRER_DOMAIN_TRAFFIC_SQL = """
SELECT session.referrer.domain AS domain, count(*) AS views, count(DISTINCT session.session_id) AS sessions,
       100.0 * count(*) / (SELECT count(*) FROM page_views) AS share_pct
FROM page_views GROUP BY 1
"""


def top_pages_per_site(page_views: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed pages of each site.

    Spark plans the ``row_number() <= n`` filter as a partial window-group limit
    before the shuffle, so each task ships at most ``n`` pages per site.
    """
    views = (
        page_views.select(F.col("page.site").alias("site"), F.col("page.url").alias("url"))
        .groupBy("site", "url")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("site").orderBy(F.col("views").desc(), F.col("url").asc_nulls_first())
    return (
        views.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("site", F.col("rank").cast("int").alias("rank"), "url", "views")
    )


def run_top_pages_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pages_per_site(_page_views(spark, tables_dir))


TOP_PAGES_PER_SITE_SQL = """
WITH v AS (SELECT page.site AS site, page.url AS url, count(*) AS views FROM page_views GROUP BY 1, 2),
r AS (SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY views DESC, url NULLS FIRST) AS INTEGER) AS rank,
             url, views FROM v)
SELECT * FROM r WHERE rank <= 10
"""


def product_language_views(page_views: DataFrame) -> DataFrame:
    """Views per (product, language) from the pipe-delimited language list of each view."""
    langs = F.array_distinct(
        F.filter(F.transform(F.split(F.col("page.language"), r"\|", -1), lambda x: F.trim(x)), lambda x: x != "")
    )
    return (
        page_views.where(F.col("page.product").isNotNull() & F.col("page.language").isNotNull())
        .select(F.col("page.product").alias("product"), F.explode(langs).alias("language"))
        .groupBy("product", "language")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def run_product_language_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_language_views(_page_views(spark, tables_dir))


PRODUCT_LANGUAGE_VIEWS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, page.product AS product, page.language AS language
           FROM page_views WHERE page.product IS NOT NULL AND page.language IS NOT NULL),
l AS (SELECT DISTINCT rid, product, trim(unnest(string_split(language, '|'))) AS language FROM r)
SELECT product, language, count(*) AS views FROM l WHERE language <> '' GROUP BY 1, 2
"""


def daily_site_rollup(page_views: DataFrame) -> DataFrame:
    """Views by (day, site, page type) with subtotals per (day, site), per day and overall."""
    base = page_views.select(
        view_day("page.date").alias("day"),
        F.col("page.site").alias("site"),
        F.col("page.type_of_page").alias("type_of_page"),
    ).where(F.col("day").isNotNull())
    level = F.grouping("day") + F.grouping("site") + F.grouping("type_of_page")
    return base.rollup("day", "site", "type_of_page").agg(
        level.cast("int").alias("grouping_level"), F.count(F.lit(1)).alias("views")
    ).select("day", "site", "type_of_page", "grouping_level", "views")


def run_daily_site_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_site_rollup(_page_views(spark, tables_dir))


DAILY_SITE_ROLLUP_SQL = f"""
WITH b AS (SELECT {duck_view_day('page.date')} AS day, page.site AS site, page.type_of_page AS type_of_page
           FROM page_views)
SELECT day, site, type_of_page,
       CAST(grouping(day) + grouping(site) + grouping(type_of_page) AS INTEGER) AS grouping_level,
       count(*) AS views
FROM b WHERE day IS NOT NULL GROUP BY ROLLUP (day, site, type_of_page)
"""


def page_transition_counts(page_views: DataFrame) -> DataFrame:
    """Same-site navigation counts from referring page to viewed page."""
    return (
        page_views.where(
            (F.col("session.referrer.domain") == F.col("page.site")) & F.col("session.referrer.page").isNotNull()
        )
        .select(
            F.col("page.site").alias("site"),
            F.col("session.referrer.page").alias("from_path"),
            F.col("page.url").alias("to_path"),
        )
        .groupBy("site", "from_path", "to_path")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def run_page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_transition_counts(_page_views(spark, tables_dir))


PAGE_TRANSITION_COUNTS_SQL = """
SELECT page.site AS site, session.referrer.page AS from_path, page.url AS to_path, count(*) AS transitions
FROM page_views WHERE session.referrer.domain = page.site AND session.referrer.page IS NOT NULL GROUP BY 1, 2, 3
"""


def _leaves(schema: T.StructType, prefix: str = "") -> list[str]:
    """Paths of all fields that aren't records themselves."""
    out = []
    for f in schema.fields:
        path = f"{prefix}`{f.name}`"
        out += _leaves(f.dataType, path + ".") if isinstance(f.dataType, T.StructType) else [path]
    return out


def referrer_funnel(page_views: DataFrame) -> DataFrame:
    """Where visitors from each referring domain go next within their session.

    Every view but a session's last counts once, by its referring domain and page type
    and by the type of the view after it.  A resent row, equal in every field, is no
    view of its own.
    """
    everything = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(_leaves(page_views.schema))])
    views = page_views.select(
        F.col("session.session_id").alias("session_id"),
        view_instant(F.col("page.date")).alias("at"),
        F.col("session.referrer.domain").alias("referrer_domain"),
        F.col("page.type_of_page").alias("page_type"),
        # a digest of eight bytes, so that the shuffle doesn't carry whole rows; it only tells apart views of one session and instant
        F.xxhash64(F.to_json(everything, {"ignoreNullFields": "false"})).alias("row"),
    ).where(F.col("session_id").isNotNull() & F.col("at").isNotNull()).distinct()
    order = Window.partitionBy("session_id").orderBy("at", F.col("page_type").asc_nulls_first(), F.col("referrer_domain").asc_nulls_first())
    return (
        views.withColumn("next", F.lead(F.struct("page_type")).over(order)).where(F.col("next").isNotNull())
        .groupBy("referrer_domain", "page_type", F.col("next.page_type").alias("next_page_type"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def run_referrer_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrer_funnel(_page_views(spark, tables_dir))


REFERRER_FUNNEL_SQL = f"""
WITH d AS (
  SELECT DISTINCT page.Documentation, page.ECM, page.date AS date, page.language, page.product, page.product_category, page.site,
         page.title, page.type_of_page AS page_type, page.url, session.location.ip, session.platform.browser,
         session.platform.browser_version, session.platform.operating_system, session.referrer.domain AS referrer_domain,
         session.referrer.page AS from_page, session.session_end, session.session_id AS sid, session.session_start, visit.email, visit.visitor_id
  FROM page_views),
v AS (SELECT *, {duck_view_instant("date")} AS t FROM d),
n AS (SELECT *, lead(page_type) OVER w AS next_page_type, lead(1) OVER w AS has_next FROM v WHERE t IS NOT NULL AND sid IS NOT NULL
      WINDOW w AS (PARTITION BY sid ORDER BY t, page_type NULLS FIRST, referrer_domain NULLS FIRST))
SELECT referrer_domain, page_type, next_page_type, count(*) AS views FROM n WHERE has_next IS NOT NULL GROUP BY 1, 2, 3
"""


def date_parse_quality(page_views: DataFrame) -> DataFrame:
    """Per site: rows with an offset, without one, unusable, and null view-time text."""
    d = F.col("page.date")
    usable = view_instant(d).isNotNull()
    return (
        page_views.groupBy(F.col("page.site").alias("site"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(has_offset(d)).alias("with_offset"),
            F.count_if(usable & ~has_offset(d)).alias("without_offset"),
            F.count_if(d.isNotNull() & ~usable).alias("unusable"),
            F.count_if(d.isNull()).alias("null_dates"),
        )
    )


def run_date_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_parse_quality(_page_views(spark, tables_dir))


DATE_PARSE_QUALITY_SQL = f"""
SELECT page.site AS site, count(*) AS n_rows,
       count(*) FILTER (WHERE {duck_has_offset('page.date')}) AS with_offset,
       count(*) FILTER (WHERE {duck_view_instant('page.date')} IS NOT NULL AND NOT {duck_has_offset('page.date')}) AS without_offset,
       count(*) FILTER (WHERE page.date IS NOT NULL AND {duck_view_instant('page.date')} IS NULL) AS unusable,
       count(*) FILTER (WHERE page.date IS NULL) AS null_dates
FROM page_views GROUP BY 1
"""


def new_vs_returning_visitors(page_views: DataFrame) -> DataFrame:
    """Per day, visitors seen for the first time versus visitors returning from an earlier day.

    The window runs over distinct (visitor, day) pairs, so a visitor's partition
    holds at most one row per day however many views it logged.
    """
    active = (
        page_views.select(F.col("visit.visitor_id").alias("vid"), view_day("page.date").alias("day"))
        .where(F.col("vid").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    first = F.min("day").over(Window.partitionBy("vid"))
    return (
        active.withColumn("first_day", first)
        .groupBy("day")
        .agg(
            F.count_if(F.col("day") == F.col("first_day")).alias("new_visitors"),
            F.count_if(F.col("day") > F.col("first_day")).alias("returning_visitors"),
        )
    )


def run_new_vs_returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_vs_returning_visitors(_page_views(spark, tables_dir))


NEW_VS_RETURNING_VISITORS_SQL = f"""
WITH a AS (SELECT DISTINCT visit.visitor_id AS vid, {duck_view_day('page.date')} AS day FROM page_views
           WHERE visit.visitor_id IS NOT NULL AND {duck_view_day('page.date')} IS NOT NULL),
f AS (SELECT vid, min(day) AS first_day FROM a GROUP BY vid)
SELECT a.day, count(*) FILTER (WHERE a.day = f.first_day) AS new_visitors,
       count(*) FILTER (WHERE a.day > f.first_day) AS returning_visitors
FROM a JOIN f USING (vid) GROUP BY a.day
"""


# --- guide index lookups -------------------------------------------------------

def _page_counts(page_views: DataFrame) -> DataFrame:
    """Views per (site, path): the join input is one row per page, not per view."""
    return (
        page_views.select(F.col("page.site").alias("site"), F.col("page.url").alias("path"))
        .groupBy("site", "path")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def guide_catalog_views(page_views: DataFrame, guide_entries: DataFrame) -> DataFrame:
    """Views per software license, looking each viewed page up in the guide index."""
    entries = guide_entries.select("site", "path", "license")
    return (
        _page_counts(page_views)
        .join(entries, ["site", "path"], "inner")
        .groupBy("license")
        .agg(F.sum("n").alias("views"), F.count_distinct("site", "path").alias("pages"))
    )


def run_guide_catalog_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return guide_catalog_views(_page_views(spark, tables_dir), read_table(spark, tables_dir, "guide_entries"))


GUIDE_CATALOG_VIEWS_SQL = """
SELECT g.license, count(*) AS views, count(DISTINCT (g.site, g.path)) AS pages
FROM page_views p JOIN guide_entries g ON g.site = p.page.site AND g.path = p.page.url
GROUP BY g.license
"""


def stale_guide_entries(guide_entries: DataFrame, page_views: DataFrame) -> DataFrame:
    """Guide entries whose (site, path) no page view hit exactly."""
    seen = page_views.select(F.col("page.site").alias("site"), F.col("page.url").alias("path")).distinct()
    return guide_entries.join(seen, ["site", "path"], "left_anti").select("doc_id", "site", "path", "updated_ms")


def run_stale_guide_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_guide_entries(read_table(spark, tables_dir, "guide_entries"), _page_views(spark, tables_dir))


STALE_GUIDE_ENTRIES_SQL = """
SELECT doc_id, site, path, updated_ms FROM guide_entries g
WHERE NOT EXISTS (SELECT 1 FROM page_views p WHERE p.page.site = g.site AND p.page.url = g.path)
"""


# --- visitor sessions ------------------------------------------------------------

def visitor_sessions(page_views: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visitor activity sessions: maximal runs of views less than ``gap_seconds`` apart.

    Uses rows with a visitor id and a usable view time; repeated rows count.  The
    two-level sessionizer spreads a heavy visitor over day blocks.
    """
    from rivulet.operators.sessions import sessionize

    views = page_views.select(F.col("visit.visitor_id").alias("visitor_id"), view_instant("page.date").alias("t")).where(
        F.col("visitor_id").isNotNull()
    )
    return sessionize(views, "visitor_id", "t", gap_seconds)


def run_visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_sessions(_page_views(spark, tables_dir))


VISITOR_SESSIONS_SQL = f"""
WITH e AS (SELECT visit.visitor_id AS vid, {duck_view_instant('page.date')} AS t FROM page_views),
f AS (SELECT vid, t, CASE WHEN lag(t) OVER (PARTITION BY vid ORDER BY t) IS NULL
                            OR t - lag(t) OVER (PARTITION BY vid ORDER BY t) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WHERE vid IS NOT NULL AND t IS NOT NULL),
r AS (SELECT vid, t, sum(s) OVER (PARTITION BY vid ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT vid AS visitor_id, min(t) AS window_start, max(t) + INTERVAL 30 MINUTE AS window_end, count(*) AS views
FROM r GROUP BY vid, run
"""
