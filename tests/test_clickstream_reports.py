import pytest

from rivulet.plans import clickstream as C
from tests.oracle import assert_same, duck

EXACT = [
    (C.run_session_bounce_rate, C.SESSION_BOUNCE_RATE_SQL),
    (C.run_session_summary, C.SESSION_SUMMARY_SQL),
    (C.run_session_page_sequence, C.SESSION_PAGE_SEQUENCE_SQL),
    (C.run_platform_share, C.PLATFORM_SHARE_SQL),
    (C.run_referrer_domain_traffic, C.REFERRER_DOMAIN_TRAFFIC_SQL),
    (C.run_top_pages_per_site, C.TOP_PAGES_PER_SITE_SQL),
    (C.run_product_language_views, C.PRODUCT_LANGUAGE_VIEWS_SQL),
    (C.run_daily_site_rollup, C.DAILY_SITE_ROLLUP_SQL),
    (C.run_page_transition_counts, C.PAGE_TRANSITION_COUNTS_SQL),
    (C.run_referrer_funnel, C.REFERRER_FUNNEL_SQL),
    (C.run_date_parse_quality, C.DATE_PARSE_QUALITY_SQL),
    (C.run_new_vs_returning_visitors, C.NEW_VS_RETURNING_VISITORS_SQL),
    (C.run_guide_catalog_views, C.GUIDE_CATALOG_VIEWS_SQL),
    (C.run_stale_guide_entries, C.STALE_GUIDE_ENTRIES_SQL),
    (C.run_visitor_sessions, C.VISITOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("run,sql", EXACT, ids=[r.__name__ for r, _ in EXACT])
def test_report_matches_reference_sql(spark, tables, run, sql):
    assert_same(run(spark, tables), tables, sql)


def test_referrer_funnel_counts_resent_rows_once_by_short_digests(spark):
    schema = ("page struct<date: string, type_of_page: string, title: string, site: string>, "
              "session struct<session_id: string, referrer: struct<domain: string, page: string>>")

    def view(sid, minute, kind, domain="a.example", title=None, site=None):
        return (f"2024-05-01T10:{minute:02}:00Z", kind, title, site), (sid, (domain, None) if domain else None)

    rows = [
        view("s", 1, "home"), view("s", 1, "home"), view("s", 1, "home"),
        view("s", 2, None, None, title="x"), view("s", 2, None, None, site="x"),  # alike but for the field that is null
        view("s", 3, "end"), view("s", 3, "end"),
        view(None, 4, "home"), view(None, 5, "home"), view("alone", 6, "home"), view("alone", 6, "home"),
        (("no time", "home", None, None), ("s", None)), ((None, "home", None, None), ("s", None)),
        ((view("s", 2, None, None, title="x")[0]), ("s", (None, None))),  # a null record equals one of nulls
    ]
    got = C.referrer_funnel(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in got.collect()} == {("a.example", "home", None, 1), (None, None, None, 1), (None, None, "end", 1)}
    assert C.referrer_funnel(spark.createDataFrame([], schema)).count() == 0
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "xxhash64(" in plan  # long digests would make up most of the shuffle


@pytest.mark.parametrize(
    "run,sql,col",
    [
        (C.run_approx_daily_visitors, C.APPROX_DAILY_VISITORS_EXACT_SQL, "visitors_estimate"),
        (C.run_approx_product_reach, C.APPROX_PRODUCT_REACH_EXACT_SQL, "sessions_estimate"),
    ],
)
def test_approximate_counts_within_five_percent(spark, tables, run, sql, col):
    got = {r[0]: r[1] for r in run(spark, tables).collect()}
    want = dict(duck(tables).execute(sql).fetchall())
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_session_length_quantiles_within_rank_tolerance(spark, tables):
    got = {r.site: r for r in C.run_approx_session_length_quantiles(spark, tables).collect()}
    con = duck(tables)
    per_site = con.execute(
        "SELECT site, list(n ORDER BY n) FROM (SELECT page.site AS site, session.session_id AS sid, count(*) AS n "
        "FROM page_views WHERE session.session_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1"
    ).fetchall()
    import math
    for site, values in per_site:
        c = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = max(1, math.ceil(q * c))
            tol = max(1, int(0.01 * c))
            window = values[max(0, exact - 1 - tol): exact + tol]
            assert getattr(got[site], name) in window


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approximate_daily_visitors_other_scales(spark, data_root, scale):
    import os
    d = os.path.join(data_root, scale)
    got = {r[0]: r[1] for r in C.run_approx_daily_visitors(spark, d).collect()}
    want = dict(duck(d).execute(C.APPROX_DAILY_VISITORS_EXACT_SQL).fetchall())
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)
