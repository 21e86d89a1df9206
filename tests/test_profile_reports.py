import pytest

from rivulet.plans import profiles as P
from tests.oracle import assert_same, duck

EXACT = [
    (P.run_account_plan_by_segment, P.ACCOUNT_PLAN_BY_SEGMENT_SQL),
    (P.run_visitor_activity_by_segment, P.VISITOR_ACTIVITY_BY_SEGMENT_SQL),
    (P.run_profile_coverage, P.PROFILE_COVERAGE_SQL),
    (P.run_unprofiled_visitor_views, P.UNPROFILED_VISITOR_VIEWS_SQL),
    (P.run_profile_conflicts, P.PROFILE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("run,sql", EXACT, ids=[r.__name__ for r, _ in EXACT])
def test_report_matches_reference_sql(spark, tables, run, sql):
    assert_same(run(spark, tables), tables, sql)


def test_order_by_column_sorts_nulls_first(spark, tables):
    rows = P.run_order_by_column(spark, tables).collect()
    values = [r.signup_date for r in rows]
    assert len(values) == duck(tables).execute("SELECT count(*) FROM visitor_profiles").fetchone()[0]
    nulls = [v is None for v in values]
    assert nulls == sorted(nulls, reverse=True)
    rest = [v for v in values if v is not None]
    assert rest == sorted(rest, key=lambda s: s.encode("utf-8"))
