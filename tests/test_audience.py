from rivulet.plans import audience
from tests.oracle import assert_same

VIEW = "page struct<site:string,date:string>, session struct<session_id:string>, visit struct<visitor_id:string>"


def views(spark, rows):
    return spark.createDataFrame([((site, date), (session,), (visitor,)) for site, date, session, visitor in rows], VIEW)


def test_reports_match_sql(spark, tables):
    assert_same(audience.run_peak_concurrent_sessions(spark, tables), tables, audience.PEAK_CONCURRENT_SESSIONS_SQL)
    assert_same(audience.run_visitor_retention_cohorts(spark, tables), tables, audience.VISITOR_RETENTION_COHORTS_SQL)


def test_sessions_count_on_days_they_only_pass_through(spark):
    rows = [("s", "2026-03-01T23:00:00Z", "a", None), ("s", "2026-03-03T01:00:00Z", "a", None),
            ("s", "2026-03-01T23:30", "b", None), ("s", "2026-03-03 00:00:00", "b", None),
            ("s", "2026-03-03T02:00:00+01:00", "c", None), ("s", "2026-03-03T05:00Z", "d", None), ("s", "2026-03-03T05:00Z", "d", None),
            ("s", "soon", "e", None), (None, "2026-03-03T05:00Z", "f", None), ("s", None, "g", None)]
    got = [(str(r.day), r.peak_sessions, str(r.peak_at)) for r in audience.peak_concurrent_sessions(views(spark, rows)).orderBy("day").collect()]
    # no view on the 2nd; b is still open at midnight of the 3rd, and c only touches the end of a
    assert got == [("2026-03-01", 2, "2026-03-01 23:30:00"), ("2026-03-03", 2, "2026-03-03 00:00:00")]


def test_cohorts_follow_written_dates(spark):
    # Sunday evening at its own offset, though Monday elsewhere
    rows = [(None, "2026-03-01T23:30:00-05:00", None, "a"), (None, "2026-03-02T00:00:00Z", None, "a"), (None, "2026-03-16T10:00", None, "a"),
            (None, "2026-02-23T10:00", None, "b"), (None, "2026-02-23T10:00", None, "b"), (None, "2026-02-23T10:00", None, None)]
    got = sorted((str(r.cohort_week), r.weeks_later, r.visitors, r.retention_pct) for r in audience.visitor_retention_cohorts(views(spark, rows)).collect())
    assert got == [("2026-02-23", 0, 2, 100.0), ("2026-02-23", 1, 1, 50.0), ("2026-02-23", 3, 1, 50.0)]
