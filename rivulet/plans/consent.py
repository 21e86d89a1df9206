"""Removal of the page views of visitors who withdrew their consent to analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.messages import payload_text
from rivulet.functions.timeparse import view_instant
from rivulet.operators.joins import join_frequent
from rivulet.plans.clickstream import duck_view_instant
from rivulet.session import checkpoint_root, path_kind, run_dir
from rivulet.sources.tables import read_table
from rivulet.streaming import changelog

VIEWS_TOPIC = "page-views"
#: Refusing visitors up to which every task can hold all their ids.
FEW = 500_000


def _field(document: Column, path: str, kind: str) -> Column:
    """A field of a JSON document, or null if its value isn't of this kind."""
    field = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(field) == kind.upper(), F.try_variant_get(document, path, kind))


def _visitor(text: Column) -> Column:
    return F.when(text.rlike(r"^\s*\{"), _field(F.try_parse_json(text), "$.visit.visitor_id", "string"))


def latest_statements(lines: DataFrame) -> DataFrame:
    """``(visitor_id, at, refused)``: what each visitor last said; at the same instant a refusal wins."""
    document = F.try_parse_json("value")
    said = lines.select(
        _visitor(F.col("value")).alias("visitor_id"), view_instant(_field(document, "$.page.date", "string")).alias("at"),
        (~_field(document, "$.consent.analytics", "boolean")).alias("refused"))
    return _last(said.where("visitor_id is not null and at is not null and refused is not null"))


def _last(statements: DataFrame) -> DataFrame:
    return statements.groupBy("visitor_id").agg(F.max(F.struct("at", "refused")).alias("s")).select("visitor_id", "s.*")


def update_refusals(lines: DataFrame, refusals_dir: str) -> DataFrame:
    """Bring the list of refusals up to date; returns ``(visitor_id, refused_at)`` of those that stand.

    The list outlives the lines that it was read from, since those are removed too.  A
    visitor who consents again later is noted as such.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    statements, known = latest_statements(lines), None
    if path_kind(spark, refusals_dir):
        known = changelog.latest(spark, refusals_dir, ["visitor_id"], ["at", "refused"])
        statements = _last(statements.unionByName(known))
    statements = statements.checkpoint()
    changed = statements.where("refused")
    if known is not None:
        changed = changed.unionByName(statements.where("not refused").join(known, "visitor_id", "left_semi")).subtract(known)
    changed = changed.checkpoint()
    if not changed.isEmpty():
        changelog.changelog_writer(refusals_dir, ["visitor_id"])(changed, changelog.next_batch(spark, refusals_dir))
    return statements.where("refused").select("visitor_id", F.col("at").alias("refused_at"))


def _others(owned: DataFrame, ids: DataFrame, few: bool) -> DataFrame:
    """The rows of visitors outside ``ids`` and those of nobody.

    Rows are wide, and those of nobody or of one busy visitor can be most of a store, so
    they stay where they are.  Only with many ids are the other visitors' rows shuffled.
    """
    if few:
        return owned.join(F.broadcast(ids), "visitor_id", "left_anti")
    named = owned.where("visitor_id is not null")
    visitors = named.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("rows")).join(ids.withColumn("refused", F.lit(True)), "visitor_id", "left")
    kept = join_frequent(named, visitors, "visitor_id", "rows").where("refused is null")
    return owned.where("visitor_id is null").unionByName(kept.select(owned.columns))


def _purge(rows: DataFrame, visitor: Column, refusals: DataFrame, target: str) -> DataFrame:
    """Write the rows of all other visitors to ``target``; returns the removed rows, with ``visitor_id``."""
    owned = rows.select(F.struct("*").alias("row"), visitor.alias("visitor_id"))
    ids = refusals.select("visitor_id")
    few = ids.count() <= FEW
    _others(owned, ids, few).select("row.*").write.parquet(target)
    return owned.join(F.broadcast(ids) if few else ids, "visitor_id", "left_semi")


def purge_withdrawn_consent(page_views: DataFrame, messages: DataFrame, lines: DataFrame, refusals_dir: str, target: str) -> DataFrame:
    """Write the three stores anew under ``target`` without the views of visitors who refuse.

    Returns how many views each of them lost: logged rows, messages (redeliveries count
    once) and landed lines.  Everything else is written as it was.
    """
    refusals = update_refusals(lines, refusals_dir)
    in_topic = F.when(F.col("topic") == VIEWS_TOPIC, _visitor(payload_text("value")))
    removed = {
        "logged_views": _purge(page_views, F.col("visit.visitor_id"), refusals, f"{target}/page_views"),
        "topic_views": _purge(messages, in_topic, refusals, f"{target}/topic_messages").select("visitor_id", "row.partition", "row.offset").distinct(),
        "landed_views": _purge(lines, _visitor(F.col("value")), refusals, f"{target}/landing_lines"),
    }
    report = refusals
    for name, rows in removed.items():
        report = report.join(rows.groupBy("visitor_id").agg(F.count(F.lit(1)).alias(name)), "visitor_id", "left")
    return report.fillna(0, list(removed))


CONSENT_PURGE_SQL = f"""
WITH l AS (SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j FROM landing_lines),
s AS (SELECT CASE WHEN json_type(j, '$.visit.visitor_id') = 'VARCHAR' THEN j->>'$.visit.visitor_id' END AS id,
             CASE WHEN json_type(j, '$.page.date') = 'VARCHAR' THEN j->>'$.page.date' END AS date,
             CASE WHEN json_type(j, '$.consent.analytics') = 'BOOLEAN' THEN j->>'$.consent.analytics' = 'false' END AS refused FROM l),
t AS (SELECT id, {duck_view_instant('date')} AS said, refused FROM s WHERE id IS NOT NULL AND refused IS NOT NULL),
r AS (SELECT id, said FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY said DESC, refused DESC) AS n FROM t WHERE said IS NOT NULL) WHERE n = 1 AND refused),
m AS (SELECT DISTINCT "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM topic_messages WHERE topic = 'page-views'),
a AS (SELECT visit.visitor_id AS id, count(*) AS n FROM page_views GROUP BY 1),
b AS (SELECT j->>'$.visit.visitor_id' AS id, count(*) AS n FROM m WHERE json_type(j, '$.visit.visitor_id') = 'VARCHAR' GROUP BY 1),
c AS (SELECT id, count(*) AS n FROM s GROUP BY 1)
SELECT r.id AS visitor_id, r.said AS refused_at, coalesce(a.n, 0) AS logged_views, coalesce(b.n, 0) AS topic_views, coalesce(c.n, 0) AS landed_views
FROM r LEFT JOIN a ON a.id = r.id LEFT JOIN b ON b.id = r.id LEFT JOIN c ON c.id = r.id
"""


def run_consent_purge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge copies of all three stores; returns the report."""
    stores = [read_table(spark, tables_dir, t) for t in ("page_views", "topic_messages", "landing_lines")]
    return purge_withdrawn_consent(*stores, run_dir(spark) + "/refusals", run_dir(spark, "purged"))
