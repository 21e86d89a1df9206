"""SQL and row steps on one flow: input SQL, mid-flow SQL, drop and sort.

SQL runs through ``spark.sql`` over temporary views named after flows, so a
predicate or select list lands in the same Catalyst plan as the scan and is
pushed down to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table


def quote(name: str) -> str:
    """Backtick-quote a view or column name (names like ``event-2017.json`` need it)."""
    return "`" + name.replace("`", "``") + "`"


def input_sql(spark: SparkSession, flows: dict[str, DataFrame], name: str, query: str) -> DataFrame:
    """Replace input ``name`` by any Spark SQL query in which every given flow is a table."""
    for n, df in flows.items():
        df.createOrReplaceTempView(quote(n))
    return spark.sql(query)


def input_where(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows where the SQL predicate is true (it may use columns not selected later)."""
    return df.where(F.expr(predicate))


def input_select(spark: SparkSession, df: DataFrame, select_list: str, view: str = "__input") -> DataFrame:
    """Project by a SQL select list, which may hold expressions, aliases and ``DISTINCT``."""
    df.createOrReplaceTempView(quote(view))
    return spark.sql(f"SELECT {select_list} FROM {quote(view)}")


def apply_input_filter(
    spark: SparkSession, flows: dict[str, DataFrame], name: str, all: str | None = None,
    select: str | None = None, where: str | None = None,
) -> DataFrame:
    """Input SQL of one input: a full query wins; otherwise ``where`` then ``select``."""
    if all:
        return input_sql(spark, flows, name, all)
    df = flows[name]
    if where:
        df = input_where(df, where)
    if select:
        df = input_select(spark, df, select, view=f"__select_{name}")
    return df


def step_sql(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Mid-flow SQL over the current flow, visible under ``view``."""
    df.createOrReplaceTempView(quote(view))
    return spark.sql(query)


def drop_column(df: DataFrame, *columns: str) -> DataFrame:
    """Remove top-level columns; unknown or nested names change nothing."""
    return df.drop(*columns)


def order_by(df: DataFrame, column: str) -> DataFrame:
    """Global ascending sort on one column, nulls first (range-partitioned sort)."""
    if df.isStreaming:
        raise ValueError("orderBy needs a bounded flow")
    return df.orderBy(F.col(column).asc_nulls_first())


# --- entry points ---------------------------------------------------------------

INPUT_SELECT_LIST = "DISTINCT page.site AS site, page.type_of_page AS type_of_page"


def run_input_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (site, page type) pairs, projected on read by a select list."""
    return input_select(spark, read_table(spark, tables_dir, "page_views"), INPUT_SELECT_LIST, view="page_views")


INPUT_SELECT_SQL = "SELECT DISTINCT page.site AS site, page.type_of_page AS type_of_page FROM page_views"

PAGE_KEY_VIEWS_QUERY = (
    "SELECT page_key, count(*) AS views, count(DISTINCT session.session_id) AS sessions FROM v GROUP BY page_key"
)


def run_step_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and sessions per page key, by SQL over the result of an earlier step."""
    from rivulet.functions.columns import append_columns

    flow = append_columns(read_table(spark, tables_dir, "page_views"), "page.site", "page.url", "page_key")
    return step_sql(spark, flow, "v", PAGE_KEY_VIEWS_QUERY)


STEP_SQL_SQL = """
SELECT page.site || page.url AS page_key, count(*) AS views, count(DISTINCT session.session_id) AS sessions
FROM page_views GROUP BY 1
"""
