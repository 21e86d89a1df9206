"""Search-index inputs, optionally narrowed by a request evaluated at the index.

The live connector receives the request unparsed (``es.query``), so the index
does the narrowing.  An exported index (rows with an ``index_name`` column, one
Parquet file or folder) is read instead when ``export_path`` is given; there the
request is a Spark SQL predicate, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks.search import connector_options

METADATA_COLUMNS = ("doc_id", "index_name")


def index_name(index: str) -> str:
    """``index/type`` addresses name the index first."""
    return index.split("/", 1)[0]


def read_search_index(
    spark: SparkSession,
    index: str,
    request: str | None = None,
    *,
    conf: dict | None = None,
    export_path: str | None = None,
    keep_metadata: bool = False,
) -> DataFrame:
    """Documents of an index as rows; ``doc_id`` and ``index_name`` are metadata."""
    if export_path:
        df = spark.read.parquet(export_path).where(F.col("index_name") == index_name(index))
        if request:
            df = df.where(F.expr(request))
    else:
        r = spark.read.format("es").options(**connector_options(conf))
        if request:
            r = r.option("es.query", request)
        if keep_metadata:
            r = r.option("es.read.metadata", "true")
        df = r.load(index)
    if not keep_metadata:
        df = df.drop(*[c for c in METADATA_COLUMNS if c in df.columns])
    return df
