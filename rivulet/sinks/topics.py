"""Publishing rows to a topic, once (batch) or continuously (stream).

Rows must have a ``value`` column (and optionally ``key``); ``topic`` names the
target.  With ``export_dir`` the messages land as Parquet under
``<export_dir>/<topic>/`` instead, which is how jobs run without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.sources.topics import connector_options


def _shape(df: DataFrame, topic: str) -> DataFrame:
    cols = [F.col("key")] if "key" in df.columns else []
    return df.select(*cols, F.col("value"), F.lit(topic).alias("topic"))


def write_topic(df: DataFrame, topic: str, *, conf: dict | None = None, export_dir: str | None = None) -> None:
    """Publish a bounded flow once."""
    out = _shape(df, topic)
    if export_dir:
        out.write.mode("append").parquet(f"{export_dir.rstrip('/')}/{topic}")
    else:
        out.write.format("kafka").options(**connector_options(conf)).option("topic", topic).save()


def start_topic_stream(
    df: DataFrame,
    topic: str,
    checkpoint: str,
    *,
    conf: dict | None = None,
    export_dir: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
):
    """Publish a stream continuously; progress lives in ``checkpoint``."""
    out = _shape(df, topic)
    w = out.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if query_name:
        w = w.queryName(query_name)
    if export_dir:
        return w.format("parquet").option("path", f"{export_dir.rstrip('/')}/{topic}").start()
    return w.format("kafka").options(**connector_options(conf)).option("topic", topic).start()
