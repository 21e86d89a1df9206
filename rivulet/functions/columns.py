"""Column steps: concatenate, split, parse dates, stamp processing time, add ids.

Input column arguments may be dotted paths into structs; output names are
literal top-level names and replace an existing column of that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_path(name: str) -> Column:
    """A column by dotted path; each part is quoted, so odd names such as
    ``event-2017.json`` or ``page.site-page.url`` parts work."""
    return F.col(".".join(f"`{p}`" for p in name.split(".")))


def append_columns(df: DataFrame, a: str, b: str, out: str | None = None) -> DataFrame:
    """``out = a || b`` with no separator; null when either side is null.

    Numbers become their text; two arrays concatenate.  ``out`` defaults to ``a-b``.
    """
    return df.withColumn(out or f"{a}-{b}", F.concat(col_path(a), col_path(b)))


def split_column(df: DataFrame, source: str, out: str, pattern: str) -> DataFrame:
    """Split on a Java regular expression into ``array<string>``; trailing empty items stay."""
    return df.withColumn(out, F.split(col_path(source), pattern, -1))


def string_to_date(df: DataFrame, source: str, out: str, zone: str = "+01:00") -> DataFrame:
    """Parse text to a timestamp (honouring any offset in it), then shift to a fixed zone.

    Offset-less text is read in the session time zone.  The shift is a fixed
    offset with no daylight saving.  Unparsable text gives null.
    """
    ts = col_path(source).cast("string").try_cast("timestamp")
    return df.withColumn(out, F.from_utc_timestamp(ts, zone))


def add_timestamp(df: DataFrame, out: str, pretty: bool = False) -> DataFrame:
    """Processing time: one value per query (or micro-batch), not per row.

    ``pretty`` gives text ``yyyy-MM-dd HH:mm:ss`` instead of a timestamp.
    """
    now = F.current_timestamp()
    return df.withColumn(out, F.date_format(now, "yyyy-MM-dd HH:mm:ss") if pretty else now)


def add_uid(df: DataFrame, out: str) -> DataFrame:
    """A unique 64-bit id per row; not consecutive, and dependent on partitioning.

    Ids are re-evaluated by each action, so a flow written to several sinks should
    be persisted or checkpointed first when the ids must agree across them.
    """
    if df.isStreaming:
        raise ValueError("addUID needs a bounded flow")
    return df.withColumn(out, F.monotonically_increasing_id())
