"""Which messages a stream has counted, at one bit per message.

Redelivered messages may come in any later batch.  Each stretch of 32,768 offsets of a
topic partition has one bitmap of the offsets seen so far, kept as a changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root, path_kind
from rivulet.streaming import changelog

STRETCH = ["partition", "stretch"]


def unseen(events: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The events of a micro-batch whose (partition, offset) no earlier batch had, each once; the log at ``path`` takes note of them."""
    spark = events.sparkSession
    checkpoint_root(spark)
    place = F.col("offset") + 1
    events = events.dropDuplicates(["partition", "offset"]).withColumns({"stretch": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
    seen = changelog.latest(spark, path, STRETCH, ["seen"], before=batch_id) if path_kind(spark, path) else None
    if seen is not None:
        is_set = F.expr("shiftright(cast(conv(hex(substring(seen, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) & 1") == 1
        events = events.join(seen, STRETCH, "left").where(~F.coalesce(is_set, F.lit(False))).drop("seen")
    fresh = events.checkpoint()
    marks = fresh.groupBy(*STRETCH).agg(F.bitmap_construct_agg("bit").alias("seen"))
    if seen is not None:
        touched = seen.join(marks.select(*STRETCH), STRETCH, "left_semi")
        marks = marks.unionByName(touched).groupBy(*STRETCH).agg(F.bitmap_or_agg("seen").alias("seen"))
    changelog.changelog_writer(path, STRETCH)(marks, batch_id)
    return fresh.drop("stretch", "bit")
