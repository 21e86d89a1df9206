"""File outputs: JSON Lines or Parquet, batch or streaming.

Batch writes refuse to overwrite an existing folder.  A streaming flow is
written with ``writeStream`` and a checkpoint, so a restarted job resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.functions.messages import strip_envelope


def write_files(df: DataFrame, path: str, fmt: str = "json", *, mode: str = "errorifexists",
                checkpoint: str | None = None, trigger: dict | None = None):
    """Write a flow (without its envelope) as ``fmt`` files under ``path``."""
    out = strip_envelope(df)
    if out.isStreaming:
        if checkpoint is None:
            raise ValueError(f"a streaming file output at {path} needs a checkpoint")
        return (
            out.writeStream.format(fmt)
            .option("path", path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    w = out.write.mode(mode)
    if fmt == "csv":
        w = w.option("header", "true")
    w.format(fmt).save(path)
    return None
