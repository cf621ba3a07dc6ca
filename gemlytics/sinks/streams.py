"""Starting a stream query on a built-in sink.

``console`` prints every micro-batch (for watching a job), ``memory`` keeps the
output in a driver-side table (for small interactive checks only), and file
formats (``parquet``, ``json``...) append to a folder with exactly-once
bookkeeping.  File sinks only support append mode; complete results go
through ``foreachBatch`` (see ``gemlytics.streaming.words``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def emit_stream(
    df: DataFrame,
    name: str,
    output_mode: str = "append",
    fmt: str = "console",
    options: dict | None = None,
    trigger: dict | None = None,
    checkpoint: str | None = None,
):
    """Start ``df`` as the named query writing to ``fmt``; returns the running query."""
    writer = df.writeStream.queryName(name).outputMode(output_mode).format(fmt).options(**(options or {}))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
