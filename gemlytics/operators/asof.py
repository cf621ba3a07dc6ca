"""As-of join: for a moment of some key, the key's latest event up to then.

Sorting all events of a key in one task fails for a bot or a shared device that
sends a large part of them.  So each key's time is cut into chunks:

1. events and questions of the same key and second become one row, so a chunk
   has a bounded number of rows however many events a key has;
2. within a chunk, each question takes the latest event up to it;
3. a question before its chunk's first event takes the last event of the
   chunks before, from a table with one row per key and chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SECONDS = 3600


def latest_up_to(asked: DataFrame, events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``key, ts, event`` for every distinct ``key, ts`` of ``asked`` that has an event up to then.

    ``events`` has ``key, ts, event``; ``ts`` counts whole seconds, and of events in the same
    second the greatest ``event`` is the latest.  An event in the second asked for counts.
    Rows without a key or a time find nothing.
    """
    chunk = F.floor(F.col("ts") / F.lit(chunk_seconds)).alias("chunk")
    kind = events.schema["event"].dataType
    questions = asked.select("key", "ts", F.lit(None).cast(kind).alias("event"), F.lit(1).alias("asks"))
    seconds = (
        events.select("key", "ts", "event", F.lit(0).alias("asks")).union(questions)
        .where("key is not null and ts is not null")
        .groupBy("key", chunk, "ts").agg(F.max("event").alias("event"), F.max("asks").alias("asks"))
    )
    so_far = Window.partitionBy("key", "chunk").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = seconds.withColumn("event", F.last("event", ignorenulls=True).over(so_far))
    # The latest event of each chunk, moved on to the next chunk that has rows.
    ends = answered.groupBy("key", "chunk").agg(F.max(F.when(F.col("event").isNotNull(), F.struct("ts", "event"))).alias("end"))
    before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "chunk", F.last("end.event", ignorenulls=True).over(before).alias("carried")).where("carried is not null")
    return (
        answered.where("asks = 1").join(carried, ["key", "chunk"], "left")
        .select("key", "ts", F.coalesce("event", "carried").alias("event")).where("event is not null")
    )
