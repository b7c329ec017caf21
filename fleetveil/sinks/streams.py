"""Streaming sinks: console rows and stage-timer logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetveil.streaming.stamps import TIMERS, stage_stamp, timer_line


def console_sink(df: DataFrame) -> StreamingQuery:
    """Print every micro-batch in full (for watching a stream by hand)."""
    return (df.writeStream.format("console").option("truncate", False)
            .outputMode("append").start())


def timer_log_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Add a last stamp to each record and append its timer line to a text
    log; the checkpointed file sink writes each micro-batch once."""
    lines = stage_stamp(df).select(timer_line(F.col(TIMERS)).alias("value"))
    return (lines.writeStream.format("text").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append").start())
