"""Publish traces and frames as ordered messages.

A message row is ``(key, msg_offset, msg_key, value)``.  In a message log each
key's messages share a partition and stand in offset order; long ones are
written by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.operators.sequence import Scan, ordered_scan
from fleetveil.sources.gps import TRACE_FIELDS
from fleetveil.sources.message_log import publish


def trace_messages(trace: DataFrame) -> DataFrame:
    """One comma-separated message per sample of a drive trace.

    The 31 fields go in trace order; a null field is an empty field, so
    later fields never shift (``concat_ws`` alone would drop nulls).
    Doubles are written in their shortest exact form and read back to the
    same value.  Offsets count each drive's samples from 0.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TRACE_FIELDS]
    numbered = ordered_scan(trace, ["drive_id"], ["sample_no"],
                            F.floor(F.col("sample_no") / F.lit(100_000)),
                            {"_n": Scan("count")})
    return numbered.select("drive_id", (F.col("_n") - 1).cast("bigint").alias("msg_offset"),
                           F.lit(None).cast("binary").alias("msg_key"),
                           F.concat_ws(",", *fields).alias("value"))


def frame_messages(scanned: DataFrame) -> DataFrame:
    """One binary message per frame, offsets in capture order from 0."""
    return scanned.select("vehicle_id", (F.col("order_no") - 1).alias("msg_offset"),
                          "frame_id", F.lit(None).cast("binary").alias("msg_key"),
                          F.col("content").alias("value"))


def append_to_log(messages: DataFrame, key: str, topic: str, log: str) -> None:
    """Append messages to a topic of a message log, each key's in offset order."""
    nothing = F.lit(None).cast("timestamp")
    publish(messages.select(F.lit(topic).alias("topic"), F.col(key).alias("vehicle_id"),
                            F.col("msg_offset").alias("record_id"), nothing.alias("msg_ts"),
                            nothing.alias("event_ts"), F.col("value").cast("binary").alias("value")),
            log, order="vehicle_id")


def send_to_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Send messages to a Kafka topic (needs the Kafka connector on the
    classpath); ``msg_key`` and ``value`` become the record key and value."""
    (messages.select(F.col("msg_key").alias("key"), F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
