"""Message topics as streams: subscription, sensor messages and commands.

Topics live in a message log on shared storage (``sources.message_log``).  With
the Kafka connector on the classpath a Kafka topic is read as a stream of
``key, value, offset, timestamp``.  Messages are keyed by vehicle, so a
vehicle's messages share a partition and their offsets count up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.functions.numeric import strict_long
from fleetveil.sources.message_log import follow


def topic_source(spark: SparkSession, topics: list[str] | str, log: str) -> DataFrame:
    """Subscribe to one or several topics of a message log (a folder)."""
    return follow(spark, log, [topics] if isinstance(topics, str) else topics)


def kafka_source(spark: SparkSession, topics: list[str] | str, options: dict[str, str]) -> DataFrame:
    """Subscribe to one or several Kafka topics (``kafka.bootstrap.servers`` and
    other reader options go in ``options``)."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    return spark.readStream.format("kafka").option("subscribe", names).options(**options).load()


def vehicle_messages(messages: DataFrame) -> DataFrame:
    """Topic messages as the jobs take them: vehicle_id, seq, msg_ts and value.

    A message whose key is no vehicle id is left out.
    """
    vehicle = strict_long(F.col("key").cast("string"))
    return messages.select(vehicle.alias("vehicle_id"), F.col("offset").alias("seq"),
                           F.col("timestamp").alias("msg_ts"), "value").where(
        "vehicle_id is not null")


def owner_commands(messages: DataFrame) -> DataFrame:
    """Topic messages as command lines, issued when they were sent."""
    return vehicle_messages(messages).select(
        "vehicle_id", "seq", F.col("msg_ts").alias("cmd_ts"), "msg_ts",
        F.col("value").cast("string").alias("line"))
