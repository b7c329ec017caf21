"""The message log: offsets without gaps, also after failures and stops.

All messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetveil import tables as T
from fleetveil.__main__ import main
from fleetveil.plans import folder
from fleetveil.sources.gps import parse_gps_readings
from fleetveil.sources.message_log import LogFolder, publish
from fleetveil.sources.topics import topic_source


def messages(spark, first, last):
    number = F.col("id")
    return spark.range(first, last).select(
        F.when(number % 3 == 0, "img").otherwise("gps").alias("topic"),
        F.when(number % 2 == 0, 1).otherwise(number % 9).cast("bigint").alias("vehicle_id"),
        number.alias("record_id"), F.timestamp_seconds(number).alias("msg_ts"),
        F.lit(None).cast("timestamp").alias("event_ts"),
        F.when(number % 5 > 0, F.encode(number.cast("string"), "utf-8")).alias("value"))


def read_new(spark, scratch, topics=()):
    """What a stream that stops and goes on has read so far."""
    (topic_source(spark, list(topics), f"{scratch}/log").writeStream.format("parquet")
     .option("path", f"{scratch}/read").option("checkpointLocation", f"{scratch}/place")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(f"{scratch}/read").collect()


def check(rows, expected):
    assert sorted((r.topic, r.vehicle_id, r.record_id, r.value) for r in rows) == \
        sorted((r.topic, r.vehicle_id, r.record_id, r.value) for r in expected)
    partitions = {}
    for r in sorted(rows, key=lambda r: r.offset):
        partitions.setdefault((r.topic, r.partition), []).append(r)
    for part in partitions.values():
        assert [r.offset for r in part] == list(range(len(part)))
        for vehicle in {r.vehicle_id for r in part}:
            times = [r.msg_ts for r in part if r.vehicle_id == vehicle]
            assert times == sorted(times)
    homes = {(r.vehicle_id, r.partition) for r in rows}
    assert len(homes) == len({vehicle for vehicle, _ in homes})


def by_text(rows):
    return rows.select("topic", "vehicle_id", "record_id", "value").collect()


def test_a_failed_write_leaves_no_trace(spark, scratch):
    log = f"{scratch}/log"
    publish(messages(spark, 0, 500), log, "a")
    broken = messages(spark, 500, 900).withColumn(
        "value", F.when(F.col("record_id") == 777, F.raise_error(F.lit("disk lost")).cast("binary"))
        .otherwise(F.col("value")))
    with pytest.raises(Exception, match="disk lost"):
        publish(broken, log, "b")
    check(read_new(spark, scratch), by_text(messages(spark, 0, 500)))
    for _ in range(2):  # the second time it is known
        publish(messages(spark, 500, 900), log, "b")
    check(read_new(spark, scratch), by_text(messages(spark, 0, 900)))
    assert LogFolder(log).last_commit() == 2


def test_followers_choose_topics(spark, scratch):
    publish(messages(spark, 0, 90), f"{scratch}/log")
    assert {r.topic for r in read_new(spark, scratch, ["img"])} == {"img"}


def folder_of(scratch, spark):
    """Empty camera and command tables below ``scratch``."""
    for name, schema in (("frames", "vehicle_id long, frame_id long, msg_ts timestamp, "
                                    "frame_ts timestamp, content binary"),
                         ("commands", "vehicle_id long, seq long, msg_ts timestamp, "
                                      "cmd_ts timestamp, line string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job, key", [("publish_readings", "drive_id"), ("publish_frames", "vehicle_id")])
def test_publishing_jobs_write_in_order(spark, small, scratch, job, key):
    assert main([job, small, scratch]) == 0
    want = {(r[key], r.msg_offset): r.value for r in getattr(folder, job)(spark, small).collect()}
    rows = read_new(spark, scratch)
    assert len(rows) == len(want)
    last = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        value = want[r.vehicle_id, r.record_id]
        assert r.value == (value.encode() if isinstance(value, str) else value)
        assert r.record_id == last.get(r.vehicle_id, -1) + 1
        last[r.vehicle_id] = r.record_id


def test_rejects_are_written_beside_the_result(spark, small, scratch):
    assert main(["command_state_history", small, scratch]) == 0
    for name in ("command_state_history", "rejected_commands"):
        assert spark.read.parquet(f"{scratch}/{name}").count() == getattr(folder, name)(spark, small).count()
