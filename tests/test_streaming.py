"""Streams equal their batch jobs, also when stopped and resumed."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from fleetveil import tables as T
from fleetveil.plans import folder
from fleetveil.session import stream_settings
from fleetveil.sources.commands import parse_commands
from fleetveil.sources.gps import parse_gps_readings


def keyset(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def end_marker(spark, root):
    # A made-up message far in the future, only to move the watermark past
    # the end of the recorded log; its vehicle id belongs to no vehicle.
    schema = T.read_table(spark, root, T.GPS_MESSAGES).schema
    line = ("4102444800.0,0,0" + ",0" * 28).encode()
    return spark.createDataFrame([(-1, 0, dt.datetime(2100, 1, 1), bytearray(line))], schema)


def test_stamped_lines_are_valid_timer_lines(spark, small):
    from fleetveil.operators.latency import classify_timer_lines

    lines = folder.stage_stamp(spark, small)
    log = lines.select(F.col("vehicle_id").alias("run_id"), "stream",
                       F.col("seq").cast("int").alias("line_no"), "line")
    checked = classify_timer_lines(log)
    assert checked.count() == folder.parse_gps_readings(spark, small).count()
    assert checked.where(~F.col("valid")).count() == 0


def test_streams_have_no_more_partitions_than_cores(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "200")
    try:
        with stream_settings(spark):
            assert int(spark.conf.get(name)) == min(200, spark.sparkContext.defaultParallelism)
        assert spark.conf.get(name) == "200"
    finally:
        spark.conf.set(name, before)
