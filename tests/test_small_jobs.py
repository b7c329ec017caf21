"""Small helpers and sinks.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetveil import tables as T
from fleetveil.operators import pixels as px
from fleetveil.operators import policy
from fleetveil.operators.frames import masked_technique
from fleetveil.plans import folder
from fleetveil.sinks.streams import console_sink, timer_log_sink
from fleetveil.sources.catalog import policy_catalog
from fleetveil.sources.message_log import publish

CATALOG = "kind string, policy_id long, technique string, params string"


def test_catalog_arguments_and_unknown_kinds(spark):
    rows = [("SPEED", 1, "walk", '{"lo": 75.0, "name": "x"}'), ("IMAGE", 0, "pass", None)]
    got = {r.kind: (r.policy_id, r.technique, r.params)
           for r in policy_catalog(spark.createDataFrame(rows * 2, CATALOG)).collect()}
    assert got == {"SPEED": (1, "walk", {"lo": "75.0", "name": "x"}), "IMAGE": (0, "pass", {})}
    with pytest.raises(Exception, match="unknown technique kind: SOUND"):
        policy_catalog(spark.createDataFrame([("SOUND", 0, "x", "{}")], CATALOG)).collect()


def test_positions_and_policies_of_a_record(spark):
    row = spark.createDataFrame([([(1.0, 2.0), (3.0, 4.0)],)], "places array<struct<lat:double,lon:double>>")
    place = F.col("places")
    got = row.select(policy.first_position(place), policy.with_position(place, lat=F.lit(9.0)),
                     policy.with_position(place, lon=F.lit(8.0)),
                     policy.policy_map(F.lit(1), F.lit(0), F.lit(2))).first()
    assert tuple(got[0]) == (1, 2) and [tuple(p) for p in got[1]] == [(9, 2)]
    assert [tuple(p) for p in got[2]] == [(1, 8)] and got[3] == {"SPEED": 1, "LOCATION": 0, "IMAGE": 2}


def test_blackout_of_hidden_scenery(spark):
    img = np.arange(1, 25, dtype=np.uint8).reshape(2, 4, 3)
    frames = spark.createDataFrame([(1, 4, 2, bytearray(px.encode_png(img)), bytearray([0, 1] * 4))],
                                   "frame_id long, width int, height int, content binary, class_map binary")
    scenes = spark.createDataFrame([(0, 9), (1, 0)], "class_id int, priority int")
    got = np.frombuffer(masked_technique(frames, scenes, "blackout").first().data, np.uint8).reshape(2, 4, 3)
    assert not got[:, 1::2].any() and np.array_equal(got[:, ::2], img[:, ::2])


def test_console_and_timer_log(spark, scratch):
    start = dt.datetime(2026, 3, 2)
    rows = spark.createDataFrame([(i, start, [5, 6]) for i in range(3)], "seq long, ts timestamp, timers array<long>")
    rows.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
    sinks = [console_sink(stream), timer_log_sink(stream, f"{scratch}/timers", f"{scratch}/place")]
    for query in sinks:
        query.processAllAvailable()
        query.stop()
    assert sum(p["numInputRows"] for p in sinks[0].recentProgress) == 3
    lines = [r.value.split(",") for r in spark.read.text(f"{scratch}/timers").collect()]
    assert [line[:2] for line in lines] == [["5", "6"]] * 3 and all(int(line[2]) > 10 ** 18 for line in lines)
