"""Rules at the edges: odd numbers, damaged images, small catalogs, late copies.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from fleetveil import tables as T
from fleetveil.functions.numeric import finite_double, strict_int
from fleetveil.operators import catalog_dummies as cd
from fleetveil.operators import pixels as px
from fleetveil.plans import folder
from fleetveil.plans.fused_release import fused_release
from fleetveil.sources import drives


def test_numbers_with_a_line_break_are_no_numbers(spark):
    rows = spark.createDataFrame([("1",), ("1\n",)], "t string")
    got = rows.select(finite_double(F.col("t")), strict_int(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(1.0, 1), (None, None)]


def test_png_with_a_short_header_is_a_bad_frame():
    data = b"IHDR" + b"123"
    chunk = struct.pack(">I", 3) + data + struct.pack(">I", zlib.crc32(data))
    with pytest.raises(px.FrameError):
        px.decode_png(px.PNG_SIGNATURE + chunk)


def test_drive_samples_need_thirty_values(spark):
    line, names = " ".join(["1"] * 30), "\n".join(f"{n}: x" for n in drives.SAMPLE_FIELDS)
    files = [(1, "d/oxts/data/0000000001.txt", line), (1, "d/oxts/data/0000000002.txt", line + " 1"),
             (1, "d/oxts/data/99999999999999999999.txt", line), (1, "d/oxts/dataformat.txt", names),
             (1, "d/oxts/timestamps.txt", "2026-03-02 00:00:00.000000000\n" * 3)]
    table = spark.createDataFrame(files, "drive_id bigint, path string, content string")
    assert drives.drive_folder_ingest(table).count() == 1
    assert {r.reason for r in drives.drive_rejects(table).collect()} == {"incomplete_sample"}


def test_catalog_dummies_release_or_reject_every_reading(spark):
    sizes = {1: 1, 2: 2, 3: 3, 4: 40}
    places = spark.createDataFrame(
        [(100 * c + i, c, 49.0 + i / 100, 8.0, i) for c, n in sizes.items() for i in range(n)],
        "place_id bigint, catalog_id bigint, lat double, lon double, amount bigint")
    homes = spark.createDataFrame([(c, c) for c in sizes], "vehicle_id bigint, catalog_id bigint")
    readings = spark.createDataFrame([(v, s, 49.39, 8.0) for v in range(1, 6) for s in range(50)],
                                     "vehicle_id bigint, seq bigint, lat double, lon double")
    released = cd.catalog_dummies(readings, homes, places).cache()
    rejects = cd.catalog_rejects(readings, homes, places)
    assert {r.vehicle_id: r["count"] for r in released.groupBy("vehicle_id").count().collect()} == \
        {3: 50, 4: 50}
    assert {(r.vehicle_id, r.reason) for r in rejects.distinct().collect()} >= {
        (1, "small_catalog"), (2, "small_catalog"), (5, "no_catalog")} and rejects.count() == 150
    for r in released.where("vehicle_id = 4").collect():
        ids = [p.place_id for p in r.released]
        assert len(set(ids)) == 3 and 439 in ids and all(i < 415 for i in ids if i != 439)
    uses = cd.catalog_use_counts(places, released)
    assert uses.agg(F.sum("released")).first()[0] == 300


def test_fused_timer_lines_are_real_stamps(spark, small):
    job = fused_release(spark, *[T.read_table(spark, small, t) for t in (
        T.GPS_MESSAGES, T.CAMERA_FRAMES, T.USER_COMMANDS, T.TECHNIQUE_CATALOG, T.SCENE_CLASSES)])
    for line in job.timer_lines.limit(20).collect():
        stamps = [int(x) for x in line.line.split(",")]
        assert len(stamps) == 5 and stamps == sorted(stamps) and stamps[0] < stamps[-1]


def test_every_decodable_frame_gets_an_overlay(spark, small):
    decoded = folder.frames_decode(spark, small)
    overlaid = folder.frames_overlay(spark, small)
    assert overlaid.select("frame_id").distinct().count() == overlaid.count() == decoded.count()
