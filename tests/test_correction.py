"""Released speeds: corrected after late commands, and guessed from positions."""

from __future__ import annotations

import datetime as dt
import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from fleetveil import tables as T
from fleetveil.operators.exposure import speed_inference_audit
from fleetveil.plans import folder
from fleetveil.plans.correction import correct_release, late_release


@pytest.fixture(scope="module")
def corrected(spark, small, tmp_path_factory):
    tables = [T.read_table(spark, small, name)
              for name in (T.GPS_MESSAGES, T.USER_COMMANDS, T.TECHNIQUE_CATALOG)]
    late = late_release(spark, *tables, seed=5)
    path = f"{tmp_path_factory.mktemp('release')}/readings"
    changes = {(r.vehicle_id, r.seq): r for r in late.write(path).collect()}
    return late, path, changes


def by_key(rows):
    return {(r.vehicle_id, r.seq): r for r in rows.collect()}


def test_table_equals_the_release_with_all_commands(spark, small, corrected):
    late, path, changes = corrected
    want = folder.gps_release(spark, small, seed=5)
    got, first = spark.read.parquet(path).select(want.columns), by_key(late.first)
    assert by_key(got) == by_key(want) and got.count() == want.count()
    for key, row in by_key(want).items():
        if key in changes:
            assert (changes[key].first_vel, changes[key].due_vel) == (first[key].vel, row.vel)
            assert first[key].vel != row.vel
        else:
            assert first[key] == row
    assert correct_release(path, late.due).count() == 0


def test_reasons(spark, small, corrected):
    _, _, changes = corrected
    exposed = folder.late_command_exposure(spark, small).where("known_speed_policy <> due_speed_policy")
    outdated = {k: r for k, r in changes.items() if r.reason == "policy"}
    assert outdated and set(outdated) == set(by_key(exposed))
    for row in outdated.values():
        one, other = sorted((row.first_vel, row.due_vel), key=lambda v: v != 0.0)
        assert one == 0.0 and (other is None or 75 <= other <= 83)
    for row in changes.values():
        assert row.reason == "policy" or any(
            r.vehicle_id == row.vehicle_id and (r.ts, r.seq) < (row.ts, row.seq) for r in outdated.values())


def test_speeds_guessed_from_positions(spark):
    """Positions made up for the test: equal times, a gap, a missing speed and a lone row."""
    start = dt.datetime(2026, 3, 2, 23, 59, 58)
    seconds = [0, 1, 1, 1.5, 3.5, 6, 7, 7.5]
    rows = [(1, i, start + dt.timedelta(seconds=s), 48 + i * i / 1e5, 8 + i / 1e4, None if i == 6 else 40.0 * i)
            for i, s in enumerate(seconds)] + [(2, 0, start, 48.0, 8.0, 1.0)]
    table = spark.createDataFrame(rows, "vehicle_id long, seq long, ts timestamp, lat double, lon double, vel double")
    released = table.select("vehicle_id", "seq", "ts", F.array(F.struct("lat", "lon")).alias("location"))
    errors = []
    for _, i, ts, lat, lon, vel in rows[:-1]:
        earlier = [r for r in rows[:-1] if r[2] < ts]
        if earlier and vel is not None:
            _, _, before, lat0, lon0, _ = max(earlier, key=lambda r: (r[2], r[1]))
            gap = (ts - before).total_seconds()
            if gap <= 2:
                way = math.hypot(lat - lat0, (lon - lon0) * math.cos(math.radians(lat)))
                errors.append(abs(3.6 * 111_320 * way / gap - vel))
    (got,) = speed_inference_audit(released, table).collect()
    assert len(errors) == 5 and (got.vehicle_id, got.guesses) == (1, 5)
    assert got.found == sum(e < 5 for e in errors)
    assert got.median_error == pytest.approx(median(errors))
