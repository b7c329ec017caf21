"""Late commands and guessable homes on small rows with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from fleetveil.operators import exposure
from fleetveil.operators.exposure import (home_inference_audit, late_command_exposure,
                                          late_commands)


def at(day: int, minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, 8, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_home_is_the_stop_with_most_neighbours(spark):
    home, work, shop = (48.0, 8.0), (48.1, 8.1), (48.2, 8.2)
    rows = [(1, 1, at(2, 0), home), (1, 2, at(2, 9), shop), (1, 3, at(2, 20), work),
            (1, 4, at(3, 0), (48.0005, 8.0)), (1, 5, at(3, 20), shop),
            (2, 1, at(2, 0), work),  # one row is both stops of its day
            (3, 1, at(2, 0), home)]  # no known home
    released = spark.createDataFrame(
        [(v, s, t, [place, shop]) for v, s, t, place in rows],
        "vehicle_id long, seq long, ts timestamp, location array<struct<lat:double,lon:double>>")
    homes = spark.createDataFrame([(1, 48.0, 8.001, None), (2, 48.0, 8.0, 0.01), (4, 0.0, 0.0, None)],
                                  "vehicle_id long, home_lat double, home_lon double, "
                                  "radius_deg double")
    got = {r.vehicle_id: r for r in home_inference_audit(released, homes).collect()}
    assert set(got) == {1, 2}
    assert (got[1].stops, got[1].support, got[1].guess_lat, got[1].found) == (4, 2, 48.0, True)
    assert (got[2].stops, got[2].support, got[2].guess_lat, got[2].found) == (2, 2, 48.1, False)


def test_late_changes_and_toggles(spark):
    commands = spark.createDataFrame([
        (1, 1, at(2, 0), at(2, 0), "change", 1, None),
        (1, 2, at(2, 10), at(2, 200), "change", 0, None),  # late by hours
        (1, 3, at(2, 11), at(2, 201), "change", 0, None),
        (2, 1, at(2, 0), at(2, 30), "situation", None, "camera"),
        (2, 2, at(2, 1), at(2, 30), "situation", None, "camera"),  # cancels the first
        (3, 1, at(2, 0), at(2, 30), "situation", None, "camera")],
        "vehicle_id long, seq long, cmd_ts timestamp, msg_ts timestamp, verb string, "
        "speed_id int, target string").selectExpr(
        "*", "cast(null as int) location_id", "cast(null as int) image_id")
    readings = spark.createDataFrame(
        [(v, m, at(2, m), at(2, m)) for v in (1, 2, 3) for m in (5, 10, 20, 30, 210)],
        "vehicle_id long, seq long, ts timestamp, msg_ts timestamp")
    got = {(r.vehicle_id, r.seq): r for r in late_command_exposure(readings, commands).collect()}
    assert set(got) == {(1, 10), (1, 20), (1, 30), (3, 5), (3, 10), (3, 20)}
    assert [got[1, m].late_commands for m in (10, 20, 30)] == [1, 2, 2]
    assert (got[1, 20].known_speed_policy, got[1, 20].due_speed_policy) == (1, 0)
    assert (got[3, 5].known_image_policy, got[3, 5].due_image_policy) == (1, 0)


def test_wrong_clocks_make_few_copies_and_lose_no_pair(spark):
    rng = np.random.default_rng(4)

    def times(n):
        """Made-up event and arrival times: seconds, days or thousands of years apart."""
        arrived = rng.integers(0, 40 * 86_400, n) + 1_772_438_400
        delay = (10 ** rng.uniform(0, 7, n)).astype(int)
        event = np.where(rng.integers(0, 9, n) == 0, rng.choice([0, 95_617_584_000], n), arrived - delay)
        return [(int(i), int(a), int(b)) for i, (a, b) in enumerate(zip(event, arrived))]

    def table(rows, event):
        return spark.createDataFrame(rows, "seq long, a long, b long").select(
            F.lit(1).alias("vehicle_id"), "seq", F.timestamp_seconds("a").alias(event),
            F.timestamp_seconds("b").alias("msg_ts"))

    readings, commands = times(300), times(200)
    r, c = table(readings, "ts"), table(commands, "cmd_ts").withColumn("number", F.col("seq"))
    got = sorted((x.seq, x.number) for x in late_commands(r, c).collect())
    assert got == [(i, j) for i, ts, at in readings for j, cmd, arrived in commands
                   if cmd <= ts and arrived > at]
    spans = exposure._spans(r, "r", "ts", "msg_ts")
    for level in range(7):
        most = exposure._pieces(spans, "r", level).groupBy("seq").count().agg(F.max("count")).first()[0]
        assert most <= 33
