"""Command parsing, rejects, state history and the as-of state."""

from __future__ import annotations

import datetime as dt

from fleetveil.operators.policy import (attach_state, command_state_history,
                                        current_policy_state)
from fleetveil.sources.commands import parse_commands, rejected_commands
from fleetveil.sources.topics import owner_commands

CATALOG = [("SPEED", 0, "speed.suppress", "{}", None),
           ("SPEED", 1, "speed.bounded_walk", '{"lo": 75.0}', None),
           ("LOCATION", 0, "location.identity", "{}", None),
           ("LOCATION", 1, "location.grid_dummies", '{"k": 3}', None),
           ("IMAGE", 0, "image.identity", "{}", None),
           ("IMAGE", 1, "image.pixelate", '{"cells": 50}', None),
           ("IMAGE", 2, "image.blur", '{"kernel": 50}', None)]


def catalog(spark):
    return spark.createDataFrame(
        CATALOG, "kind string, policy_id int, technique string, params string, "
                 "description string")


def commands(spark, lines):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = [(7, i, t0 + dt.timedelta(seconds=i), t0 + dt.timedelta(seconds=i), line)
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "vehicle_id long, seq long, cmd_ts timestamp, "
                                       "msg_ts timestamp, line string")


def test_change_sets_location_camera_speed_in_that_order(spark):
    parsed = parse_commands(commands(spark, ["change,0,2,1"]), catalog(spark)).first()
    assert (parsed.location_id, parsed.image_id, parsed.speed_id) == (0, 2, 1)


def test_reject_reasons(spark):
    lines = [None, "SITUATION,camera", "change,1", "change,1,1,1 ", "situation",
             "situation,location", "situation, speed", "change,3,5,1", "noise",
             "change,1,1,1,extra", "situation,speed"]
    got = {r.seq: r.reason for r in rejected_commands(commands(spark, lines),
                                                      catalog(spark)).collect()}
    assert got == {0: "null_line", 1: "unknown_verb", 2: "bad_fields", 3: "bad_fields",
                   4: "bad_fields", 5: "unknown_target", 6: "unknown_target",
                   7: "unknown_id", 8: "unknown_verb"}
    ok = {r.seq for r in parse_commands(commands(spark, lines), catalog(spark)).collect()}
    assert ok == {7, 9, 10}


def test_unknown_id_leaves_that_field_unchanged(spark):
    hist = command_state_history(parse_commands(
        commands(spark, ["change,1,2,1", "change,3,5,0"]), catalog(spark)))
    rows = sorted(hist.collect(), key=lambda r: r.seq)
    assert (rows[1].location_id, rows[1].image_id, rows[1].speed_id) == (1, 2, 0)


def test_toggle_twice_returns_flag(spark):
    lines = ["situation,speed", "situation,speed", "situation,camera"]
    hist = command_state_history(parse_commands(commands(spark, lines), catalog(spark)))
    rows = sorted(hist.collect(), key=lambda r: r.seq)
    assert [(r.speed_on, r.camera_on) for r in rows] == [(False, True), (True, True),
                                                         (True, False)]


def test_repeated_delivery_flips_once(spark):
    df = commands(spark, ["situation,speed"])
    hist = command_state_history(parse_commands(df.unionByName(df), catalog(spark)))
    assert [r.speed_on for r in hist.collect()] == [False]


def test_rejected_lines_do_not_change_state(spark):
    lines = ["change,1,1,1", "situation,location", "change,1", "noise"]
    cmds = commands(spark, lines)
    state = current_policy_state(cmds, command_state_history(
        parse_commands(cmds, catalog(spark)))).first()
    assert (state.location_id, state.image_id, state.speed_id, state.speed_on,
            state.camera_on, state.commands) == (1, 1, 1, True, True, 1)


def test_state_asof_command_first_at_equal_time(spark):
    cmds = commands(spark, ["change,0,0,1", "situation,speed"])
    hist = command_state_history(parse_commands(cmds, catalog(spark)))
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    readings = spark.createDataFrame(
        [(7, 100, t0 - dt.timedelta(seconds=1)), (7, 101, t0), (7, 102, t0 + dt.timedelta(seconds=1)),
         (8, 1, t0)], "vehicle_id long, seq long, ts timestamp")
    got = {r.seq: (r.speed_id, r.speed_on)
           for r in attach_state(readings, hist, "ts", "seq").collect()}
    assert got == {100: (0, True), 101: (1, True), 102: (1, False), 1: (0, True)}


def test_topic_messages_are_read_as_commands(spark):
    sent = dt.datetime(2026, 3, 2, 8)
    topic = spark.createDataFrame(
        [(b"7", b"change,1,2,1", 4, sent), (b"console", b"change,0,0,0", 5, sent)],
        "key binary, value binary, offset long, timestamp timestamp")
    rows = parse_commands(owner_commands(topic), catalog(spark)).collect()
    assert [(r.vehicle_id, r.seq, r.cmd_ts, r.location_id, r.image_id) for r in rows] == [
        (7, 4, sent, 1, 2)]
