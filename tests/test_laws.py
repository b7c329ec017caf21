"""Laws the jobs must keep on the real tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetveil import tables as T
from fleetveil.operators import pixels as px
from fleetveil.operators.location import rank_probabilities
from fleetveil.plans import folder
from fleetveil.sinks.publish import trace_messages
from fleetveil.sources import drives
from fleetveil.sources.gps import parse_gps_readings


def test_release_audit_has_no_violations(spark, small):
    rows = folder.release_audit(spark, small).collect()
    assert {r.check_name for r in rows} >= {"missing_rows", "bad_dummy_set"}
    assert all(r.violations == 0 for r in rows), [(r.check_name, r.violations) for r in rows]


def test_beta_noise_moments(spark, medium):
    df = folder.beta_noise(spark, medium)
    a, b = F.col("alpha"), F.col("beta")
    mean = a / (a + b)
    var = a * b / ((a + b) * (a + b) * (a + b + 1))
    m = df.agg(F.avg(F.col("x") - mean).alias("d"),
               F.avg((F.col("x") - mean) * (F.col("x") - mean) / var).alias("r")).first()
    assert abs(m.d) < 0.005 and abs(m.r - 1) < 0.05
    assert df.where((F.col("x") < 0) | (F.col("x") > 1)).count() == 0


def test_dummy_trial_inclusion_shares(spark, medium):
    trials = folder.dummy_trials(spark, medium)
    n = trials.count()
    shares = {r.e: r.c / n for r in trials.select(F.explode("ranks").alias("e"))
              .groupBy("e").agg(F.count("*").alias("c")).collect()}
    p = {r.e: r.prob for r in rank_probabilities(spark).where("r = 49").collect()}
    for e in (40, 48, 50, 55, 60):
        want = p[e] + sum(ps * p[e] / (1 - ps) for s, ps in p.items() if s != e)
        assert abs(shares.get(e, 0.0) - want) <= 0.01


def test_true_point_position_is_uniform(spark, medium):
    df = folder.location_dummies_true_anchor(spark, medium)
    r = parse_gps_readings(T.read_table(spark, medium, T.GPS_MESSAGES))
    j = df.join(r.select("vehicle_id", "seq", "lat", "lon"), ["vehicle_id", "seq"])
    pos = j.select(F.array_position(
        F.transform("location", lambda p: (p["lat"] == F.col("lat")) & (p["lon"] == F.col("lon"))),
        F.lit(True)).alias("p"))
    n = pos.count()
    counts = {r.p: r.c for r in pos.groupBy("p").agg(F.count("*").alias("c")).collect()}
    assert set(counts) == {1, 2, 3}
    assert all(abs(c / n - 1 / 3) <= 0.02 for c in counts.values())


def test_published_trace_parses_back(spark, small):
    trace = drives.drive_folder_ingest(T.read_table(spark, small, T.DRIVE_FILES))
    msgs = trace_messages(trace)
    as_log = msgs.select(F.col("drive_id").alias("vehicle_id"), F.col("msg_offset").alias("seq"),
                         F.current_timestamp().alias("msg_ts"),
                         F.col("value").cast("binary").alias("value"))
    back = {(r.vehicle_id, r.seq): r for r in parse_gps_readings(as_log).collect()}
    numbered = trace.withColumn("seq", F.row_number().over(
        Window.partitionBy("drive_id").orderBy("sample_no")) - 1).collect()
    assert msgs.select("drive_id", "msg_offset").distinct().count() == len(numbered)
    checked = 0
    for r in numbered:
        got = back.get((r.drive_id, r.seq))
        if r.lat is None or r.lon is None:
            assert got is None
            continue
        assert got is not None
        assert (got.lat, got.lon, got.altitude, got.vel, got.acc_x, got.acc_y) == \
            (r.lat, r.lon, r.alt, r.vf, r.ax, r.ay)
        assert got.ts == r.ts
        checked += 1
    assert checked > 0


def test_drive_ingest_pairs_samples_with_timestamps(spark, small):
    files = T.read_table(spark, small, T.DRIVE_FILES)
    trace = drives.drive_folder_ingest(files)
    rejects = drives.drive_rejects(files)
    assert trace.count() + rejects.count() == drives.drive_samples(files).count()
    raw = {(r.drive_id, r.path): r.content for r in files.collect()}
    drive = trace.select("drive_id").first().drive_id
    stamps = next(c for (d, p), c in raw.items() if d == drive and p.endswith("timestamps.txt"))
    lines = [x for x in stamps.split("\n") if x.strip()]
    rows = trace.where(F.col("drive_id") == drive).orderBy("sample_no").collect()
    epoch = dt.datetime(1970, 1, 1)
    for k, r in enumerate(rows):
        assert r.ts.strftime("%Y-%m-%d %H:%M:%S.%f") == lines[k][:26]
        assert r.timestamp == ((r.ts - epoch) // dt.timedelta(microseconds=1)) / 1e6


def test_encoded_frames_decode_to_their_pixels(spark, small):
    decoded = folder.frames_decode(spark, small)
    encoded = folder.frames_encode(spark, small)
    j = decoded.join(encoded, "frame_id").limit(50).collect()
    for r in j:
        img = np.frombuffer(r.data, dtype=np.uint8).reshape(r.height, r.width, 3)
        assert np.array_equal(px.decode_png(r.content), img)


def test_frame_rejects_cover_every_problem(spark, small):
    rejects = folder.rejected_frames(spark, small)
    reasons = {r.reason for r in rejects.collect()}
    assert reasons <= {"null_content", "no_frame_ts", "undecodable", "no_class_map",
                       "bad_class_map", "unknown_class"}
    released = folder.frame_release(spark, small)
    assert released.join(rejects, "frame_id", "inner").where(
        F.col("reason") != "no_frame_ts").count() == 0


def test_switch_log_is_partitioned_by_kind(spark, small, scratch):
    from fleetveil.plans.gps_release import gps_release
    job = gps_release(spark, T.read_table(spark, small, T.GPS_MESSAGES),
                      T.read_table(spark, small, T.USER_COMMANDS),
                      T.read_table(spark, small, T.TECHNIQUE_CATALOG), seed=1)
    job.write(scratch)
    kinds = {r.kind for r in spark.read.parquet(f"{scratch}/policy_switch_log")
             .select("kind").distinct().collect()}
    assert kinds <= {"SPEED", "LOCATION", "IMAGE"} and kinds
    assert spark.read.parquet(f"{scratch}/released_readings").count() == \
        folder.parse_gps_readings(spark, small).count()


def test_trace_csv_export_round_trip(spark, small, scratch):
    from fleetveil.sources.files import export_trace_csv, read_trace_csv

    trace = drives.drive_folder_ingest(T.read_table(spark, small, T.DRIVE_FILES))
    body = trace.drop("drive_id", "sample_no", "ts")
    export_trace_csv(body, f"{scratch}/trace.csv")
    back = read_trace_csv(spark, f"{scratch}/trace.csv")
    assert back.columns[0] == "timestamp"
    assert back.subtract(body.select(*back.columns)).count() == 0
    assert back.count() == body.count()
    export_trace_csv(body.limit(1), f"{scratch}/trace.csv")
    assert read_trace_csv(spark, f"{scratch}/trace.csv").count() == body.count()
