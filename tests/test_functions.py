"""Column functions: rounding, labels, clamps, entropy, times, Beta shapes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fleetveil.functions import (beta_shape, clamp, entropy, epoch_to_timestamp,
                                 finite_double, parse_sensor_time, percent_label,
                                 round_half_ceiling, utc_day)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_round_half_ceiling(spark):
    assert one(spark, round_half_ceiling(F.lit(2.5), 0)) == 3.0
    assert one(spark, round_half_ceiling(F.lit(-2.5), 0)) == -2.0
    assert one(spark, round_half_ceiling(F.lit(0.12345), 4)) == 0.1235


def test_percent_label(spark):
    assert one(spark, percent_label(F.lit(0.5))) == "50\\%"
    assert one(spark, percent_label(F.lit(0.12345))) == "12.35\\%"
    assert one(spark, percent_label(F.lit(0.0))) == "0\\%"


def test_clamp_keeps_null_and_nan(spark):
    assert one(spark, clamp(F.lit(90.0), 75.0, 83.0)) == 83.0
    assert one(spark, clamp(F.lit(None).cast("double"), 75.0, 83.0)) is None
    assert math.isnan(one(spark, clamp(F.lit(float("nan")), 75.0, 83.0)))


def test_entropy_not_normalised(spark):
    assert one(spark, entropy(F.array(F.lit(0.5), F.lit(0.5)))) == 1.0
    assert one(spark, entropy(F.array(F.lit(0.25), F.lit(0.0)))) == 0.5


def test_beta_shape_modes():
    got = [beta_shape(m, 10) for m in (0.0, 0.25, 0.5, 1.0)]
    assert got == [(1.0, 10.0), (4.0, 10.0), (10.0, 10.0), (10.0, 1.0)]
    a, b = beta_shape(49 / 99, 10)
    assert abs(a - 9.82) < 0.01 and b == 10.0


def test_epoch_to_timestamp(spark):
    got = one(spark, epoch_to_timestamp(F.lit(1317042145.964389)))
    assert got == dt.datetime(2011, 9, 26, 13, 2, 25, 964389)
    got_ms = one(spark, epoch_to_timestamp(F.lit(1317042145.964389), unit="ms"))
    assert got_ms == dt.datetime(1970, 1, 16, 5, 50, 42, 145000)


def test_parse_sensor_time_cuts_nanoseconds(spark):
    got = one(spark, parse_sensor_time(F.lit("2026-03-10 11:07:32.836184327")))
    assert got == dt.datetime(2026, 3, 10, 11, 7, 32, 836184)


def test_finite_double_rejects_text_and_infinity(spark):
    vals = ["1.5", "-2e3", ".5", "+7.", "nan", "N/A", "", "1e999", "0x10", "inf"]
    rows = spark.createDataFrame([(v,) for v in vals], "t string") \
        .select(finite_double(F.col("t")).alias("v")).collect()
    assert [r["v"] for r in rows] == [1.5, -2000.0, 0.5, 7.0, None, None, None, None, None,
                                      None]


def test_utc_day(spark):
    ts = F.lit(dt.datetime(2026, 3, 2, 23, 59, 59)).cast("timestamp")
    assert one(spark, utc_day(ts)) == dt.date(2026, 3, 2)


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    from fleetveil.operators.latency import exact_percentiles

    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.integers(0, 50, 3000), rng.normal(100, 30, 2000).round(1),
                           np.full(500, 42.0), rng.normal(60, 20, 4000).round(2)])
    rows = [(int(i % 3), float(v)) for i, v in enumerate(vals)] + [(7, 5.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.p50, r.p95) for r in exact_percentiles(
        df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, accuracy=50).collect()}
    for g in (0, 1, 2, 7):
        x = np.array([v for k, v in rows if k == g])
        assert abs(got[g][0] - np.quantile(x, 0.5)) < 1e-9
        assert abs(got[g][1] - np.quantile(x, 0.95)) < 1e-9
