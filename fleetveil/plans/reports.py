"""Reports over decisions and releases: audit, shares, noise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.functions.noise import beta_draw, beta_shape, noise_key
from fleetveil.functions.numeric import clamp, percent_label, round_half_ceiling
from fleetveil.operators.sequence import HOUR_US, Scan, ordered_scan, time_bucket

MAX_SPEED_KMH = 165.0


def beta_noise(readings: DataFrame, gamma: float = 10.0, seed: int = 0) -> DataFrame:
    """One repeatable Beta draw per reading with a non-null speed.

    The mode is the speed as a share of 165 km/h; the draw depends only on
    (seed, vehicle_id, seq).
    """
    mode = clamp(F.col("vel") / F.lit(MAX_SPEED_KMH), 0.0, 1.0)
    df = readings.where(F.col("vel").isNotNull()).select("vehicle_id", "seq",
                                                         mode.alias("mode"))
    alpha, beta = beta_shape(F.col("mode"), gamma)
    df = df.select("vehicle_id", "seq", "mode", alpha.alias("alpha"), beta.alias("beta"))
    key = noise_key(seed, F.col("vehicle_id"), F.col("seq"), F.lit("beta"))
    return df.withColumn("x", beta_draw(F.col("alpha"), F.col("beta"), key))


def policy_share_report(exposure: DataFrame) -> DataFrame:
    """Per vehicle, the share of readings released under the speed walk.

    ``walked_share`` rounds halves towards +infinity at 4 decimals;
    ``walked_label`` is the percentage with at most 2 decimals and ``\\%``.
    """
    sums = (exposure.groupBy("vehicle_id")
            .agg(F.sum("readings").alias("readings"), F.sum("speed_walked").alias("_w")))
    share = F.col("_w") / F.col("readings")
    return sums.select("vehicle_id", F.col("readings").cast("bigint").alias("readings"),
                       round_half_ceiling(share, 4).alias("walked_share"),
                       percent_label(share, 2).alias("walked_label"))


AUDIT_CHECKS = ["missing_rows", "extra_rows", "speed_not_suppressed",
                "speed_out_of_range", "speed_step_too_large", "location_changed",
                "bad_dummy_set"]


def release_audit(released: DataFrame, decided: DataFrame, lo: float = 75.0,
                  hi: float = 83.0, deviation: float = 2.5, walk_policy: int = 1,
                  bucket_us: int = HOUR_US) -> DataFrame:
    """Check a released GPS table against the readings and their decisions.

    ``decided`` holds the readings (with true lat/lon) and their policy
    ids.  Every check counts offending rows; a correct release has zero
    violations everywhere.
    """
    r = released.select("vehicle_id", "seq", F.col("vel").alias("_out_vel"),
                        F.col("location").alias("_loc"), F.lit(True).alias("_released"))
    d = decided.select("vehicle_id", "seq", "ts", "lat", "lon", "speed_policy",
                       "location_policy", F.lit(True).alias("_reading"))
    j = d.join(r, ["vehicle_id", "seq"], "full_outer")
    stepped = ordered_scan(
        j, ["vehicle_id"], ["ts", "seq"], time_bucket(F.col("ts"), bucket_us),
        {"_pv": Scan("prev", F.col("_out_vel")), "_pp": Scan("prev", F.col("speed_policy")),
         "_pt": Scan("prev", F.unix_micros(F.col("ts")))})
    vel, pol = F.col("_out_vel"), F.col("speed_policy")
    dt = (F.unix_micros(F.col("ts")) - F.col("_pt")) / F.lit(1e6)
    loc = F.col("_loc")
    first = F.get(loc, 0)
    exact = F.array(F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")))
    bad_set = ((F.size(loc) != 3) | (F.size(F.array_distinct(loc)) != 3)
               | (F.abs(first["lat"] - (F.col("lat") + F.lit(1e-4))) > F.lit(1e-9))
               | (F.abs(first["lon"] - (F.col("lon") - F.lit(4e-4))) > F.lit(1e-9)))
    reading = F.coalesce(F.col("_reading"), F.lit(False))
    flags = stepped.select(
        reading.alias("_is_reading"),
        (~reading).alias("extra_rows"),
        (reading & F.col("_released").isNull()).alias("missing_rows"),
        ((pol == 0) & ~vel.eqNullSafe(F.lit(0.0))).alias("speed_not_suppressed"),
        ((pol == walk_policy) & ((vel < lo) | (vel > hi))).alias("speed_out_of_range"),
        ((pol == walk_policy) & (F.col("_pp") == walk_policy) & vel.isNotNull()
         & F.col("_pv").isNotNull()
         & (F.abs(vel - F.col("_pv")) > F.lit(deviation) * dt + F.lit(1e-9))
         ).alias("speed_step_too_large"),
        ((F.col("location_policy") == 0) & F.col("_released")
         & ~F.coalesce(loc == exact, F.lit(False))).alias("location_changed"),
        ((F.col("location_policy") == 1) & F.col("_released")
         & F.coalesce(bad_set, F.lit(True))).alias("bad_dummy_set"))
    counts = flags.agg(F.count(F.when(F.col("_is_reading"), 1)).alias("rows"),
                       *[F.count(F.when(F.col(c), 1)).alias(c) for c in AUDIT_CHECKS])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"),
                                         F.col(c).cast("bigint").alias("violations"))
                                for c in AUDIT_CHECKS]))
    return counts.select(F.col("rows").cast("bigint").alias("rows"), stack.alias("c")) \
        .select("c.check_name", "rows", "c.violations")
