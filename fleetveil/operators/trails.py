"""Per-vehicle position trails and trace paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetveil.operators.sequence import HOUR_US, Scan, ordered_scan, time_bucket

_B = "_trail_bucket"


def trace_slice(readings: DataFrame, start: int = 1, size: int = 100,
                bucket_us: int = HOUR_US) -> DataFrame:
    """The block of each vehicle's trace from position ``start`` (1-based)
    of ``size`` readings, numbered in (ts, seq) order."""
    numbered = ordered_scan(readings.select("vehicle_id", "seq", "ts", "lat", "lon", "vel"),
                            ["vehicle_id"], ["ts", "seq"],
                            time_bucket(F.col("ts"), bucket_us), {"pos": Scan("count")})
    return (numbered.where((F.col("pos") >= start) & (F.col("pos") < start + size))
            .select("vehicle_id", "seq", "ts", F.col("pos").cast("bigint").alias("pos"),
                    "lat", "lon", "vel"))


def trajectory_trail(readings: DataFrame, max_points: int = 20,
                     bucket_us: int = HOUR_US) -> DataFrame:
    """The up to ``max_points`` positions before each reading, oldest first.

    Each (vehicle, hour) is windowed on its own; the last ``max_points``
    positions of every hour form a bounded summary that a small window
    over hours hands to the next hour's first rows, so a vehicle with a
    huge share of the data is still spread over many tasks.
    """
    pt = F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    df = readings.select("vehicle_id", "seq", "ts", "lat", "lon") \
        .withColumn(_B, time_bucket(F.col("ts"), bucket_us))
    w = Window.partitionBy("vehicle_id", _B).orderBy("ts", "seq")
    whole = Window.partitionBy("vehicle_id", _B)
    local = (df.withColumn("_local", F.collect_list(pt).over(w.rowsBetween(-max_points, -1)))
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_n", F.count(F.lit(1)).over(whole)))
    tail_item = F.when(F.col("_rn") > F.col("_n") - max_points,
                       F.struct("ts", "seq", F.col("lat").alias("lat"),
                                F.col("lon").alias("lon")))
    tails = (local.groupBy("vehicle_id", _B)
             .agg(F.array_sort(F.collect_list(tail_item)).alias("_tail")))
    wb = Window.partitionBy("vehicle_id").orderBy(_B).rowsBetween(-max_points, -1)
    carry = tails.select(
        "vehicle_id", _B,
        F.flatten(F.collect_list("_tail").over(wb)).alias("_before"))
    carry = carry.select(
        "vehicle_id", _B,
        F.transform(F.slice(F.col("_before"),
                            F.greatest(F.size("_before") - max_points + 1, F.lit(1)),
                            max_points),
                    lambda s: F.struct(s["lat"].alias("lat"), s["lon"].alias("lon")))
        .alias("_carry"))
    joined = local.join(carry, ["vehicle_id", _B], "inner")
    every = F.concat(F.coalesce(F.col("_carry"), F.array().cast(
        "array<struct<lat:double,lon:double>>")), F.col("_local"))
    trail = F.when(F.col("_rn") > max_points, F.col("_local")).otherwise(
        F.slice(every, F.greatest(F.size(every) - max_points + 1, F.lit(1)), max_points))
    return joined.select("vehicle_id", "seq", "ts", trail.alias("trail"))
