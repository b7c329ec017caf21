"""Switch logs and timelines derived from decisions and command states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.functions.timefmt import utc_day
from fleetveil.operators.policy import DAY_US
from fleetveil.operators.sequence import HOUR_US, Scan, ordered_scan, time_bucket

KIND_COLUMNS = {"SPEED": "speed_policy", "LOCATION": "location_policy",
                "IMAGE": "image_policy"}


def policy_switch_log(decided: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """One row per reading and kind whose technique id differs from the
    previous reading's (0 before the first reading)."""
    scans = {f"_prev_{k}": Scan("prev", F.col(c)) for k, c in KIND_COLUMNS.items()}
    df = ordered_scan(decided.select("vehicle_id", "seq", "ts", *KIND_COLUMNS.values()),
                      ["vehicle_id"], ["ts", "seq"], time_bucket(F.col("ts"), bucket_us),
                      scans)
    entries = F.array(*[F.struct(F.lit(k).alias("kind"),
                                 F.coalesce(F.col(f"_prev_{k}"), F.lit(0)).alias("from_id"),
                                 F.col(c).alias("to_id"))
                        for k, c in KIND_COLUMNS.items()])
    return (df.select("vehicle_id", "seq", "ts", F.explode(entries).alias("e"))
            .where(F.col("e.from_id") != F.col("e.to_id"))
            .select("vehicle_id", "seq", "ts", F.col("e.kind").alias("kind"),
                    F.col("e.from_id").cast("int").alias("from_id"),
                    F.col("e.to_id").cast("int").alias("to_id")))


def geofence_transitions(decided: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Each change of the location technique as a vehicle crosses the fence."""
    df = ordered_scan(decided.select("vehicle_id", "seq", "ts", "location_policy"),
                      ["vehicle_id"], ["ts", "seq"], time_bucket(F.col("ts"), bucket_us),
                      {"_prev": Scan("prev", F.col("location_policy"))})
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    return (df.where(prev != F.col("location_policy"))
            .select("vehicle_id", "seq", "ts", prev.cast("int").alias("from_policy"),
                    F.col("location_policy").cast("int").alias("to_policy")))


def situation_flag_timeline(history: DataFrame, bucket_us: int = DAY_US) -> DataFrame:
    """Maximal periods with the speed or camera flag off.

    A period starts at the command that turns the flag off and ends at the
    next command that turns it on (null while still off).  Flags start on.
    """
    flags = {"speed": "speed_on", "camera": "camera_on"}
    rows = history.select("vehicle_id", "seq", "cmd_ts", F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(c).alias("on")) for f, c in flags.items()
    ])).alias("f")).select("vehicle_id", "seq", "cmd_ts", "f.flag", "f.on")
    bucket = time_bucket(F.col("cmd_ts"), bucket_us)
    prev = ordered_scan(rows, ["vehicle_id", "flag"], ["cmd_ts", "seq"], bucket,
                        {"_prev_on": Scan("prev", F.col("on"))})
    changes = prev.where(F.col("on") != F.coalesce(F.col("_prev_on"), F.lit(True)))
    nxt = ordered_scan(changes.select("vehicle_id", "flag", "seq", "cmd_ts", "on"),
                       ["vehicle_id", "flag"], ["cmd_ts", "seq"], bucket,
                       {"_next_ts": Scan("next", F.col("cmd_ts"))})
    return (nxt.where(~F.col("on"))
            .select("vehicle_id", "flag", F.col("seq").alias("off_seq"),
                    F.col("cmd_ts").alias("off_from"), F.col("_next_ts").alias("off_until")))


def policy_exposure_by_vehicle(decided: DataFrame, switch_log: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: how readings were treated, and switches.

    Both aggregates combine map-side before their shuffle, so a vehicle
    with a huge share of the readings is reduced per task first.
    """
    day = utc_day(F.col("ts"))
    counts = (decided.groupBy("vehicle_id", day.alias("day"))
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count(F.when(F.col("speed_policy") == 0, 1)).alias("speed_suppressed"),
                   F.count(F.when(F.col("speed_policy") == 1, 1)).alias("speed_walked"),
                   F.count(F.when(F.col("location_policy") == 1, 1)).alias("location_dummied"),
                   F.count(F.when(F.col("image_policy") == 1, 1)).alias("images_on")))
    switches = (switch_log.groupBy("vehicle_id", day.alias("day"))
                .agg(F.count(F.lit(1)).alias("switches")))
    return (counts.join(switches, ["vehicle_id", "day"], "left")
            .select("vehicle_id", "day", *[F.col(c).cast("bigint").alias(c) for c in (
                "readings", "speed_suppressed", "speed_walked", "location_dummied",
                "images_on")],
                    F.coalesce(F.col("switches"), F.lit(0)).cast("bigint").alias("switches")))
