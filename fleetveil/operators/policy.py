"""Policy control state and per-record policy decisions.

The control state of a vehicle is three technique ids (location, image,
speed) and two processing flags (speed, camera).  Commands change it; each
record is decided by the state in force at its event time.

* ``command_state_history`` replays each vehicle's commands in (cmd_ts,
  seq) order as running "last id set" values and running toggle counts.
* ``attach_state`` is a backward as-of join: records and states are
  unioned and the last state at or before each record is carried forward
  (at equal times the command counts first).
* ``evaluate_*`` turn state and geofence into technique ids per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetveil.functions.geo import (HOME_LAT, HOME_LON, HOME_RADIUS_DEG,
                                     planar_distance)
from fleetveil.operators.dims import broadcast_if_small
from fleetveil.operators.sequence import HOUR_US, Scan, ordered_scan, time_bucket

DAY_US = 24 * HOUR_US
STATE_COLUMNS = ["location_id", "image_id", "speed_id", "speed_on", "camera_on"]
STATE_TYPE = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("image_id", T.IntegerType()),
    T.StructField("speed_id", T.IntegerType()),
    T.StructField("speed_on", T.BooleanType()),
    T.StructField("camera_on", T.BooleanType()),
])


def start_state(flags_on: bool = True) -> Column:
    """The state before any command: ids 0, both flags on (or off)."""
    return F.struct(F.lit(0).alias("location_id"), F.lit(0).alias("image_id"),
                    F.lit(0).alias("speed_id"), F.lit(flags_on).alias("speed_on"),
                    F.lit(flags_on).alias("camera_on"))


def command_state_history(parsed: DataFrame, flags_on: bool = True,
                          bucket_us: int = DAY_US) -> DataFrame:
    """The control state right after every accepted command.

    A change sets each of its non-null ids; a situation command flips its
    flag, so a flag is on while the number of its toggles so far is even
    (odd when flags start off).  Input: rows of ``parse_commands``.
    """
    toggles = {t: ((F.col("verb") == "situation") & (F.col("target") == t)).cast("int")
               for t in ("speed", "camera")}
    df = parsed.select("vehicle_id", "seq", "cmd_ts", "location_id", "image_id",
                       "speed_id", toggles["speed"].alias("_t_speed"),
                       toggles["camera"].alias("_t_camera"))
    scanned = ordered_scan(
        df, ["vehicle_id"], ["cmd_ts", "seq"], time_bucket(F.col("cmd_ts"), bucket_us),
        {"_loc": Scan("last", F.col("location_id")),
         "_img": Scan("last", F.col("image_id")),
         "_spd": Scan("last", F.col("speed_id")),
         "_n_speed": Scan("sum", F.col("_t_speed")),
         "_n_camera": Scan("sum", F.col("_t_camera"))})
    parity = 0 if flags_on else 1
    return scanned.select(
        "vehicle_id", "seq", "cmd_ts",
        F.coalesce(F.col("_loc"), F.lit(0)).alias("location_id"),
        F.coalesce(F.col("_img"), F.lit(0)).alias("image_id"),
        F.coalesce(F.col("_spd"), F.lit(0)).alias("speed_id"),
        ((F.col("_n_speed") % 2) == parity).alias("speed_on"),
        ((F.col("_n_camera") % 2) == parity).alias("camera_on"))


def current_policy_state(commands: DataFrame, history: DataFrame,
                         flags_on: bool = True) -> DataFrame:
    """The state now in force for every vehicle that has sent commands.

    The per-vehicle aggregate combines map-side, so a vehicle with many
    commands is reduced before the shuffle.
    """
    state = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    order = F.struct("cmd_ts", "seq")
    last = (history.groupBy("vehicle_id")
            .agg(F.max_by(F.struct("cmd_ts", "seq"), order).alias("_last"),
                 F.max_by(state, order).alias("_state"),
                 F.count_distinct("seq").alias("commands")))
    vehicles = commands.select("vehicle_id").distinct()
    start = start_state(flags_on)
    joined = vehicles.join(last, "vehicle_id", "left")
    return joined.select(
        "vehicle_id",
        F.col("_last.cmd_ts").alias("last_cmd_ts"),
        F.col("_last.seq").alias("last_seq"),
        F.coalesce(F.col("commands"), F.lit(0)).cast("bigint").alias("commands"),
        *[F.coalesce(F.col(f"_state.{c}"), start[c]).alias(c) for c in STATE_COLUMNS])


def attach_state(records: DataFrame, history: DataFrame, time_col: str,
                 order_col: str, flags_on: bool = True,
                 bucket_us: int = HOUR_US) -> DataFrame:
    """Give each record the control state in force at its ``time_col``.

    The state in force is that after the vehicle's last command with
    ``cmd_ts <= time``; at equal times the command counts first.  Records
    keep all their columns and gain the five state columns.
    """
    rec_type = records.schema
    recs = records.select(
        "vehicle_id", F.col(time_col).alias("_t"), F.lit(1).alias("_p"),
        F.col(order_col).cast("bigint").alias("_o"),
        F.struct(*[F.col(c) for c in records.columns]).alias("_rec"),
        F.lit(None).cast(STATE_TYPE).alias("_st"))
    states = history.select(
        "vehicle_id", F.col("cmd_ts").alias("_t"), F.lit(0).alias("_p"),
        F.col("seq").cast("bigint").alias("_o"),
        F.lit(None).cast(rec_type).alias("_rec"),
        F.struct(*[F.col(c) for c in STATE_COLUMNS]).cast(STATE_TYPE).alias("_st"))
    scanned = ordered_scan(recs.unionByName(states), ["vehicle_id"], ["_t", "_p", "_o"],
                           time_bucket(F.col("_t"), bucket_us),
                           {"_cur": Scan("last", F.col("_st"))})
    start = start_state(flags_on)
    return (scanned.where(F.col("_p") == 1)
            .select(*[F.col(f"_rec.{c}").alias(c) for c in records.columns],
                    *[F.coalesce(F.col(f"_cur.{c}"), start[c]).alias(c)
                      for c in STATE_COLUMNS]))


def policy_asof(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Each reading with the state its owner had set at the reading's ts."""
    return attach_state(readings.select("vehicle_id", "seq", "ts"), history,
                        "ts", "seq").select("vehicle_id", "seq", "ts", *STATE_COLUMNS)


def geofence_flag(readings: DataFrame, home_lat: float = HOME_LAT,
                  home_lon: float = HOME_LON,
                  radius: float = HOME_RADIUS_DEG) -> DataFrame:
    """Distance (degrees) to the fixed home and whether it is strictly inside."""
    d = planar_distance(F.col("lat"), F.col("lon"), home_lat, home_lon)
    return readings.select("vehicle_id", "seq", "ts", d.alias("distance"),
                           (d < F.lit(radius)).alias("inside"))


def home_geofence(readings: DataFrame, homes: DataFrame,
                  default_radius: float = HOME_RADIUS_DEG) -> DataFrame:
    """Distance to each vehicle's own home and whether it is inside.

    A null radius means the default; vehicles without a home get nulls.
    The home table has one row per vehicle and is broadcast when small.
    """
    h = broadcast_if_small(homes.select(
        "vehicle_id", "home_lat", "home_lon",
        F.coalesce(F.col("radius_deg"), F.lit(default_radius)).alias("radius")))
    j = readings.join(h, "vehicle_id", "left")
    d = planar_distance(F.col("lat"), F.col("lon"), F.col("home_lat"), F.col("home_lon"))
    return j.select("vehicle_id", "seq", "ts", d.alias("distance"), "radius",
                    (d < F.col("radius")).alias("inside"))


def decide(state_rows: DataFrame, inside: Column, mode: str = "gated") -> DataFrame:
    """Technique ids per record from its state and geofence flag.

    ``gated``      speed id when speed is on else 0; location 1 inside the
                   geofence else 0; image 1 when the camera is on else 0.
    ``honor_ids``  as gated, but the stored location and image ids are used
                   in place of the fixed 1.
    ``ungated``    flags ignored: stored speed and image ids, location by
                   geofence.
    Speed policy 0 means suppression, not pass-through.
    """
    inside = F.coalesce(inside, F.lit(False))
    if mode == "gated":
        speed = F.when(F.col("speed_on"), F.col("speed_id")).otherwise(0)
        loc = F.when(inside, 1).otherwise(0)
        img = F.when(F.col("camera_on"), 1).otherwise(0)
    elif mode == "honor_ids":
        speed = F.when(F.col("speed_on"), F.col("speed_id")).otherwise(0)
        loc = F.when(inside, F.col("location_id")).otherwise(0)
        img = F.when(F.col("camera_on"), F.col("image_id")).otherwise(0)
    elif mode == "ungated":
        speed = F.col("speed_id")
        loc = F.when(inside, 1).otherwise(0)
        img = F.col("image_id")
    else:
        raise ValueError(f"unknown decision mode {mode!r}")
    return state_rows.withColumns({
        "speed_policy": speed.cast("int"),
        "location_policy": loc.cast("int"),
        "image_policy": img.cast("int")})


def evaluate_readings(readings: DataFrame, history: DataFrame, mode: str = "gated",
                      homes: DataFrame | None = None) -> DataFrame:
    """Readings (all columns) with state and the three policy ids.

    The geofence is the fixed home, or each vehicle's own home when
    ``homes`` is given (no home: never inside).
    """
    with_state = attach_state(readings, history, "ts", "seq")
    if homes is None:
        inside = planar_distance(F.col("lat"), F.col("lon"), HOME_LAT, HOME_LON) \
            < F.lit(HOME_RADIUS_DEG)
        return decide(with_state, inside, mode)
    h = broadcast_if_small(homes.select(
        "vehicle_id", F.col("home_lat").alias("_hlat"), F.col("home_lon").alias("_hlon"),
        F.coalesce(F.col("radius_deg"), F.lit(HOME_RADIUS_DEG)).alias("_hrad")))
    j = with_state.join(h, "vehicle_id", "left")
    inside = planar_distance(F.col("lat"), F.col("lon"), F.col("_hlat"), F.col("_hlon")) \
        < F.col("_hrad")
    return decide(j, inside, mode).drop("_hlat", "_hlon", "_hrad")


def evaluate_policy(readings: DataFrame, history: DataFrame,
                    mode: str = "gated") -> DataFrame:
    """Policy ids per reading: vehicle_id, seq, ts and the three ids."""
    return evaluate_readings(readings.select("vehicle_id", "seq", "ts", "lat", "lon"),
                             history, mode).select(
        "vehicle_id", "seq", "ts", "speed_policy", "location_policy", "image_policy")


def evaluate_warmup(readings: DataFrame, n: int = 10,
                    bucket_us: int = HOUR_US) -> DataFrame:
    """Speed id 1 after each vehicle's first ``n`` readings; location by the
    fixed geofence; image always 1.  Commands play no part."""
    numbered = ordered_scan(readings.select("vehicle_id", "seq", "ts", "lat", "lon"),
                            ["vehicle_id"], ["ts", "seq"],
                            time_bucket(F.col("ts"), bucket_us),
                            {"reading_no": Scan("count")})
    inside = planar_distance(F.col("lat"), F.col("lon"), HOME_LAT, HOME_LON) \
        < F.lit(HOME_RADIUS_DEG)
    return numbered.select(
        "vehicle_id", "seq", "ts", F.col("reading_no").cast("bigint").alias("reading_no"),
        F.when(F.col("reading_no") > n, 1).otherwise(0).alias("speed_policy"),
        F.when(inside, 1).otherwise(0).alias("location_policy"),
        F.lit(1).alias("image_policy"))


def policy_map(speed: Column, location: Column, image: Column) -> Column:
    """The three policy ids of a record as a map SPEED/LOCATION/IMAGE -> id."""
    return F.create_map(F.lit("SPEED"), speed, F.lit("LOCATION"), location,
                        F.lit("IMAGE"), image)


def first_position(location: Column) -> Column:
    """The position of a location list: its first point (null if empty)."""
    return F.get(location, 0)


def with_position(location: Column, lat: Column | None = None,
                  lon: Column | None = None) -> Column:
    """Replace one or both coordinates of the position and drop the other
    points (a released dummy list collapses to one point)."""
    p = first_position(location)
    new = F.struct((lat if lat is not None else p["lat"]).alias("lat"),
                   (lon if lon is not None else p["lon"]).alias("lon"))
    return F.array(new)
