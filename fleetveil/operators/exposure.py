"""What a policy or a release gave away: late commands, guessable homes and speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.functions.geo import HOME_RADIUS_DEG, planar_distance
from fleetveil.operators.latency import exact_percentiles
from fleetveil.operators.policy import DAY_US, attach_state, command_state_history, decide
from fleetveil.operators.sequence import Scan, ordered_scan, time_bucket
from fleetveil.session import materialize


#: A span is cut into at most 32 pieces: hours, or pieces 32, 1024, ... times as long.
STEP_BITS = 5


def _spans(rows: DataFrame, side: str, event: str, arrival: str) -> DataFrame:
    """Add the first and last hour between two times, and how coarsely to cut them."""
    first, last = (time_bucket(f(event, arrival)) for f in (F.least, F.greatest))
    rows = rows.withColumns({f"{side}_first": first, f"{side}_last": last})
    hours = F.col(f"{side}_last") - F.col(f"{side}_first") + 1
    return rows.withColumn(f"{side}_level", F.greatest(
        F.ceil(F.log2(hours) / STEP_BITS) - 1, F.lit(0)).cast("int"))


def _pieces(rows: DataFrame, side: str, level: int) -> DataFrame:
    """One row per piece of each span that is not cut more coarsely."""
    first, last = (F.shiftright(f"{side}_{end}", STEP_BITS * level) for end in ("first", "last"))
    return rows.where(F.col(f"{side}_level") <= level).withColumns(
        {f"{side}_first": first, "piece": F.explode(F.sequence(first, last))})


def late_commands(readings: DataFrame, commands: DataFrame) -> DataFrame:
    """Every reading with each command that should have counted but came later.

    Such a command was issued by the reading's ``ts`` and arrived after the
    reading, so the spans from event to arrival of the two overlap.  They
    meet in the first piece that both spans touch.  A wrong clock makes a span
    of years; it is cut into longer pieces, so no row has many copies, and only
    lengths that occur cost a join.
    """
    r = _spans(readings.select("vehicle_id", "seq", "ts", "msg_ts"), "r", "ts", "msg_ts")
    c = commands.select(*[x for x in commands.columns if x not in ("seq", "msg_ts")],
                        F.col("msg_ts").alias("arrived"))
    c = _spans(c, "c", "cmd_ts", "arrived")
    levels = r.select(F.col("r_level").alias("level")).union(c.select("c_level")).distinct()
    late = None
    for level in sorted({0, *(x.level for x in levels.collect())}):  # seven at most
        met = _pieces(r, "r", level).join(_pieces(c, "c", level), ["vehicle_id", "piece"]).where(
            (F.greatest("r_level", "c_level") == level)
            & (F.col("piece") == F.greatest("r_first", "c_first"))
            & (F.col("cmd_ts") <= F.col("ts")) & (F.col("arrived") > F.col("msg_ts")))
        late = met if late is None else late.union(met)
    return late


def late_command_exposure(readings: DataFrame, commands: DataFrame) -> DataFrame:
    """Readings whose speed or image policy would differ had all commands been in time.

    ``commands`` are rows of ``parse_commands``.  Only readings with a late
    command are looked at.  What was known is the due state without these
    commands: a flag flips back for each late toggle, and the speed id is
    that of the last change before an unbroken run of late ones.
    """
    toggled = {t: ((F.col("verb") == "situation") & (F.col("target") == t)).cast("int")
               for t in ("speed", "camera")}
    numbered = ordered_scan(
        commands.withColumn("sets", F.col("speed_id").isNotNull().cast("int")), ["vehicle_id"],
        ["cmd_ts", "seq"], time_bucket(F.col("cmd_ts"), DAY_US),
        {"change_no": Scan("sum", F.col("sets"))})
    late = late_commands(readings, numbered.select(
        "vehicle_id", "seq", "cmd_ts", "msg_ts", toggled["speed"].alias("speed_toggle"),
        toggled["camera"].alias("camera_toggle"),
        F.when(F.col("sets") == 1, F.col("change_no")).alias("change_no")))
    exposed = late.groupBy("vehicle_id", "seq", "ts", "msg_ts").agg(
        F.count(F.lit(1)).alias("late_commands"), F.sum("speed_toggle").alias("speed_toggles"),
        F.sum("camera_toggle").alias("camera_toggles"),
        F.sort_array(F.collect_list("change_no"), asc=False).alias("late_changes"))
    # The number of the change in force travels in the place of an id.
    changes = numbered.where(F.col("sets") == 1).select(
        "vehicle_id", F.col("change_no").cast("bigint").alias("known_no"),
        F.col("speed_id").alias("known_id"))
    history = command_state_history(commands).join(
        numbered.select("vehicle_id", "seq", "change_no"), ["vehicle_id", "seq"])
    due = attach_state(exposed, history.withColumn("location_id", F.col("change_no").cast("int")),
                       "ts", "seq")
    run = F.size(F.filter("late_changes", lambda no, i: no + i == F.col("location_id")))
    due = due.withColumn("known_no", (F.col("location_id") - run).cast("bigint"))
    both = decide(due.join(changes, ["vehicle_id", "known_no"], "left"), F.lit(False))
    both = both.select("vehicle_id", "seq", "ts", "msg_ts", "late_commands",
                       F.col("speed_policy").alias("due_speed_policy"),
                       F.col("image_policy").alias("due_image_policy"),
                       F.coalesce("known_id", F.lit(0)).alias("speed_id"),
                       *[(F.col(f"{t}_on") == (F.col(f"{t}_toggles") % 2 == 0)).alias(f"{t}_on")
                         for t in ("speed", "camera")],
                       F.lit(0).alias("location_id"), F.lit(0).alias("image_id"))
    return decide(both, F.lit(False)).where(
        (F.col("speed_policy") != F.col("due_speed_policy"))
        | (F.col("image_policy") != F.col("due_image_policy"))).select(
        "vehicle_id", "seq", "ts", "msg_ts", F.col("speed_policy").alias("known_speed_policy"),
        "due_speed_policy", F.col("image_policy").alias("known_image_policy"),
        "due_image_policy", "late_commands")


def home_inference_audit(released: DataFrame, homes: DataFrame,
                         radius: float = HOME_RADIUS_DEG) -> DataFrame:
    """Guess each owner's home from released positions, and judge the guess.

    A vehicle's first and last position of every UTC day are its stops; the
    guess is the stop with most stops within ``radius`` degrees, the earliest
    on ties.  Two stops a day is all that is gathered per vehicle, however
    many readings it sends.
    """
    at = F.struct("ts", "seq", F.get("location", 0)["lat"].alias("lat"),
                  F.get("location", 0)["lon"].alias("lon"))
    order = F.struct("ts", "seq")
    days = released.groupBy("vehicle_id", time_bucket(F.col("ts"), DAY_US).alias("day")).agg(
        F.array(F.min_by(at, order), F.max_by(at, order)).alias("ends"))
    stops = days.groupBy("vehicle_id").agg(F.flatten(F.collect_list("ends")).alias("places"))

    def near(stop):
        return F.size(F.filter("places", lambda other: planar_distance(
            other["lat"], other["lon"], stop["lat"], stop["lon"]) < F.lit(radius)))

    best = F.array_min(F.transform("places", lambda s: F.struct(
        (-near(s)).alias("rank"), s["ts"].alias("ts"), s["seq"].alias("seq"),
        s["lat"].alias("lat"), s["lon"].alias("lon"))))
    guessed = stops.select("vehicle_id", F.size("places").cast("bigint").alias("stops"),
                           best.alias("best")).join(homes, "vehicle_id")
    error = planar_distance(F.col("best.lat"), F.col("best.lon"), F.col("home_lat"),
                            F.col("home_lon"))
    return guessed.select(
        "vehicle_id", "stops", (-F.col("best.rank")).cast("bigint").alias("support"),
        F.col("best.lat").alias("guess_lat"), F.col("best.lon").alias("guess_lon"),
        error.alias("error_deg"),
        (error < F.coalesce("radius_deg", F.lit(radius))).alias("found"))


#: Metres of a degree of latitude.
DEGREE_M = 111_320


def speed_inference_audit(released: DataFrame, readings: DataFrame, within_s: float = 2.0,
                          close_kmh: float = 5.0) -> DataFrame:
    """Guess each true speed from two released positions, and judge the guesses.

    A row is compared with its vehicle's last one of an earlier ``ts``, at most
    ``within_s`` seconds before.  ``found`` counts the guesses less than
    ``close_kmh`` off; vehicles without a guess give no row.
    """
    point = F.get("location", 0)
    rows = released.select("vehicle_id", "seq", "ts", point["lat"].alias("lat"),
                           point["lon"].alias("lon"))
    rows = materialize(rows.join(readings.select("vehicle_id", "seq", "vel"), ["vehicle_id", "seq"]))
    # Rows of one instant share their predecessor, the last row of the instant before.
    instants = rows.groupBy("vehicle_id", "ts").agg(
        F.max_by(F.struct("ts", "lat", "lon"), "seq").alias("last"))
    before = ordered_scan(instants, ["vehicle_id"], ["ts"], time_bucket(F.col("ts")),
                          {"before": Scan("prev", F.col("last"))})
    seconds = (F.unix_micros("ts") - F.unix_micros("before.ts")) / 1e6
    before = before.where(seconds <= within_s).select("vehicle_id", "ts", "before",
                                                      seconds.alias("seconds"))
    north = F.col("lat") - F.col("before.lat")
    east = (F.col("lon") - F.col("before.lon")) * F.cos(F.radians("lat"))
    guess = 3.6 * DEGREE_M * F.sqrt(north * north + east * east) / F.col("seconds")
    errors = materialize(rows.join(before, ["vehicle_id", "ts"]).select(
        "vehicle_id", F.abs(guess - F.col("vel")).alias("error")).where("error is not null"))
    counts = errors.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("guesses"), F.count_if(F.col("error") < close_kmh).alias("found"))
    return counts.join(exact_percentiles(errors, ["vehicle_id"], "error", {"median_error": 0.5}),
                       "vehicle_id")
