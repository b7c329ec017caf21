"""Owner command lines to typed policy changes and flag toggles.

Grammar (case-sensitive, nothing trimmed, fields split on commas, extra
fields ignored):

* ``change,<location>,<camera>,<speed>`` sets the three technique ids;
  an id the catalog does not know for its kind is ignored (null).
* ``situation,speed`` / ``situation,camera`` flips that processing flag.

Anything else is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.functions.numeric import COMMAND_ID_PATTERN, strict_int
from fleetveil.operators.dims import broadcast_if_small

TARGETS = ("speed", "camera")


def _typed(commands: DataFrame, dedup: bool = True) -> DataFrame:
    line = F.col("line")
    fields = F.split(line, ",", -1)
    is_change = line.startswith("change")
    is_situation = line.startswith("situation")
    ids_ok = F.size(fields) >= 4
    for i in (1, 2, 3):
        ids_ok = ids_ok & F.get(fields, i).rlike(COMMAND_ID_PATTERN)
    ids_ok = F.coalesce(ids_ok, F.lit(False))
    target = F.get(fields, 1)
    reason = (F.when(line.isNull(), F.lit("null_line"))
              .when(~is_change & ~is_situation, F.lit("unknown_verb"))
              .when(is_change & ~ids_ok, F.lit("bad_fields"))
              .when(is_situation & (F.size(fields) < 2), F.lit("bad_fields"))
              .when(is_situation & ~target.isin(*TARGETS), F.lit("unknown_target")))
    src = commands.dropDuplicates(["vehicle_id", "seq"]) if dedup else commands
    return (src
            .select("vehicle_id", "seq", "cmd_ts", "msg_ts", "line",
                    reason.alias("_reason"),
                    F.when(is_change, F.lit("change"))
                    .when(is_situation, F.lit("situation")).alias("verb"),
                    F.when(is_change, strict_int(F.get(fields, 1), COMMAND_ID_PATTERN)).alias("_loc"),
                    F.when(is_change, strict_int(F.get(fields, 2), COMMAND_ID_PATTERN)).alias("_img"),
                    F.when(is_change, strict_int(F.get(fields, 3), COMMAND_ID_PATTERN)).alias("_spd"),
                    F.when(is_situation, target).alias("target")))


def _resolved(commands: DataFrame, catalog: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed commands with ids checked against the catalog.

    Adds ``location_id``, ``image_id``, ``speed_id`` (null when unknown)
    and ``reason`` (``unknown_id`` for a change naming an unknown id).
    The catalog side is broadcast after a size check.
    """
    df = _typed(commands, dedup)
    ids = broadcast_if_small(catalog.select("kind", F.col("policy_id").cast("int")
                                            .alias("policy_id")).distinct())
    for kind, raw, out in (("LOCATION", "_loc", "location_id"),
                           ("IMAGE", "_img", "image_id"),
                           ("SPEED", "_spd", "speed_id")):
        known = ids.where(F.col("kind") == kind).select(
            F.col("policy_id").alias(out), F.lit(True).alias(f"_{out}_known"))
        df = df.join(known, df[raw] == known[out], "left").drop(out)
    df = df.withColumns({out: F.when(F.col(f"_{out}_known"), F.col(raw))
                         for raw, out in (("_loc", "location_id"), ("_img", "image_id"),
                                          ("_spd", "speed_id"))})
    unknown = (F.col("verb") == "change") & F.col("_reason").isNull() & (
        F.col("location_id").isNull() | F.col("image_id").isNull()
        | F.col("speed_id").isNull())
    return df.withColumn("reason", F.when(unknown, F.lit("unknown_id"))
                         .otherwise(F.col("_reason")))


def classified_commands(commands: DataFrame, catalog: DataFrame, dedup: bool = False) -> DataFrame:
    """Every line with its typed fields, whether it is ``accepted``, and the
    ``reason`` to report it (an accepted change may name an unknown id).

    ``dedup=False`` leaves repeated deliveries in (for streams, where the
    stateful step downstream drops them).
    """
    return _resolved(commands, catalog, dedup).withColumn(
        "accepted", F.col("reason").isNull() | (F.col("reason") == "unknown_id"))


def parse_commands(commands: DataFrame, catalog: DataFrame, dedup: bool = True) -> DataFrame:
    """Valid command lines, typed; unknown ids become null (unchanged)."""
    return classified_commands(commands, catalog, dedup).where("accepted").select(
        "vehicle_id", "seq", "cmd_ts", "msg_ts", "verb",
        F.when(F.col("verb") == "change", F.col("location_id")).alias("location_id"),
        F.when(F.col("verb") == "change", F.col("image_id")).alias("image_id"),
        F.when(F.col("verb") == "change", F.col("speed_id")).alias("speed_id"),
        "target")


def rejected_commands(commands: DataFrame, catalog: DataFrame) -> DataFrame:
    """Invalid lines and changes naming unknown ids, with the first reason."""
    return (_resolved(commands, catalog).where(F.col("reason").isNotNull())
            .select("vehicle_id", "seq", "cmd_ts", "line", "reason"))
