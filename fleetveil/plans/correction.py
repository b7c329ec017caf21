"""Corrects a released GPS table after owners' commands arrived late.

A reading is released under the commands that have arrived by then.  A command
that comes later may change the speed technique of readings already out, and
with it the speed walk of those after them.  Only such rows are replaced, and
only the days that hold them are written again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.operators.dims import broadcast_if_small
from fleetveil.operators.exposure import late_command_exposure
from fleetveil.operators.policy import DAY_US, command_state_history, evaluate_readings
from fleetveil.operators.sequence import time_bucket
from fleetveil.operators.techniques import apply_speed, technique_table
from fleetveil.plans.gps_release import release_readings
from fleetveil.session import materialize
from fleetveil.sinks.tables import write_table
from fleetveil.sources.commands import parse_commands
from fleetveil.sources.gps import parse_gps_readings

KEY = ["vehicle_id", "seq"]


@dataclass
class LateRelease:
    """``first`` is released as commands were known when each reading arrived.
    ``due`` has the speeds that all commands ask for, of the vehicles with a
    reading whose speed policy was outdated (``outdated``)."""

    first: DataFrame
    due: DataFrame

    def write(self, path: str) -> DataFrame:
        """Write the first release to the new folder ``path``, correct it there,
        and give the changes."""
        write_table(self.first.withColumn("day", _day()), path, "errorifexists", ["day"])
        return correct_release(path, self.due)


def _day():
    return time_bucket(F.col("ts"), DAY_US)


def late_release(spark: SparkSession, messages: DataFrame, commands: DataFrame,
                 catalog: DataFrame, seed: int = 0) -> LateRelease:
    """Decide every reading by the commands known in time, and by all of them."""
    readings, accepted = parse_gps_readings(messages), parse_commands(commands, catalog)
    known = late_command_exposure(readings, accepted).select(*KEY, "known_speed_policy")
    decided = materialize(
        evaluate_readings(readings, command_state_history(accepted)).join(known, KEY, "left")
        .withColumn("known_speed_policy", F.coalesce("known_speed_policy", "speed_policy")))
    outdated = F.col("known_speed_policy") != F.col("speed_policy")
    first = release_readings(spark, decided.withColumn("speed_policy", F.col("known_speed_policy")),
                             catalog, seed)
    vehicles = decided.where(outdated).select("vehicle_id").distinct()
    again = decided.join(vehicles, "vehicle_id", "left_semi").select(
        *KEY, "ts", "vel", "speed_policy", outdated.alias("outdated"))
    due = apply_speed(again, technique_table(catalog), seed)
    return LateRelease(first, due.select(*KEY, "outdated", F.col("vel").alias("due_vel")))


def correct_release(path: str, due: DataFrame) -> DataFrame:
    """Replace the speeds of the table at ``path`` that differ from ``due``.

    The table is partitioned by ``day``.  Gives the replaced rows with both
    speeds and the reason: ``policy`` where the technique itself was outdated,
    ``walk`` where only the way that led there changed.  A second call finds
    nothing to change.  The new files are stored in full before the days are
    overwritten; should that break off, write the release to another folder.
    """
    spark = due.sparkSession
    released = spark.read.parquet(path)
    changes = materialize(
        released.select(*KEY, "ts", "day", F.col("vel").alias("first_vel")).join(due, KEY)
        .where(~F.col("first_vel").eqNullSafe(F.col("due_vel")))
        .withColumn("reason", F.when(F.col("outdated"), "policy").otherwise("walk")))
    days = broadcast_if_small(changes.select("day").distinct())
    new = changes.select(*KEY, "due_vel", F.lit(True).alias("changed"))
    fixed = materialize(
        released.join(days, "day", "left_semi").join(new, KEY, "left")
        .withColumn("vel", F.when(F.col("changed"), F.col("due_vel")).otherwise(F.col("vel")))
        .select(released.columns))
    (fixed.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    spark.catalog.refreshByPath(path)
    return changes.select(*KEY, "ts", "reason", "first_vel", "due_vel")
