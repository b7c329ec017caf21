"""The GPS job with a wall-clock stamp per record after every stage.

Stamps are taken after parsing, deciding, the speed technique, the
location technique and at the sink, so each record yields one five-stamp
timer line in the format ``stage_latency`` reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.operators.policy import command_state_history, evaluate_readings
from fleetveil.plans.gps_release import release_readings
from fleetveil.sources.commands import parse_commands
from fleetveil.sources.gps import parse_gps_readings
from fleetveil.streaming.stamps import TIMERS, stage_stamp, timer_line


def stamped_gps_release(spark: SparkSession, messages: DataFrame, commands: DataFrame,
                        catalog: DataFrame, seed: int = 0) -> DataFrame:
    """Released readings with their ``timers`` and a timer ``line``."""
    readings = stage_stamp(parse_gps_readings(messages))
    history = command_state_history(parse_commands(commands, catalog))
    decided = stage_stamp(evaluate_readings(readings, history))
    done = stage_stamp(release_readings(spark, decided, catalog, seed))
    return done.select("vehicle_id", "seq", F.lit("gps").alias("stream"),
                       timer_line(F.col(TIMERS)).alias("line"))
