"""The GPS privacy job: parse, decide, anonymise speed and location, release.

Inputs are the raw message log, the owners' command log and the technique
catalog.  Outputs are the released readings (only safe columns: the true
position, speed and policy ids never leave), plus the rejects of both logs
and the per-vehicle technique switch log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.operators.policy import command_state_history, evaluate_readings
from fleetveil.operators.switches import policy_switch_log
from fleetveil.operators.techniques import apply_speed, location_column, technique_table
from fleetveil.session import materialize
from fleetveil.sinks.tables import write_table
from fleetveil.sources.commands import parse_commands, rejected_commands
from fleetveil.sources.gps import parse_gps_readings, rejected_readings
from fleetveil.streaming.stamps import TIMERS, stage_stamp

RELEASED_COLUMNS = ["vehicle_id", "seq", "ts", "location", "altitude", "acc_x",
                    "acc_y", "vel"]


@dataclass
class GpsRelease:
    released: DataFrame
    decided: DataFrame
    rejected_messages: DataFrame
    rejected_commands: DataFrame
    switch_log: DataFrame

    def write(self, out_dir: str, mode: str = "overwrite") -> None:
        """Write every output table below ``out_dir``."""
        write_table(self.released, f"{out_dir}/released_readings", mode)
        write_table(self.rejected_messages, f"{out_dir}/rejected_messages", mode)
        write_table(self.rejected_commands, f"{out_dir}/rejected_commands", mode)
        write_table(self.switch_log, f"{out_dir}/policy_switch_log", mode,
                    partition_by=["kind"])


def release_readings(spark: SparkSession, decided: DataFrame, catalog: DataFrame,
                     seed: int = 0) -> DataFrame:
    """Anonymise decided readings and keep only the releasable columns.

    ``decided`` holds reading columns plus ``speed_policy`` and
    ``location_policy``.  The select at the end is an allow-list.  Where the
    rows carry stage timers, they get a stamp after either technique.
    """
    table = technique_table(catalog)
    timers = [c for c in decided.columns if c == TIMERS]
    stamp = stage_stamp if timers else (lambda rows: rows)
    cols = ["vehicle_id", "seq", "ts", "lat", "lon", "altitude", "acc_x", "acc_y",
            "vel", "speed_policy", "location_policy", *timers]
    sped = stamp(apply_speed(decided.select(*cols), table, seed))
    return stamp(sped.select("vehicle_id", "seq", "ts",
                             location_column(spark, table, seed).alias("location"),
                             "altitude", "acc_x", "acc_y", "vel", *timers))


def gps_release(spark: SparkSession, messages: DataFrame, commands: DataFrame,
                catalog: DataFrame, seed: int = 0, homes: DataFrame | None = None,
                mode: str = "gated") -> GpsRelease:
    """Decide all readings, store the decisions, and give the job's outputs.

    ``.write`` then anonymises and writes them.

    ``homes`` switches the geofence from the fixed home to each vehicle's
    own home; ``mode`` picks the decision rule (see ``policy.decide``).
    """
    readings = parse_gps_readings(messages)
    history = command_state_history(parse_commands(commands, catalog))
    decided = materialize(evaluate_readings(readings, history, mode, homes))
    released = release_readings(spark, decided, catalog, seed)
    switch_log = policy_switch_log(decided)
    return GpsRelease(released=released, decided=decided,
                      rejected_messages=rejected_readings(messages),
                      rejected_commands=rejected_commands(commands, catalog),
                      switch_log=switch_log)
