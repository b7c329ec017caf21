"""The fused job: each reading with the next camera frame, decided and
anonymised together.

Readings are de-duplicated by payload (a re-sent line is processed once),
paired with the earliest frame of the same vehicle taken within two
seconds after them, decided by the owner's state and the geofence, and
then speed, location and image are anonymised.  Every record also yields
one stage-timer line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.operators.frames import anonymise_frames, distinct_frames
from fleetveil.operators.joins import one_frame_per_reading
from fleetveil.operators.policy import command_state_history, evaluate_readings
from fleetveil.plans.frame_release import image_techniques
from fleetveil.plans.gps_release import release_readings
from fleetveil.session import materialize
from fleetveil.sinks.tables import write_table
from fleetveil.sources.commands import parse_commands, rejected_commands
from fleetveil.sources.gps import READING_COLUMNS, readings_with_payload, rejected_readings
from fleetveil.streaming.stamps import TIMERS, stage_stamp, timer_line


def stream_dedup(readings_payload: DataFrame) -> DataFrame:
    """Keep one reading per vehicle and byte-identical payload: the one
    that arrived first (smallest msg_ts, then seq).

    Grouping by (vehicle, payload) spreads a busy vehicle over many tasks,
    and the pick combines map-side.
    """
    cols = [c for c in READING_COLUMNS]
    kept = (readings_payload.groupBy("vehicle_id", "payload")
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]),
                          F.struct("msg_ts", "seq")).alias("_r")))
    return kept.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


@dataclass
class FusedRelease:
    released: DataFrame
    rejected_messages: DataFrame
    rejected_commands: DataFrame
    rejected_frames: DataFrame
    timer_lines: DataFrame

    def write(self, out_dir: str, mode: str = "overwrite") -> None:
        write_table(self.released, f"{out_dir}/fused_released", mode)
        write_table(self.rejected_messages, f"{out_dir}/rejected_messages", mode)
        write_table(self.rejected_commands, f"{out_dir}/rejected_commands", mode)
        write_table(self.rejected_frames, f"{out_dir}/rejected_frames", mode)
        write_table(self.timer_lines, f"{out_dir}/timer_log", "append")


def fused_release(spark: SparkSession, messages: DataFrame, frames: DataFrame,
                  commands: DataFrame, catalog: DataFrame, scene_classes: DataFrame,
                  seed: int = 0, within_s: float = 2.0) -> FusedRelease:
    readings = stream_dedup(readings_with_payload(messages))
    history = command_state_history(parse_commands(commands, catalog))
    f = distinct_frames(frames).select("vehicle_id", "frame_id", "frame_ts")
    paired = one_frame_per_reading(readings, f, within_s)
    decided = materialize(stage_stamp(evaluate_readings(stage_stamp(paired), history, "gated")))
    released_gps = release_readings(spark, decided, catalog, seed)
    # Images: only readings with a frame; content joins in by frame_id.
    # A frame paired with several readings is processed once per policy.
    with_frame = (decided.where(F.col("frame_id").isNotNull())
                  .select("frame_id", "vehicle_id", "frame_ts", "image_policy")
                  .dropDuplicates(["frame_id", "image_policy"]))
    content = distinct_frames(frames).select("frame_id", "content", "class_map")
    frame_rows = with_frame.join(content, "frame_id", "inner")
    null_content = frame_rows.where(F.col("content").isNull())
    processed = materialize(
        anonymise_frames(frame_rows.where(F.col("content").isNotNull()),
                         scene_classes, image_techniques(catalog)))
    images = processed.where(F.col("reason").isNull()).select(
        "frame_id", "image_policy", F.col("content").alias("_content"))
    frame_of = decided.select("vehicle_id", "seq", "frame_id", "image_policy")
    fused = (released_gps.join(frame_of, ["vehicle_id", "seq"], "inner")
             .join(images, ["frame_id", "image_policy"], "left"))
    released = fused.select("vehicle_id", "seq", "ts", "location", "altitude", "acc_x", "acc_y",
                            "vel", "frame_id", F.col("_content").alias("content"))
    rejected_frames = (processed.where(F.col("reason").isNotNull())
                       .select("frame_id", "vehicle_id", "frame_ts", "reason")
                       .unionByName(null_content.select(
                           "frame_id", "vehicle_id", "frame_ts",
                           F.lit("null_content").alias("reason"))))
    timer_lines = stage_stamp(fused).select(
        "vehicle_id", "seq", F.lit("gps").alias("stream"), timer_line(F.col(TIMERS)).alias("line"))
    return FusedRelease(released=released, rejected_messages=rejected_readings(messages),
                        rejected_commands=rejected_commands(commands, catalog),
                        rejected_frames=rejected_frames, timer_lines=timer_lines)
