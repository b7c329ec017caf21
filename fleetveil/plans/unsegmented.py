"""Release of camera frames that were withheld because they have no class map.

The scene classes of their pixels are learned from the fleet's other frames.
Every tenth segmented frame is held out: it teaches nothing, and its own class
map shows how far the learned ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetveil.operators import pixels as px
from fleetveil.operators.frames import (anonymise_frames, distinct_frames, in_batches,
                                        scene_priorities)
from fleetveil.operators.policy import command_state_history
from fleetveil.operators.scene_model import SceneModel, fit_scene_model, segmented
from fleetveil.plans.frame_release import decide_frames, image_techniques
from fleetveil.session import materialize, ship_package
from fleetveil.sinks.tables import write_table
from fleetveil.sources.commands import parse_commands

#: One segmented frame in so many is held out.
HELD_OUT = 10
LABELLED = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("vehicle_id", T.LongType()),
    T.StructField("held_out", T.BooleanType()), T.StructField("class_map", T.BinaryType()),
    T.StructField("own_map", T.BinaryType())])


@dataclass
class UnsegmentedRelease:
    """``frames`` has the learned class map of each held-out and each released
    frame, and the anonymised image of the latter; ``accuracy`` has the share of
    right pixels per class on the held-out frames."""

    frames: DataFrame
    accuracy: DataFrame

    def write(self, out_dir: str, mode: str = "overwrite") -> None:
        released = self.frames.where(F.col("content").isNotNull())
        write_table(released.drop("held_out"), f"{out_dir}/released_frames", mode)
        write_table(self.accuracy, f"{out_dir}/class_accuracy", mode)


def label_frames(frames: DataFrame, scene_classes: DataFrame, model: SceneModel) -> DataFrame:
    """The learned class map of each frame that decodes.

    Rows with ``held_out`` need a whole class map of their own, kept as
    ``own_map``; the model never sees it.
    """
    known = px.known_lookup(scene_priorities(scene_classes))

    def run(rows: pd.DataFrame):
        for row in rows.itertuples(index=False):
            try:
                img = px.decode_png(row.content)
            except px.FrameError:
                continue
            if row.held_out and segmented(img, row.class_map, known) is None:
                continue
            yield row.frame_id, row.vehicle_id, row.held_out, model(img).tobytes(), row.class_map

    ship_package(frames.sparkSession)
    return frames.select("frame_id", "vehicle_id", "held_out", "content", "class_map") \
        .mapInPandas(in_batches(run, LABELLED), LABELLED)


def class_accuracy(labelled: DataFrame, scene_classes: DataFrame) -> DataFrame:
    """Pixels of each class on the held-out frames, and how many were found."""
    def counted(batches):
        pixels, right = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for batch in batches:
            for learned, own in zip(batch["class_map"], batch["own_map"]):
                learned, own = (np.frombuffer(x, np.uint8) for x in (learned, own))
                pixels += np.bincount(own, minlength=256)
                right += np.bincount(own[own == learned], minlength=256)
        seen = np.flatnonzero(pixels)
        yield pd.DataFrame({"class_id": seen, "pixels": pixels[seen], "right": right[seen]})

    sums = (labelled.where("held_out").select("class_map", "own_map")
            .mapInPandas(counted, "class_id int, pixels long, right long")
            .groupBy("class_id").agg(F.sum("pixels").alias("pixels"), F.sum("right").alias("right")))
    names = scene_classes.select("class_id", "name").dropDuplicates(["class_id"])
    return sums.join(names, "class_id").select(
        "class_id", "name", "pixels", "right", (F.col("right") / F.col("pixels")).alias("share"))


def unsegmented_frame_release(spark: SparkSession, frames: DataFrame, commands: DataFrame,
                              catalog: DataFrame, scene_classes: DataFrame,
                              mode: str = "gated") -> UnsegmentedRelease:
    """Anonymise the frames that the camera job withholds for want of a class map."""
    held_out = F.col("frame_id") % HELD_OUT == 0
    model = fit_scene_model(frames.where(~held_out), scene_classes)
    techniques = image_techniques(catalog)
    history = command_state_history(parse_commands(commands, catalog))
    pending = decide_frames(frames.where(F.col("class_map").isNull()), history, mode).where(
        F.col("image_policy").isin([i for i, technique in techniques.items() if technique]))
    judged = distinct_frames(frames.where(held_out & F.col("content").isNotNull()
                                          & F.col("class_map").isNotNull()))
    columns = ["frame_id", "vehicle_id", "content", "class_map"]
    both = pending.select(*columns, F.lit(False).alias("held_out")).union(
        judged.select(*columns, F.lit(True)))
    labelled = materialize(label_frames(both, scene_classes, model))
    learned = labelled.where(~F.col("held_out")).select("frame_id", "class_map")
    released = anonymise_frames(pending.drop("class_map").join(learned, "frame_id"),
                                scene_classes, techniques).select("frame_id", "content")
    return UnsegmentedRelease(
        frames=labelled.drop("own_map").join(released, "frame_id", "left"),
        accuracy=class_accuracy(labelled, scene_classes))
