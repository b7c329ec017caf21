"""Learned class maps, and the frames released by them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetveil import tables as T
from fleetveil.operators import pixels as px
from fleetveil.operators.scene import frames_segment
from fleetveil.operators.scene_model import fit_scene_model
from fleetveil.plans.unsegmented import unsegmented_frame_release

FRAMES = "frame_id long, vehicle_id long, content binary, class_map binary"
SCENES = "class_id int, name string, priority int, color string"


def read(spark, root, *names):
    return [T.read_table(spark, root, name) for name in names]


@pytest.fixture(scope="module")
def job(spark, medium):
    """The tables and the job's results, with the class maps of held-out frames."""
    tables = read(spark, medium, T.CAMERA_FRAMES, T.USER_COMMANDS, T.TECHNIQUE_CATALOG, T.SCENE_CLASSES)
    out = unsegmented_frame_release(spark, *tables)
    return tables, out, {r.frame_id: r for r in out.frames.collect()}


def test_held_out_pixels_are_found(job):
    (frames, _, _, scenes), out, rows = job
    hidden = px.hidden_lookup({r.class_id: r.priority for r in scenes.collect()})
    own = {r.frame_id: r.class_map for r in frames.where("frame_id % 10 = 0").collect()}
    held = [r for r in rows.values() if r.held_out]
    want, got = (np.frombuffer(b"".join(x), np.uint8) for x in
                 zip(*[(own[r.frame_id], r.class_map) for r in held]))
    assert held and all(r.content is None for r in held)
    assert (want == got).mean() > 0.95
    left_visible = (hidden[want] == 1) & (hidden[got] == 0)
    assert left_visible.sum() <= 0.01 * (hidden[want] == 1).sum()
    shares = {r.class_id: (r.pixels, r.right) for r in out.accuracy.collect()}
    assert shares == {c: ((want == c).sum(), ((want == c) & (got == c)).sum()) for c in np.unique(want)}


def test_better_than_the_nearest_class_colour(spark, medium):
    frames, scenes = read(spark, medium, T.CAMERA_FRAMES, T.SCENE_CLASSES)
    model = fit_scene_model(frames.where("frame_id % 10 <> 0"), scenes)
    held = frames.where("frame_id % 10 = 0")
    learned, nearest = (frames_segment(held, scenes, m).agg(F.avg("agreement")).first()[0]
                        for m in (model, None))
    assert learned > 0.95 > nearest


def test_nothing_to_learn_from_hides_everything(spark):
    """Frames made up for the test: a broken image, short and unknown class maps."""
    png = px.encode_png(np.zeros((2, 3, 3), np.uint8))
    rows = [(1, 1, bytearray(b"no image"), bytearray(6)), (2, 1, bytearray(png), bytearray(5)),
            (3, 1, bytearray(png), bytearray([9] * 6)), (4, 1, bytearray(png), None), (5, 1, None, None)]
    scenes = spark.createDataFrame([(4, "road", 9, None), (7, "sky", 0, None)], SCENES)
    model = fit_scene_model(spark.createDataFrame(rows, FRAMES), scenes)
    assert (model(np.zeros((2, 3, 3), np.uint8)) == 7).all()
