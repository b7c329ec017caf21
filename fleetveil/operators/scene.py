"""Scene segmentation and route insets for camera frames.

Segmentation labels every pixel with a scene class.  The model is
pluggable: an ONNX network (loaded once per Python worker and cached), any
callable ``fn(bgr) -> class ids``, or by default the nearest scene-class
colour.  Insets draw a vehicle's recent route and paste it into the top
left corner of a frame; frames and insets are paired by their index in
each vehicle's capture and trace order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetveil.operators import pixels as px
from fleetveil.operators.frames import PIXELS_SCHEMA, distinct_frames, in_batches
from fleetveil.operators.sequence import HOUR_US, Scan, ordered_scan
from fleetveil.session import ship_package

SEGMENT_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("class_map", T.BinaryType()),
    T.StructField("agreement", T.DoubleType())])
_SESSIONS: dict[str, object] = {}


def palette(scene_classes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Class ids and their RGB colours (at most 256 classes)."""
    rows = (scene_classes.where(F.col("class_id").between(0, 255))
            .groupBy("class_id").agg(F.min("color").alias("color")).orderBy("class_id").collect())
    ids = np.array([r["class_id"] for r in rows], dtype=np.uint8)
    rgb = np.array([[int(r["color"][i:i + 2], 16) for i in (1, 3, 5)] for r in rows],
                   dtype=np.int32)
    return ids, rgb


def nearest_colour_model(ids: np.ndarray, rgb: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    def model(bgr: np.ndarray) -> np.ndarray:
        pix = bgr[:, :, ::-1].reshape(-1, 3).astype(np.int32)
        d = ((pix[:, None, :] - rgb[None, :, :]) ** 2).sum(axis=2)
        return ids[np.argmin(d, axis=1)].reshape(bgr.shape[:2])
    return model


def onnx_model(path: str, width: int = 1024, height: int = 512) -> Callable:
    """A network that maps a resized, 1/255-scaled RGB frame (NCHW) to
    per-class scores; the arg-max is resized back by nearest neighbour."""
    def model(bgr: np.ndarray) -> np.ndarray:
        import onnxruntime

        if path not in _SESSIONS:
            _SESSIONS[path] = onnxruntime.InferenceSession(path)
        sess = _SESSIONS[path]
        h, w, _ = bgr.shape
        small = px.resize(bgr, width, height)[:, :, ::-1].astype(np.float32) / 255.0
        scores = sess.run(None, {sess.get_inputs()[0].name: small.transpose(2, 0, 1)[None]})[0]
        labels = scores[0].argmax(axis=0).astype(np.uint8)
        ys = (np.arange(h) * height) // h
        xs = (np.arange(w) * width) // w
        return labels[ys][:, xs]
    return model


def frames_segment(frames: DataFrame, scene_classes: DataFrame,
                   model: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """A class map per decodable frame, and how far it agrees with the
    class map the frame already carries (null when it has none)."""
    if model is None:
        model = nearest_colour_model(*palette(scene_classes))
    src = distinct_frames(frames).where(F.col("content").isNotNull()) \
        .select("frame_id", "content", "class_map")

    def run(rows):
        for fid, content, given in zip(rows["frame_id"], rows["content"], rows["class_map"]):
            try:
                img = px.decode_png(content)
            except px.FrameError:
                continue
            labels = np.asarray(model(img), dtype=np.uint8)
            h, w, _ = img.shape
            agree = None
            if given is not None and len(given) == h * w:
                agree = float((np.frombuffer(given, dtype=np.uint8) == labels.reshape(-1)).mean())
            yield fid, h, w, labels.tobytes(), agree
    ship_package(src.sparkSession)
    return src.mapInPandas(in_batches(run, SEGMENT_SCHEMA), SEGMENT_SCHEMA)


def draw_inset(trail: list, here: tuple | None, size: int) -> np.ndarray:
    """A ``size`` x ``size`` BGR map: route points white, position red."""
    inset = np.zeros((size, size, 3), dtype=np.uint8)
    pts = [p for p in trail if p is not None] + ([here] if here else [])
    if not pts:
        return inset
    lat = np.array([p[0] for p in pts])
    lon = np.array([p[1] for p in pts])
    span = max(lat.max() - lat.min(), lon.max() - lon.min(), 1e-9)
    ys = ((lat.max() - lat) / span * (size - 1)).round().astype(int)
    xs = ((lon - lon.min()) / span * (size - 1)).round().astype(int)
    inset[ys[:-1], xs[:-1]] = 255
    inset[ys[-1], xs[-1]] = (0, 0, 255) if here else 255
    return inset


def frames_in_order(frames: DataFrame) -> DataFrame:
    """Every frame that has content, numbered from 1 per vehicle by capture
    time, then id; frames without a time come first."""
    ids = distinct_frames(frames.select("frame_id", "vehicle_id", "frame_ts")).withColumn(
        "_us", F.coalesce(F.unix_micros("frame_ts"), F.lit(0)))
    numbered = ordered_scan(ids, ["vehicle_id"], ["_us", "frame_id"],
                            F.floor(F.col("_us") / HOUR_US), {"order_no": Scan("count")})
    content = distinct_frames(frames.where(F.col("content").isNotNull())
                              .select("frame_id", "content"))
    return numbered.select("frame_id", "vehicle_id", "order_no").join(content, "frame_id")


def frames_overlay(frames_in_order: DataFrame, trails_in_order: DataFrame,
                   inset_size: int = 300, alpha: float = 0.6) -> DataFrame:
    """Paste each frame's route inset at (0, 0), pairing by index.

    ``frames_in_order`` has frame_id, vehicle_id, order_no and content;
    ``trails_in_order`` has vehicle_id, pos, lat, lon and trail.  The k-th
    frame of a vehicle takes the inset of its k-th reading; a frame beyond
    the last reading stays as it is.
    """
    pairs = frames_in_order.join(
        trails_in_order.withColumnRenamed("pos", "order_no"), ["vehicle_id", "order_no"], "left")
    src = pairs.select("frame_id", "content", "trail", "lat", "lon")

    def run(rows):
        for row in rows.itertuples(index=False):
            try:
                img = px.decode_png(row.content)
            except px.FrameError:
                continue
            h, w, _ = img.shape
            if pd.isna(row.lat):
                yield row.frame_id, h, w, img.tobytes()
                continue
            size = min(inset_size, h, w)
            trail = [(p["lat"], p["lon"]) for p in (row.trail if row.trail is not None else [])]
            inset = draw_inset(trail, (row.lat, row.lon), size).astype(np.float64)
            res = img.copy()
            top = res[:size, :size].astype(np.float64)
            res[:size, :size] = np.floor(alpha * inset + (1 - alpha) * top + 0.5).astype(np.uint8)
            yield row.frame_id, h, w, res.tobytes()
    ship_package(src.sparkSession)
    return src.mapInPandas(in_batches(run, PIXELS_SCHEMA), PIXELS_SCHEMA)
