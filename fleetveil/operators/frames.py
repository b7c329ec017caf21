"""Camera-frame jobs: decode, mask, anonymise, encode, quarantine.

Frames are rows with PNG bytes and a class map (one class id per pixel).
Each job is one ``mapInPandas`` pass, so decoded pixels never leave the task
that decoded them.  A task works on one frame at a time and hands results on
every ``BATCH_BYTES``, so its memory does not grow with the size of a batch.
The scene-class table has at most 256 usable rows (class ids are bytes);
it travels to the tasks as a 256-entry lookup table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetveil.operators import pixels as px
from fleetveil.operators.jpeg import encode_jpeg
from fleetveil.session import ship_package

HIDE_BELOW = 7
DECODED_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("vehicle_id", T.LongType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()), T.StructField("data", T.BinaryType())])
PIXELS_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("data", T.BinaryType())])
MASK_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("mask", T.BinaryType()),
    T.StructField("hidden_pixels", T.IntegerType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("vehicle_id", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("reason", T.StringType())])


#: Results that a task holds before it hands them on.
BATCH_BYTES = 16 << 20


def in_batches(frames_of: Callable[[pd.DataFrame], Iterator[tuple]], schema: T.StructType):
    """A ``mapInPandas`` function that gives the rows of ``frames_of`` in small batches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in frames_of(batch):
                held.append(row)
                size += sum(len(value) for value in row if isinstance(value, (bytes, bytearray)))
                if size >= BATCH_BYTES:
                    yield pd.DataFrame(held, columns=schema.fieldNames())
                    held, size = [], 0
        yield pd.DataFrame(held, columns=schema.fieldNames())
    return run


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per frame_id: a repeated frame_id is an identical delivery."""
    return frames.dropDuplicates(["frame_id"])


def scene_priorities(scene_classes: DataFrame) -> dict[int, int]:
    """Class id -> priority for the ids a class map can hold (0..255)."""
    rows = (scene_classes.where(F.col("class_id").between(0, 255))
            .groupBy("class_id").agg(F.min("priority").alias("priority")).collect())
    return {int(r["class_id"]): int(r["priority"]) for r in rows}


# User techniques: name -> fn(pixels, hidden, params) -> pixels.
_CUSTOM: dict[str, Callable[[np.ndarray, np.ndarray, dict], np.ndarray]] = {}


def register_image_technique(
        name: str, fn: Callable[[np.ndarray, np.ndarray, dict], np.ndarray]) -> None:
    """Make a user technique available to IMAGE catalog entries named ``name``.

    ``fn`` gets a writable copy of the pixels (height x width x 3 bytes, blue
    first), which of them are to be hidden (height x width booleans) and the
    entry's params as text, and returns pixels of the same shape.  A frame on
    which it fails is withheld.  ``fn`` travels to the tasks: define it in a
    module that is installed there, or inside another function.
    """
    _CUSTOM[name] = fn


def _custom_technique(fn, params: dict):
    def apply(img: np.ndarray, mask: np.ndarray) -> np.ndarray:
        out = np.asarray(fn(img.copy(), mask.reshape(img.shape[:2]) == 1, params))
        if out.shape != img.shape or out.dtype != np.uint8:
            raise ValueError("a technique must return bytes in the shape of the frame")
        return np.ascontiguousarray(out)
    return apply


def _technique(name: str, params: dict):
    """A pixel technique as ``fn(img, mask) -> img`` from a catalog entry."""
    if name in _CUSTOM:
        return _custom_technique(_CUSTOM[name], params)
    if name in ("image.pixelate", "pixelate"):
        cells = int(float(params.get("cells", 50)))
        return lambda img, mask: px.pixelate(img, mask, cells)
    if name in ("image.blur", "blur"):
        kernel = int(float(params.get("kernel", 50)))
        return lambda img, mask: px.blur(img, mask, kernel)
    if name in ("image.blackout", "blackout"):
        return px.blackout
    raise ValueError(f"unknown image technique {name!r}")


def frames_decode(frames: DataFrame) -> DataFrame:
    """Pixel rows of every decodable frame (sizes from the image itself)."""
    src = distinct_frames(frames).where(F.col("content").isNotNull()) \
        .select("frame_id", "vehicle_id", "content")

    def run(rows):
        for fid, vid, content in zip(rows["frame_id"], rows["vehicle_id"], rows["content"]):
            try:
                img = px.decode_png(content)
            except px.FrameError:
                continue
            h, w, _ = img.shape
            yield fid, vid, h, w, 3, img.tobytes()
    ship_package(src.sparkSession)
    return src.mapInPandas(in_batches(run, DECODED_SCHEMA), DECODED_SCHEMA)


def frames_encode(decoded: DataFrame) -> DataFrame:
    """PNG bytes for pixel rows (frame_id, height, width, data)."""
    src = decoded.select("frame_id", "height", "width", "data")
    schema = T.StructType([T.StructField("frame_id", T.LongType()),
                           T.StructField("content", T.BinaryType())])

    def run(rows):
        for fid, h, w, data in zip(rows["frame_id"], rows["height"], rows["width"],
                                   rows["data"]):
            img = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), 3)
            yield fid, px.encode_png(img)
    ship_package(src.sparkSession)
    return src.mapInPandas(in_batches(run, schema), schema)


def class_mask(frames: DataFrame, scene_classes: DataFrame,
               threshold: int = HIDE_BELOW) -> DataFrame:
    """Mask bytes per frame: 1 where the pixel's class is to be hidden."""
    lut = px.hidden_lookup(scene_priorities(scene_classes), threshold)
    src = (distinct_frames(frames)
           .where(F.col("class_map").isNotNull()
                  & (F.length("class_map") == F.col("width") * F.col("height")))
           .select("frame_id", "class_map"))

    def run(rows):
        for fid, cmap in zip(rows["frame_id"], rows["class_map"]):
            m = px.class_mask(cmap, lut)
            yield fid, m.tobytes(), int(m.sum())
    ship_package(src.sparkSession)
    return src.mapInPandas(in_batches(run, MASK_SCHEMA), MASK_SCHEMA)


def masked_technique(frames: DataFrame, scene_classes: DataFrame, technique: str,
                     params: dict | None = None, threshold: int = HIDE_BELOW) -> DataFrame:
    """Apply a pixel technique to the hidden classes of every frame that
    decodes and has a class map of the decoded size."""
    lut = px.hidden_lookup(scene_priorities(scene_classes), threshold)
    fn = _technique(technique, params or {})
    src = (distinct_frames(frames)
           .where(F.col("content").isNotNull() & F.col("class_map").isNotNull()
                  & (F.length("class_map") == F.col("width") * F.col("height")))
           .select("frame_id", "content", "class_map"))

    def run(rows):
        for fid, content, cmap in zip(rows["frame_id"], rows["content"], rows["class_map"]):
            try:
                img = px.decode_png(content)
            except px.FrameError:
                continue
            h, w, _ = img.shape
            if len(cmap) != h * w:
                continue
            res = fn(img, px.class_mask(cmap, lut))
            yield fid, h, w, res.tobytes()
    ship_package(src.sparkSession)
    return src.mapInPandas(in_batches(run, PIXELS_SCHEMA), PIXELS_SCHEMA)


def frames_resize(frames: DataFrame, width: int = 8, height: int = 6) -> DataFrame:
    """Every decodable frame rescaled to ``width x height`` (bilinear)."""
    decoded = frames_decode(frames)

    def run(rows):
        for fid, h, w, data in zip(rows["frame_id"], rows["height"], rows["width"],
                                   rows["data"]):
            img = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), 3)
            yield fid, height, width, px.resize(img, width, height).tobytes()
    ship_package(decoded.sparkSession)
    return decoded.select("frame_id", "height", "width", "data").mapInPandas(
        in_batches(run, PIXELS_SCHEMA), PIXELS_SCHEMA)


def frame_problem(content, frame_ts_missing: bool, cmap, known: np.ndarray,
                  require_class_map: bool = True):
    """The first reason a frame cannot be anonymised, or None (and pixels)."""
    if content is None:
        return "null_content", None
    if frame_ts_missing:
        return "no_frame_ts", None
    try:
        img = px.decode_png(content)
    except px.FrameError:
        return "undecodable", None
    if not require_class_map:
        return None, img
    if cmap is None:
        return "no_class_map", img
    h, w, _ = img.shape
    if len(cmap) != h * w:
        return "bad_class_map", img
    if not known[np.frombuffer(cmap, dtype=np.uint8)].all():
        return "unknown_class", img
    return None, img


def rejected_frames(frames: DataFrame, scene_classes: DataFrame) -> DataFrame:
    """Frames that cannot be anonymised safely, with the first reason."""
    known = px.known_lookup(scene_priorities(scene_classes))
    src = distinct_frames(frames).select("frame_id", "vehicle_id", "file_name", "content",
                                         "class_map", F.col("frame_ts").isNull().alias("timeless"))

    def run(rows):
        for row in rows.itertuples(index=False):
            reason, _ = frame_problem(row.content, row.timeless, row.class_map, known)
            if reason:
                yield row.frame_id, row.vehicle_id, row.file_name, reason
    ship_package(src.sparkSession)
    return src.mapInPandas(in_batches(run, REJECT_SCHEMA), REJECT_SCHEMA)


RELEASE_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("vehicle_id", T.LongType()),
    T.StructField("frame_us", T.LongType()), T.StructField("image_policy", T.IntegerType()),
    T.StructField("content", T.BinaryType()), T.StructField("reason", T.StringType())])
ENCODERS = {"png": px.encode_png, "jpeg": encode_jpeg}


def anonymise_frames(rows: DataFrame, scene_classes: DataFrame,
                     techniques: dict[int, tuple[str, dict] | None],
                     threshold: int = HIDE_BELOW, image_format: str = "png") -> DataFrame:
    """Run each frame's image technique (by ``image_policy``) and re-encode.

    ``techniques`` maps a policy id to (technique name, params), or to ``None``
    to leave the pixels.  As ``png`` such frames pass unchanged, byte for byte,
    and never reach Python; as ``jpeg`` they are re-encoded, whatever class map
    they have.  Output adds ``reason``: null for a released frame, else why it
    was withheld (a withheld frame is never released unchanged).
    """
    encode = ENCODERS[image_format]
    passing = [pid for pid, t in techniques.items() if t is None]
    passes = F.col("image_policy").isin(passing) if passing and image_format == "png" else F.lit(False)
    cols = ["frame_id", "vehicle_id", "frame_ts", "image_policy", "content"]
    passed = rows.where(passes).select(*cols, F.lit(None).cast("string").alias("reason"))
    # A null policy passes nowhere, so it is work, to be withheld with a reason.
    work = rows.where(~F.coalesce(passes, F.lit(False))).select(
        "frame_id", "vehicle_id", F.unix_micros("frame_ts").alias("frame_us"), "image_policy",
        "content", "class_map")
    prio = scene_priorities(scene_classes)
    lut, known = px.hidden_lookup(prio, threshold), px.known_lookup(prio)
    fns = {pid: _technique(*t) for pid, t in techniques.items() if t is not None}
    ship_package(rows.sparkSession)

    def run(rows):
        for row in rows.itertuples(index=False):
            policy = None if pd.isna(row.image_policy) else int(row.image_policy)
            content = None
            if policy not in fns and policy not in passing:
                reason = "unknown_technique"
            else:
                reason, img = frame_problem(row.content, False, row.class_map, known, policy in fns)
                if reason is None:
                    try:
                        if policy in fns:
                            img = fns[policy](img, px.class_mask(row.class_map, lut))
                        content = encode(img)
                    except Exception:  # whatever a user's code raises
                        reason = "technique_failed"
            yield row.frame_id, row.vehicle_id, row.frame_us, row.image_policy, content, reason
    done = work.mapInPandas(in_batches(run, RELEASE_SCHEMA), RELEASE_SCHEMA)
    return passed.unionByName(done.withColumn("frame_ts", F.timestamp_micros("frame_us"))
                              .drop("frame_us"))
