"""A pixel classifier learned from frames that carry class maps.

How a class looks depends on the light, so colours are taken relative to the
top of the frame around the same column.  The model counts, over all pixels of
all frames: where in the height of a frame a class occurs, which relative
colours it has, and which classes lie at a few distances from it.  Tasks count
their own frames and Spark adds the counts up, so any number of frames gives a
model of the same small size.

A pixel is first judged by place and colour, then a few times more together
with what is believed of the pixels around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.operators import pixels as px
from fleetveil.operators.frames import distinct_frames, scene_priorities
from fleetveil.session import ship_package

#: Class ids are bytes.
CLASSES = 256
#: Parts of a frame's height, and steps of a relative colour (-256 to 255).
BANDS, STEPS = 12, 64
#: Distances to other pixels, as shares of the height and width.
AROUND = ((-1 / 12, 0), (1 / 12, 0), (0, -1 / 16), (0, 1 / 16),
          (-1 / 3, 0), (1 / 3, 0), (-2 / 3, 0), (2 / 3, 0))
#: How much the pixels around count, and how often they are asked.
TRUST, ROUNDS = 0.5, 3
#: Columns of a frame at which the light is measured, and the share of them
#: that one measure takes in.
COLUMNS, WIDTH = 32, 7 / 16
#: Counted in advance, so that nothing is impossible.
UNSEEN = 0.05

_SHAPES = ((CLASSES, BANDS), (CLASSES, 3, BANDS, STEPS), (len(AROUND), CLASSES, CLASSES))
_SIZES = [int(np.prod(shape)) for shape in _SHAPES]


def _tables(counts: np.ndarray) -> list[np.ndarray]:
    """Views of the flat counts: places, colours and pairs of classes."""
    return [part.reshape(shape) for part, shape in
            zip(np.split(counts, np.cumsum(_SIZES)[:-1]), _SHAPES)]


def light(img: np.ndarray) -> np.ndarray:
    """The usual colour at the top of the frame around each column (width x 3)."""
    h, w, _ = img.shape
    rows = np.unique(np.linspace(0, max(h // 6, 1) - 1, 4).astype(int))
    columns = np.unique(np.linspace(0, w - 1, COLUMNS).astype(int))
    wide = max(1, int(WIDTH * len(columns)))
    windows = sliding_window_view(img[rows][:, columns], wide, axis=1)
    usual = np.median(windows, axis=(0, 3))
    nearest = np.searchsorted(columns, np.arange(w))
    return usual[np.clip(nearest - wide // 2, 0, len(usual) - 1)]


def _bands(height: int) -> np.ndarray:
    return np.arange(height) * BANDS // height


def _colours(img: np.ndarray) -> np.ndarray:
    """The step of each pixel's colours relative to the light."""
    return ((img - light(img) + 256) * STEPS / 512).astype(int)


def _moved(values: np.ndarray, down: float, right: float, outside: float) -> np.ndarray:
    """At each pixel, the value of the one that lies so far from it."""
    h, w = values.shape[-2:]
    dy, dx = round(down * h), round(right * w)
    out = np.full_like(values, outside)
    out[..., max(0, -dy):h - max(0, dy), max(0, -dx):w - max(0, dx)] = \
        values[..., max(0, dy):h + min(0, dy), max(0, dx):w + min(0, dx)]
    return out


def count_pixels(counts: np.ndarray, img: np.ndarray, classes: np.ndarray) -> None:
    """Add one frame to the flat ``counts``."""
    places, colours, pairs = _tables(counts)
    bands = np.broadcast_to(_bands(len(img))[:, None], classes.shape)
    np.add.at(places, (classes, bands), 1)
    np.add.at(colours, (classes[..., None], np.arange(3), bands[..., None], _colours(img)), 1)
    for i, (down, right) in enumerate(AROUND):
        other = _moved(classes.astype(int), down, right, -1)
        inside = other >= 0
        np.add.at(pairs[i], (classes[inside], other[inside]), 1)


class SceneModel:
    """Gives the class of each pixel of a frame (blue, green, red)."""

    def __init__(self, counts: np.ndarray, fallback: int = 0):
        places, colours, pairs = _tables(counts)
        seen = np.flatnonzero(places.sum(axis=1))
        self.classes, self.fallback = seen.astype(np.uint8), fallback
        places, colours = places[seen] + UNSEEN, colours[seen] + UNSEEN
        pairs = pairs[:, seen][:, :, seen] + UNSEEN
        self.places = np.log(places / places.sum(axis=0)).astype("f4")
        self.colours = np.log(colours / colours.sum(axis=3, keepdims=True)).astype("f4")
        usual = pairs.sum(axis=1, keepdims=True) / pairs.sum(axis=(1, 2), keepdims=True)
        self.pairs = np.log(pairs / pairs.sum(axis=2, keepdims=True) / usual).astype("f4")

    def __call__(self, img: np.ndarray) -> np.ndarray:
        if not len(self.classes):
            return np.full(img.shape[:2], self.fallback, np.uint8)
        bands, steps = _bands(len(img))[:, None], _colours(img)
        alone = self.places[:, bands] + sum(self.colours[:, i, bands, steps[..., i]]
                                            for i in range(3))
        belief = alone
        for _ in range(ROUNDS):
            share = np.exp(belief - belief.max(axis=0))
            share /= share.sum(axis=0)
            belief = alone + TRUST * sum(
                np.tensordot(pairs, _moved(share, *far, 0), 1)
                for pairs, far in zip(self.pairs, AROUND))
        return self.classes[belief.argmax(axis=0)]


def segmented(img: np.ndarray, class_map: bytes | None, known: np.ndarray) -> np.ndarray | None:
    """The frame's own classes, if they fit its size and are all known."""
    if class_map is None or len(class_map) != img.shape[0] * img.shape[1]:
        return None
    classes = np.frombuffer(class_map, np.uint8).reshape(img.shape[:2])
    return classes if known[classes].all() else None


def fit_scene_model(frames: DataFrame, scene_classes: DataFrame) -> SceneModel:
    """Learn from every frame that decodes and has a whole class map.

    Only the summed counts reach the driver: at most 1.1 million numbers, and
    about 50,000 for 20 classes.  Without any such frame the model gives every
    pixel the class that is hidden first.
    """
    priorities = scene_priorities(scene_classes)
    known = px.known_lookup(priorities)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(sum(_SIZES), np.int64)
        for batch in batches:
            for content, class_map in zip(batch["content"], batch["class_map"]):
                try:
                    img = px.decode_png(content)
                except px.FrameError:
                    continue
                classes = segmented(img, class_map, known)
                if classes is not None:
                    count_pixels(counts, img, classes)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots, "pixels": counts[slots]})

    ship_package(frames.sparkSession)
    usable = distinct_frames(frames.where(F.col("content").isNotNull()
                                          & F.col("class_map").isNotNull()))
    sums = (usable.select("content", "class_map").mapInPandas(counted, "slot long, pixels long")
            .groupBy("slot").agg(F.sum("pixels").alias("pixels")).toPandas())
    counts = np.zeros(sum(_SIZES))
    counts[sums["slot"].to_numpy(int)] = sums["pixels"]
    return SceneModel(counts, min(priorities, key=lambda c: (priorities[c], c), default=0))
