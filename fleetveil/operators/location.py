"""Location anonymisation: dummy positions drawn around an anchor cell.

Around every reading lies a 10 x 10 grid of candidate cells, 1e-4 degrees
apart; cell ``10 i + j`` is ``(lat - (i - 5) 1e-4, lon - (j - 5) 1e-4)``,
so cell 55 is the true point and cell 49 is ``(lat + 1e-4, lon - 4e-4)``.
Cells are ranks 0..n-1.  ``B_r`` is the Beta distribution with mode
``r / (n - 1)``; cutting [0, 1] into n - 1 bins, the chance that rank ``e``
is drawn when ``r`` is the anchor is the mass of ``B_r`` in bin ``e - 1``
(if ``e > r``) or ``e``.  A trial draws from ``B_anchor`` until it has
``k - 1`` distinct ranks; the best of ``m`` trials by an entropy score
is released.

All trials of a batch of readings are drawn and scored at once in NumPy, and
no rows are shuffled.  The rank-probability matrix depends only on (n, gamma)
and travels with the tasks as n^2 doubles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.functions.noise import beta_shape, noise_key
from fleetveil.functions.timefmt import entropy
from fleetveil.session import ship_package

GRID_SIDE = 10
GRID_STEP = 1e-4
GRID_CENTRE = 5
TRUE_CELL = 55
DEFAULT_ANCHOR = 49
MAX_RANKS = 200          # bound on n, so the probability matrix stays small
_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def grid_cell(lat: Column, lon: Column, cell: Column) -> Column:
    """The (lat, lon) struct of grid cell ``cell`` around a reading."""
    i = F.floor(cell / F.lit(GRID_SIDE))
    j = cell % F.lit(GRID_SIDE)
    return F.struct((lat - (i - F.lit(GRID_CENTRE)) * F.lit(GRID_STEP)).alias("lat"),
                    (lon - (j - F.lit(GRID_CENTRE)) * F.lit(GRID_STEP)).alias("lon"))


def location_grid(readings: DataFrame) -> DataFrame:
    """One row per reading and grid cell 0..99."""
    cells = F.sequence(F.lit(0), F.lit(GRID_SIDE * GRID_SIDE - 1))
    df = readings.select("vehicle_id", "seq", "lat", "lon",
                         F.explode(cells).alias("cell"))
    p = grid_cell(F.col("lat"), F.col("lon"), F.col("cell"))
    return df.select("vehicle_id", "seq", F.col("cell").cast("int").alias("cell"),
                     p["lat"].alias("lat"), p["lon"].alias("lon"))


def location_passthrough(readings: DataFrame) -> Column:
    """Location id 0: the point itself as a one-element list."""
    return F.array(F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")))


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """The Beta CDF I_x(a, b), evaluated in the JVM by commons-math3."""
    return F.reflect(F.lit(_BETA_CLASS), F.lit("regularizedBeta"),
                     x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def bin_mass(r: Column, e: Column, n, gamma: float) -> Column:
    """Chance that rank ``e`` is drawn when ``r`` is the real rank among
    ``n`` (an int or a Column)."""
    bins = (n - F.lit(1)).cast("double") if isinstance(n, Column) else F.lit(float(n - 1))
    mode = r.cast("double") / bins
    a, b = beta_shape(mode, gamma)
    bin_ = F.when(e > r, e - F.lit(1)).otherwise(e).cast("double")
    lo = bin_ / bins
    hi = (bin_ + F.lit(1.0)) / bins
    return _regularized_beta(hi, a, b) - _regularized_beta(lo, a, b)


def rank_probabilities(spark: SparkSession, n: int = 100, gamma: float = 10.0) -> DataFrame:
    """One row per anchor rank r and drawn rank e != r with its chance."""
    _check_n(n)
    df = (spark.range(n).select(F.col("id").cast("int").alias("r"))
          .select("r", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("e"))
          .where(F.col("r") != F.col("e")))
    return df.select("r", "e", bin_mass(F.col("r"), F.col("e"), n, gamma).alias("prob"))


def dummy_set_score(spark: SparkSession, n: int = 100, gamma: float = 10.0,
                    anchor: int = DEFAULT_ANCHOR) -> DataFrame:
    """Entropy score of every set {anchor, a, b}, a < b.

    For each member s, ``p_s`` is the product of ``P(e | s)`` over the other
    members; the score is ``-sum p_s log2 p_s`` (not normalised).
    """
    _check_n(n)
    pairs = (spark.range(n).select(F.col("id").cast("int").alias("a"))
             .select("a", F.explode(F.sequence(F.col("a") + 1, F.lit(n - 1))).alias("b"))
             .where((F.col("a") != anchor) & (F.col("b") != anchor)
                    & (F.col("a") < F.col("b")) & (F.col("b") < n)))
    s, a, b = F.lit(anchor), F.col("a"), F.col("b")
    p_s = bin_mass(s, a, n, gamma) * bin_mass(s, b, n, gamma)
    p_a = bin_mass(a, s, n, gamma) * bin_mass(a, b, n, gamma)
    p_b = bin_mass(b, s, n, gamma) * bin_mass(b, a, n, gamma)
    return pairs.select("a", "b", entropy(F.array(p_s, p_a, p_b)).alias("score"))


def _check_n(n: int) -> None:
    if not 2 <= n <= MAX_RANKS:
        raise ValueError(f"n must be in [2, {MAX_RANKS}], got {n}")


_MATRICES: dict[tuple[int, float], list[float]] = {}


def _dense_matrix(spark: SparkSession, n: int, gamma: float) -> list[float]:
    _check_n(n)
    key = (n, float(gamma))
    if key not in _MATRICES:
        rows = rank_probabilities(spark, n, gamma).collect()
        dense = [0.0] * (n * n)
        for row in rows:
            dense[row["r"] * n + row["e"]] = float(row["prob"])
        _MATRICES[key] = dense
    return _MATRICES[key]


def uniforms(keys: np.ndarray, *parts: int | np.ndarray) -> np.ndarray:
    """Repeatable numbers in [0, 1) from record keys and draw numbers (SplitMix64)."""
    x = keys.astype(np.uint64)
    for part in parts:
        x = x + np.asarray(part, np.uint64) * np.uint64(0xD1B54A32D192ED03) \
            + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return (x >> np.uint64(11)) / float(2 ** 53)


def draw_trials(keys: np.ndarray, chances: np.ndarray, k: int, m: int, anchor: int) -> np.ndarray:
    """``m`` trials per key, each with ``k - 1`` distinct ranks, ascending.

    A rank is drawn with its chance in ``chances[anchor]``, and again for as
    long as the trial has it already.
    """
    cumulated = np.cumsum(chances[anchor])
    trials = np.full((len(keys) * m, k - 1), -1)
    keys, trial = np.repeat(keys, m), np.tile(np.arange(m), len(keys))
    for place in range(k - 1):
        left, attempt = np.arange(len(trials)), 0
        while left.size:
            u = uniforms(keys[left], trial[left], place, attempt) * cumulated[-1]
            u = np.minimum(u, np.nextafter(cumulated[-1], 0))
            rank = np.searchsorted(cumulated, u, side="right")
            known = (trials[left, :place] == rank[:, None]).any(axis=1)
            trials[left[~known], place] = rank[~known]
            left, attempt = left[known], attempt + 1
    return np.sort(trials, axis=1).reshape(-1, m, k - 1)


def score_trials(trials: np.ndarray, chances: np.ndarray, anchor: int) -> np.ndarray:
    """Entropy score of each trial together with the anchor."""
    members = np.concatenate([np.full((*trials.shape[:2], 1), anchor), trials], axis=2)
    score = np.zeros(trials.shape[:2])
    for i in range(members.shape[2]):
        others = np.delete(members, i, axis=2)
        p = chances[members[:, :, i, None], others].prod(axis=2)
        score -= np.where(p > 0, p * np.log2(np.where(p > 0, p, 1.0)), 0.0)
    return score


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A two-dimensional array as one list of ints per row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1).astype(np.int32)))


def _checked_chances(spark: SparkSession, n: int, k: int, m: int, gamma: float) -> np.ndarray:
    if not (2 <= k <= n and m >= 1):
        raise ValueError("require 2 <= k <= n and m >= 1")
    ship_package(spark)
    return np.array(_dense_matrix(spark, n, gamma)).reshape(n, n)


def dummy_key(seed: int) -> Column:
    return noise_key(seed, F.col("vehicle_id"), F.col("seq"), F.lit("location"))


def dummy_trials(readings: DataFrame, k: int = 3, m: int = 15, gamma: float = 10.0,
                 anchor: int = DEFAULT_ANCHOR, seed: int = 0, n: int = 100) -> DataFrame:
    """One row per reading and trial with the trial's ranks, ascending."""
    chances = _checked_chances(readings.sparkSession, n, k, m, gamma)

    @F.arrow_udf("array<array<int>>")
    def trials(keys: pa.Array) -> pa.Array:
        drawn = draw_trials(keys.to_numpy(), chances, k, m, anchor)
        ends = np.arange(len(keys) + 1, dtype=np.int32) * m
        return pa.ListArray.from_arrays(pa.array(ends), _lists(drawn.reshape(-1, k - 1)))

    return (readings.select("vehicle_id", "seq", trials(dummy_key(seed)).alias("trials"))
            .select("vehicle_id", "seq", F.posexplode("trials").alias("trial", "ranks")))


def best_trial(spark: SparkSession, k: int = 3, m: int = 15, gamma: float = 10.0,
               anchor: int = DEFAULT_ANCHOR, seed: int = 0, n: int = 100,
               shuffled: bool = False) -> Column:
    """Struct (trial, score, cells) of the best trial.

    The best has the largest ``round(ln(score), 8)``; ties go to the
    smallest trial number.  ``cells`` starts with the anchor, or has a random
    order when ``shuffled``.
    """
    chances = _checked_chances(spark, n, k, m, gamma)

    @F.arrow_udf("trial int, score double, cells array<int>")
    def best(keys: pa.Array) -> pa.Array:
        record = keys.to_numpy()
        trials = draw_trials(record, chances, k, m, anchor)
        scores = score_trials(trials, chances, anchor)
        with np.errstate(divide="ignore"):
            pick = np.round(np.log(scores), 8).argmax(axis=1)
        row = np.arange(len(record))
        cells = np.column_stack([np.full(len(record), anchor), trials[row, pick]])
        if shuffled:
            order = uniforms(record[:, None], m, np.arange(k)).argsort(axis=1)
            cells = np.take_along_axis(cells, order, axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(pick.astype(np.int32)), pa.array(scores[row, pick]), _lists(cells)],
            ["trial", "score", "cells"])

    return best(dummy_key(seed))


def _points(cells: Column, k: int) -> Column:
    return F.array(*[grid_cell(F.col("lat"), F.col("lon"), cells[i]) for i in range(k)])


def location_dummies(spark: SparkSession, readings: DataFrame, k: int = 3, m: int = 15,
                     gamma: float = 10.0, anchor: int = DEFAULT_ANCHOR, seed: int = 0,
                     n: int = 100) -> DataFrame:
    """Replace each position by the anchor cell and the best trial's cells."""
    df = readings.select("vehicle_id", "seq", "lat", "lon",
                         best_trial(spark, k, m, gamma, anchor, seed, n).alias("_best"))
    return df.select("vehicle_id", "seq", _points(F.col("_best.cells"), k).alias("location"),
                     F.col("_best.trial").alias("best_trial"), F.col("_best.score").alias("score"))


def location_dummies_column(spark: SparkSession, k: int = 3, m: int = 15,
                            gamma: float = 10.0, anchor: int = DEFAULT_ANCHOR,
                            seed: int = 0, n: int = 100) -> Column:
    """The released dummy list as a Column over ``lat``, ``lon``, keys."""
    return _points(best_trial(spark, k, m, gamma, anchor, seed, n)["cells"], k)


def location_dummies_true_anchor(spark: SparkSession, readings: DataFrame, k: int = 3,
                                 m: int = 15, gamma: float = 10.0, seed: int = 0,
                                 n: int = 100) -> DataFrame:
    """Anchor on the true cell and shuffle the list by the seed.

    The first point no longer gives the position away: the true point
    lands at each position with equal chance.
    """
    best = best_trial(spark, k, m, gamma, TRUE_CELL, seed, n, shuffled=True)
    return (readings.select("vehicle_id", "seq", "lat", "lon", best.alias("_best"))
            .select("vehicle_id", "seq", _points(F.col("_best.cells"), k).alias("location")))
