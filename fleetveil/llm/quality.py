"""Text quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.
Ridge weights come from normal equations that are summed per partition, and
isotonic regression turns the ridge value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.llm.common import documents, text_of
from fleetveil.session import materialize, ship_package
from fleetveil.tables import read_table

#: Random features, kernel width in standard deviations, ridge penalty per row.
FEATURES, WIDTH, PENALTY = 384, 4.0, 1e-4
#: Partial sums of the normal equations that reach the driver.
PARTS = 16
#: Steps in which ridge values are counted for the calibration.
BINS = 500
ACCEPT = 0.7


def text_statistics(text: str) -> list[float]:
    """Shares of characters, words and lines that tell prose from junk."""
    raw = text.encode("utf-8", "replace")
    size = max(len(raw), 1)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits = count[65:91].sum(), count[97:123].sum(), count[48:58].sum()
    marks = np.delete(count[33:127], np.r_[15:25, 32:58, 64:90])  # neither letters nor digits
    sentence = count[[44, 46]].sum()
    words = raw.split()
    n = max(len(words), 1)
    lines = raw.splitlines()
    return [np.log1p(len(raw)), np.log1p(len(words)), np.log1p(len(lines)),
            upper / max(upper + lower, 1), digits / size, sentence / n,
            (marks.sum() - sentence) / n, marks.max() / n, count[128:].sum() / size,
            sum(map(len, words)) / n, len(set(words)) / n, len(set(words)) / n ** 0.8,
            sum(map(eq, words, words[1:])) / n, sum(map(eq, words, words[2:])) / n,
            len(set(lines)) / max(len(lines), 1), len(words) / max(len(lines), 1) / 100]


def statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(x) for x in texts])

    return measured(text)


@dataclass
class QualityModel:
    """A fitted classifier; small enough to travel with each task."""

    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.center) / self.scale, -6, 6)
        wave = np.cos(z @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([wave, np.ones((len(z), 1))])

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def probability(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores; a thousandth of the ridge value orders ties."""
        value = self.ridge(stats)
        chance = np.interp(value, self.steps, self.chances)
        return 0.999 * chance + 0.001 * np.clip(value, 0, 1)

    def score(self, stats: Column) -> Column:
        @F.pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            return pd.Series(self.probability(np.stack(rows)) if len(rows) else [], dtype=float)

        return scored(stats)


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted least-squares fit of ``value`` that never falls (pooled neighbours)."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools[-1]
            pools[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on every row of ``labelled``: ``stats`` and ``label`` (0 or 1).

    Without labelled rows nothing tells against a text, so every score is 1.
    """
    ship_package(labelled.sparkSession)
    width = len(text_statistics(""))
    rng = np.random.default_rng(seed)
    waves = rng.normal(size=(width, FEATURES)) / WIDTH
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    moments = labelled.agg(
        F.count("*"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]
    ).first()
    model = QualityModel(np.zeros(width), np.ones(width), waves, phases, np.zeros(FEATURES + 1),
                         np.zeros(1), np.ones(1))
    if not moments[0]:
        model.weights[-1] = 1.0
        return model
    model.center = np.array(moments[1:width + 1])
    model.scale = np.maximum(np.array(moments[width + 1:]), 1e-6)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(np.stack(batch.column(0).to_numpy(zero_copy_only=False)))
                y = batch.column(1).to_numpy(zero_copy_only=False)
                total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = (labelled.select("stats", F.col("label").cast("double")).repartition(PARTS)
             .mapInArrow(sums, "sums binary").collect())
    total = sum(np.frombuffer(p.sums).reshape(FEATURES + 1, -1) for p in parts)
    penalty = PENALTY * moments[0] * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    ridge = F.pandas_udf(lambda rows: pd.Series(model.ridge(np.stack(rows))), "double")
    step = F.floor(F.least(F.greatest(ridge("stats"), F.lit(-1.0)), F.lit(2.0)) * BINS)
    bins = (labelled.groupBy(step.alias("step")).agg(F.avg("label").alias("share"),
                                                     F.count("*").alias("rows"))
            .orderBy("step").toPandas())  # at most 3 * BINS + 1 rows
    model.steps = (bins.step.to_numpy(float) + 0.5) / BINS
    model.chances = isotonic(bins.share.to_numpy(float), bins.rows.to_numpy(float))
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, never used to fit."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled rows that are not held out."""
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select(
        "doc_id", F.col("quality").alias("label"))
    return fit(materialize(stats.select("doc_id", "stats").join(known, "doc_id")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every row of ``documents``.

    A null text is scored as an empty one, and repeated rows are scored alike.
    """
    ship_package(spark)
    stats = materialize(documents(spark, root).select(
        "doc_id", statistics(text_of()).alias("stats")))
    model = fit_on_labels(stats, read_table(spark, root, "labels"))
    scored = stats.select("doc_id", held_out().alias("held_out"),
                          model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
