"""Exact top-k inner products, accumulated term at a time.

Vectors become integers, and each component that is not zero is a weighted
term.  Rows are packed into blocks: candidates as postings (per term, the rows
that hold it), queries as their own terms.  Each term of a query adds its
weighted postings to a dense array of scores.  Every query keeps its best few
of each block, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetveil.session import ship_package
from fleetveil.tables import read_table

#: Vectors of one packed block.
BLOCK = 8192
STEPS = 256
#: A packed block: its ids in order, and a sparse matrix of weights by its lines.
PACKED = "ids binary, edges binary, places binary, weights binary"


def usable(vector: Column) -> Column:
    """Neither null nor holding null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False))


class Lines(NamedTuple):
    """A sparse matrix: line ``i`` has the places and weights from edge ``i`` to the next."""

    edges: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    def line(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(*self.edges[i:i + 2]) if i + 1 < len(self.edges) else slice(0)
        return self.places[part], self.weights[part]


def lines(line: np.ndarray, place: np.ndarray, weight: np.ndarray, n: int) -> Lines:
    order = np.lexsort((place, line))
    return Lines(np.searchsorted(line[order], np.arange(n + 1)), place[order], weight[order])


def _packed(by_term: bool):
    """Rows to blocks, with a line for each term or else for each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids = part.column(0).to_numpy()
                order = np.argsort(ids, kind="stable")
                vectors = part.column(1).take(pa.array(order))
                sizes = vectors.value_lengths().to_numpy()
                weight = np.floor(STEPS * vectors.flatten().to_numpy().astype(float))
                row = np.repeat(np.arange(len(ids)), sizes)
                term = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                row, term, weight = (x[weight != 0] for x in (row, term, weight))
                packed = lines(term, row, weight, int(sizes.max())) if by_term \
                    else lines(row, term, weight, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in (ids[order], *packed)],
                    ["ids", "edges", "places", "weights"])
    return run


def _unpacked(block: dict) -> tuple[np.ndarray, Lines]:
    ids, edges, places = (np.frombuffer(block[x], "i8") for x in ("ids", "edges", "places"))
    return ids, Lines(edges, places, np.frombuffer(block["weights"]))


def best_of_block(own: np.ndarray, queries: Lines, ids: np.ndarray, postings: Lines,
                  k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, positions and scores of its ``k`` best candidates.

    ``ids`` ascend, so among equal scores the first positions win.
    """
    for query, name in enumerate(own):
        scores = np.zeros(len(ids))
        for term, weight in zip(*queries.line(query)):
            rows, weights = postings.line(term)
            scores[rows] += weight * weights
        scores[ids == name] = -np.inf
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        near = np.flatnonzero((scores >= least) & (scores > -np.inf))
        near = near[np.argsort(-scores[near], kind="stable")[:k]]
        yield near, scores[near]


def top_scores(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other rows for each row that ``queries`` selects.

    ``vectors`` needs ``vec_id`` and ``embedding``.  The result has
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  Rows without an id or a usable vector take no part,
    a shorter vector ends in zeros, repeated queries count once, and a
    repeated candidate fills as many ranks as it has rows.  An empty table gives
    no rows.  Scores are exact below 2**53.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    asked = rows.where(queries).dropDuplicates(["vec_id"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                (own, terms), (ids, postings) = _unpacked(pair["asked"]), _unpacked(pair["block"])
                found = [(np.full(len(at), name), ids[at], score.astype("i8")) for name, (at, score)
                         in zip(own, best_of_block(own, terms, ids, postings, k))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)],
                    ["query_id", "vec_id", "score"])

    # The stated queries meet all rows in packed blocks, not row by row.
    pairs = asked.mapInArrow(_packed(False), PACKED).select(F.struct("*").alias("asked")).crossJoin(
        rows.mapInArrow(_packed(True), PACKED).select(F.struct("*").alias("block")))
    best = pairs.mapInArrow(scored, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Every fiftieth vector of ``embeddings`` against the whole table."""
    return top_scores(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
