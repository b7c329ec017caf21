"""Near duplicates by SimHash fingerprints with a pigeonring candidate filter.

A fingerprint bit is set when over half of the text's shingle hashes have it
set.  Fingerprints within ``max_bits`` of each other are linked, and linked
ones form a group.

Candidates: cut the 64 bits into ``max_bits + 1`` consecutive segments on a
ring.  For any two fingerprints within ``max_bits`` some segment starts a
chain whose first ``k`` segments differ in at most ``k * max_bits /
(max_bits + 1)`` bits, for every ``k``.  So the first segment is equal and the
next differs in one bit at most, which leaves one of its halves equal: the
segment and that half are the bucket key.  Inside a bucket the longer chains
are tested, then the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.llm.common import documents, text_of
from fleetveil.llm.components import components
from fleetveil.session import materialize, ship_package

SEED = 42
#: Shingles hashed at a time, which bounds the memory a long text takes.
BLOCK = 100_000
#: Fingerprints of one bucket that meet in one task; larger buckets are cut
#: into parts, and every pair of parts is compared.
TILE = 4096


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased, repeats counted.

    A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    starts, ends = starts[:len(words) - last], ends[last:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of each row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.select("doc_id", simhash(text_of()).alias("fingerprint"))


def segment_bounds(max_bits: int) -> list[int]:
    return [64 * i // (max_bits + 1) for i in range(max_bits + 2)]


def _bits(column, start: int, end: int):
    """Bits start to end of a 64-bit number, counted from the top."""
    return F.shiftrightunsigned(F.call_function("shiftleft", column, F.lit(start)),
                                64 - (end - start))


def bucket_keys(column, max_bits: int):
    """The keys, two per segment, under which a fingerprint meets its links."""
    bounds = segment_bounds(max_bits)
    keys = []
    for i in range(max_bits + 1):
        own = _bits(column, bounds[i], bounds[i + 1])
        j = (i + 1) % (max_bits + 1)
        middle = (bounds[j] + bounds[j + 1]) // 2
        for half, (a, b) in enumerate([(bounds[j], middle), (middle, bounds[j + 1])]):
            keys.append(F.struct(F.lit(2 * i + half).alias("chain"), own.alias("own"),
                                 _bits(column, a, b).alias("half")))
    return F.array(*keys)


def _chains(max_bits: int) -> tuple[np.ndarray, list[int]]:
    """Per start and chain length the mask of its segments, and the budgets."""
    bounds, m = segment_bounds(max_bits), max_bits + 1
    segments = [((1 << (b - a)) - 1) << (64 - b) for a, b in zip(bounds, bounds[1:])]
    masks = [[sum(segments[(i + k) % m] for k in range(length)) for length in range(2, m + 1)]
             for i in range(m)]
    return np.array(masks, np.uint64), [length * max_bits // m for length in range(2, m + 1)]


def link_rows(tile: np.ndarray, chain: np.ndarray, marks: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by tile, the first row of each row's linked set.

    Rows are compared at distance 1, 2, ... until every pair of a tile has
    met; links only merge sets, so memory stays in proportion to the rows.
    """
    n = len(marks)
    first = np.arange(n)
    ends = np.searchsorted(tile, tile, side="right")
    masks, budgets = _chains(max_bits)
    left, step = np.flatnonzero(ends > first + 1), 1
    while left.size:
        differ = marks[left] ^ marks[left + step]
        near = left
        for k, budget in enumerate(budgets):
            ok = np.bitwise_count(differ & masks[chain[near] // 2, k]) <= budget
            near, differ = near[ok], differ[ok]
        _merge(first, near, near + step)
        step += 1
        left = left[left + step < ends[left]]
    return first


def _merge(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while True:
        x, y = first[a], first[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(first[first], first):
            first[:] = first[first]


def near_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits``.

    Each bucket gives at most one link per fingerprint in it, enough to
    connect what is linked there; pairs are never listed.
    """
    spark = marks.sparkSession
    ship_package(spark)
    keyed = marks.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), max_bits))
                         .alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    # A part meets itself and each other part once.
    tiles = (keyed.join(shared, "bucket").withColumns({"own": own, "parts": parts})
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("tile"), F.col("bucket.chain").alias("chain"), "fingerprint"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, rows)] if held else rows
            whole = int(np.searchsorted(held[0], held[0][-1]))  # the last tile may go on
            yield roots(*[x[:whole] for x in held])
            held = [x[whole:] for x in held]
        if held:
            yield roots(*held)

    def roots(tile, chain, mark) -> pa.RecordBatch:
        first = link_rows(tile, chain, mark.view(np.uint64), max_bits)
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(mark[moved]), pa.array(mark[first[moved]])],
                                          ["a", "b"])

    return (tiles.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(linked, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's
    own included.  A null text counts as empty and gets fingerprint 0, which
    is linked like any other.  Repeated rows give repeated results; a null
    id takes part, but names a group only where all ids are null.
    """
    prints = materialize(fingerprints(docs, shingle))
    marks = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_links(marks, max_bits))
    marked = marks.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    marked = marked.select("fingerprint", "first_id",
                           F.coalesce("component", "fingerprint").alias("component"))
    least = marked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = marked.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    groups = near_duplicates(documents(spark, root), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"), "component_id")
