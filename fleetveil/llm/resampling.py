"""Draw documents whose words are spread like those of a target corpus.

Every run of words is a feature, hashed into a bucket by the CRC-32 of its
bytes.  A document's weight is the mean log ratio of its buckets' shares in
the target and in the documents, and Gumbel noise turns weights into a random
draw without replacement.  Most features repeat: the CRC states of frequent
words and word pairs are looked up, all others are computed from their bytes.
Which features are looked up changes the speed only, never a result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.llm.common import documents, ranked
from fleetveil.session import materialize, ship_package
from fleetveil.tables import read_table

BUCKETS = 10_000
#: Features that are looked up: at most this many of each kind, and none longer
#: than this many bytes, so the broadcast tables stay below 10 MB.
HEAD, HEAD_BYTES = 50_000, 40

_ASCII = bytes(range(128))
#: ASCII letters in lower case and digits stay, other ASCII bytes part words.
_FOLD = bytes(c if chr(c).isalnum() else 32 for c in _ASCII.lower()) + bytes(range(128, 256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class WordStates(dict):
    """CRC-32 state after a word; those not held are computed, not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairStates(dict):
    """CRC-32 state after two words with a space between them."""

    def __init__(self, pairs: dict, words: WordStates):
        super().__init__(pairs)
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.words[pair[0]])


class Features:
    """Buckets of all runs of one to ``longest`` words of a text."""

    def __init__(self, longest: int, words: list[bytes] = (), pairs: list[bytes] = ()):
        self.longest = longest
        self.words = WordStates((w, crc32(w)) for w in words)
        self.pairs = PairStates({tuple(p.split(b" ")): crc32(p) for p in pairs}, self.words)

    def buckets(self, words: list[bytes]) -> np.ndarray:
        found = [list(map(self.words.__getitem__, words))]
        if self.longest > 1:
            found.append(list(map(self.pairs.__getitem__, zip(words, words[1:]))))
        for more in range(2, self.longest):
            found.append([crc32(b" " + w, s) for w, s in zip(words[more:], found[-1])])
        return np.concatenate([np.array(run, np.int64) for run in found]) % BUCKETS


def frequent(texts: DataFrame, longest: int) -> Features:
    """The features whose states are worth a lookup, counted over all ``texts``.

    A task keeps a bounded number of counts: when there are too many, all are
    lowered by the median and the rare ones go.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [Counter() for _ in range(min(longest, 2))]
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                kinds[0].update(words)
                if longest > 1:
                    kinds[1].update(map(b" ".join, zip(words, words[1:])))
                for kind in kinds:
                    if len(kind) > 4 * HEAD:
                        _lower(kind)
        for words_in, kind in enumerate(kinds, 1):
            top = [(f, n) for f, n in kind.most_common(HEAD) if len(f) <= HEAD_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array([words_in] * len(top), pa.int32()), pa.array([f for f, _ in top], pa.binary()),
                 pa.array([n for _, n in top], pa.int64())], ["words", "feature", "times"])

    counts = materialize(texts.mapInArrow(counted, "words int, feature binary, times long")
                         .groupBy("words", "feature").agg(F.sum("times").alias("times")))
    heads = [[bytes(r.feature) for r in counts.where(F.col("words") == n)
              .orderBy(F.desc("times"), "feature").limit(HEAD).collect()]
             for n in range(1, min(longest, 2) + 1)]
    return Features(longest, *heads)


def _lower(counts: Counter) -> None:
    middle = int(np.median(np.fromiter(counts.values(), np.int64, len(counts))))
    kept = {f: n - middle for f, n in counts.items() if n > middle}
    counts.clear()
    counts.update(kept)


def bucket_totals(texts: DataFrame, features) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features.value.buckets(words_of(text.as_py())),
                                     minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         ["bucket", "times"])

    total = np.zeros(BUCKETS, np.int64)
    for row in (texts.mapInArrow(summed, "bucket long, times long")
                .groupBy("bucket").agg(F.sum("times").alias("times")).collect()):
        total[row.bucket] = row.times  # one row per bucket
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    source, target = source.astype(float), target.astype(float)
    ratio = ((target + 1) * (source.sum() + BUCKETS)) / ((source + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(seed: int, doc_id: str = "doc_id") -> Column:
    """Thousandths of a standard Gumbel variate, fixed by seed and id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 2.0 ** 32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2,
             least_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Every row gives ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``: the place in the draw, or null.  A null
    or empty text has no features and weight 0 and is never drawn.  Equal
    scores go by id (null last); repeated rows take a place each.  An empty
    ``target`` still counts as evenly spread; without documents the result is
    empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("text").cast("binary"))
    features = spark.sparkContext.broadcast(frequent(texts, longest))
    gain = gains(bucket_totals(texts, features),
                 bucket_totals(target.select(F.col("text").cast("binary")), features))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(rows: pd.Series) -> pd.DataFrame:
        out = []
        for text in rows:
            words = words_of(text)
            found = gain[features.value.buckets(words)]
            out.append((len(words), len(found), int(found.sum()) // max(len(found), 1)))
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    scored = materialize(
        docs.select("doc_id", weighed(F.col("text").cast("binary")).alias("w"))
        .select("doc_id", "w.*", (F.col("w.weight") + noise(seed)).alias("score"),
                (F.col("w.n_words") < least_words).alias("short"),
                F.monotonically_increasing_id().alias("row")))
    drawn = scored.where("not short").count() * percent // 100
    order = ["short", F.desc("score"), F.asc_nulls_last("doc_id"), "row"]
    return ranked(scored, *order).select(
        "doc_id", "n_features", "weight", "score",
        F.when(~F.col("short") & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of ``documents``, drawn towards the words of ``benchmark``."""
    return resample(documents(spark, root), read_table(spark, root, "benchmark"),
                    longest=1, seed=2024)
