"""Language of a text by naive Bayes on hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.llm.common import documents
from fleetveil.session import materialize, ship_package

#: N-grams of one to this many characters, in this many buckets.
LONGEST, BUCKETS = 3, 2 ** 16
#: Characters worked on at once, which bounds a task's memory.
SLICE = 2 ** 18
#: Keeps the broadcast matrix below 60 MB.
MOST_LANGUAGES = 200
UNKNOWN = "und"


@cache
def folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is none."""
    letters = (chr(i) for i in range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in letters], np.uint32)


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of ``text``, slice by slice.

    Letters are read in lower case, everything between words as one space, and
    the text as if a space stood before it.
    """
    before = np.array([32], np.uint64)
    for start in range(0, len(text), SLICE):
        part = text[start:start + SLICE].encode("utf-32-le", "replace")
        codes = np.append(before[-1:], folded()[np.frombuffer(part, np.uint32)])
        codes = np.append(before, codes[1:][(codes[1:] != 32) | (codes[:-1] != 32)])
        state, found = np.zeros(len(codes), np.uint64), []
        for n in range(min(LONGEST, len(codes))):
            state = (state[:len(codes) - n] * np.uint64(0x9E3779B1) + codes[n:] + np.uint64(1)) \
                * np.uint64(0x9E3779B97F4A7C15)
            # Those that lie wholly before this slice are counted already.
            found.append(state[max(len(before) - n, 0):] >> np.uint64(48))
        before = codes[1 - LONGEST:]
        yield np.concatenate(found).astype(np.int64)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``bucket`` and ``times`` over all rows of ``text`` and ``lang``.

    Bucket -1 counts the texts themselves.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
        for batch in batches:
            for text, lang in zip(*batch.columns):
                total = totals[lang.as_py()]
                total[-1] += 1
                for part in grams(text.as_py()):
                    total[:-1] += np.bincount(part, minlength=BUCKETS)
            if len(totals) > 100:
                yield from _rows(totals)
                totals.clear()
        yield from _rows(totals)

    return (labelled.select("text", "lang").mapInArrow(counted, "lang string, bucket int, times long")
            .groupBy("lang", "bucket").agg(F.sum("times").alias("times")))


def _rows(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        bucket = np.where(used == BUCKETS, -1, used)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(bucket, pa.int32()),
             pa.array(total[used])], ["lang", "bucket", "times"])


class LanguageModel:
    """Log probabilities: one row per bucket, one column per language."""

    def __init__(self, langs: list[str], prior: np.ndarray, matrix: np.ndarray):
        self.langs, self.prior, self.matrix = langs, prior, matrix

    def posteriors(self, texts: list[str]) -> np.ndarray:
        """One row per text with the probability of each language.

        The texts' n-grams are rows of a sparse matrix, which is multiplied
        with the log probabilities slice by slice.
        """
        logs = np.tile(self.prior, (len(texts), 1))
        owners, parts, held = [], [], 0
        for i, text in enumerate(texts):
            for part in filter(len, grams(text)):
                owners.append(i)
                parts.append(part)
                held += len(part)
                if held > SLICE:
                    self._add(logs, owners, parts)
                    owners, parts, held = [], [], 0
        if parts:
            self._add(logs, owners, parts)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def _add(self, logs: np.ndarray, owners: list[int], parts: list[np.ndarray]) -> None:
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        sums = np.add.reduceat(self.matrix[np.concatenate(parts)], starts, dtype=float)
        np.add.at(logs, owners, sums)


def fit(labelled: DataFrame) -> LanguageModel | None:
    """Learn from all rows of ``text`` and ``lang``; None if there are none.

    At most ``MOST_LANGUAGES`` languages: more is an error.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = materialize(gram_counts(known))
    langs = [r.lang for r in counts.where("bucket = -1").select("lang").orderBy("lang")
             .limit(MOST_LANGUAGES + 1).collect()]
    if len(langs) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    if not langs:
        return None
    table = counts.toPandas()  # at most one row per language and bucket
    column = {lang: i for i, lang in enumerate(langs)}
    times = np.zeros((BUCKETS + 1, len(langs)))
    times[table.bucket, table.lang.map(column)] = table.times
    texts, times = times[-1], times[:-1] + 0.5
    return LanguageModel(langs, np.log(texts / texts.sum()),
                         np.log(times / times.sum(axis=0)).astype(np.float32))


def predict(model: Broadcast, text: Column) -> Column:
    """Struct of ``lang_pred`` and its ``score``, the language's probability."""
    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        chances = model.value.posteriors(list(texts))
        best = chances.argmax(axis=1)
        return pd.DataFrame({"lang_pred": np.array(model.value.langs, object)[best],
                             "score": chances[np.arange(len(best)), best]})

    return predicted(text)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` as ``doc``, with ``lang_pred`` and ``score``.

    A null text, a text without a letter, and every text when nothing was
    learned get ``und`` with score 0.  Ties go to the first language by name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), text.alias("text"),
                       has_letter(text).alias("readable"))
    if model is None:
        return rows.select("doc", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = predict(docs.sparkSession.sparkContext.broadcast(model), F.col("text"))
    return rows.withColumn("found", found).select(
        "doc", F.when(F.col("readable"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("readable"), F.col("found.score")).otherwise(0.0).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every row of ``documents``."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return identify(docs.drop("lang"), model).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")
