"""Mix sources to target weights, cut at each source's exact budget.

Documents get hash-random keys and stand in key order within their source.
Running word counts along that order decide where each source's budget is
spent; a budget above the source's size repeats whole epochs first.  The
running counts are distributed: sums per key range, prefix sums over the
ranges, then a running sum inside each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetveil.llm.common import WORD, documents, text_of
from fleetveil.session import materialize

#: Leading key bits that name a range: the keys of a source fall evenly into
#: 4,096 ranges, so even a source with most of the rows is spread out.
RANGE_BITS = 12


def word_count() -> Column:
    return F.regexp_count(text_of(), F.lit(WORD)).cast("bigint")


def _named(source: str) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def share_out(sources: DataFrame, total: int, max_epochs: int) -> DataFrame:
    """Add ``target``: each source's part of ``total`` by ``weight``.

    No source gets more than ``max_epochs`` times its ``source_size``; what
    is above is shared again by weight among the others until none is above.
    Only two sums reach the driver in each turn.
    """
    most = F.col("source_size") * F.lit(max_epochs)
    level = 0.0
    while True:
        full = most <= F.col("weight") * F.lit(level)
        spent, weight = sources.agg(F.sum(F.when(full, most)),
                                    F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (spent or 0)) / weight if weight else level
        if higher <= level:
            return sources.withColumn(
                "target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))
        level = higher


def mix(docs: DataFrame, size: Column, weights: DataFrame, seed: int = 0,
        max_epochs: int = 3) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with how much of it the mix takes.

    ``docs`` needs ``doc_id`` and ``source``, and ``size`` counts a row's
    words; ``weights`` has ``source`` and an integer ``weight`` (a missing
    one is 0), null being a source of its own.  The result has ``doc`` (the
    whole input row), ``size``, ``source_size``, ``target``, ``times`` (whole
    copies taken) and ``words`` (the first words of one more copy).  All
    targets together are the size of the table, and a source's budget ends at
    its target to the word.  A source without words is taken once.  Rows with
    equal id and size are interchangeable, so a rerun with the same seed takes
    the same words.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    part = F.shiftrightunsigned(key, 64 - RANGE_BITS)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _named("source").alias("from"),
                       size.alias("size"), key.alias("key"), part.alias("part"))
    ranges = materialize(rows.groupBy("from", "part").agg(F.sum("size").alias("words")))
    weighted = weights.select(_named("source").alias("from"), "weight")
    sources = materialize(
        ranges.groupBy("from").agg(F.sum("words").alias("source_size"))
        .join(weighted, "from", "left").fillna(0, "weight"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    earlier = Window.partitionBy("from").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(share_out(sources, total, max_epochs), "from")
              .select("from", "part", "before", "source_size", "target"))
    inside = Window.partitionBy("from", "part").orderBy("key", "doc.doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = rows.withColumn("running", F.sum("size").over(inside)).join(starts, ["from", "part"])
    start = F.col("before") + F.col("running") - F.col("size")
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(budget / F.col("source_size"))).otherwise(F.lit(1))
    left = budget - epochs * F.col("source_size") - start
    whole = (F.col("size") > 0) & (left >= F.col("size")) | (F.col("size") == 0) & (left > 0)
    return placed.select(
        "doc", "size", "source_size", "target", (epochs + whole.cast("int")).cast("int").alias("times"),
        F.when(whole, F.lit(0)).otherwise(F.greatest(F.least(left, F.col("size")), F.lit(0)))
        .cast("bigint").alias("words"))


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its ``words``-th word."""
    parts = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(parts, F.lit(1), words.cast("int")), "")


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over the sources by name; null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn("weight", place % cycle + 1)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole ``documents`` table, one row per document."""
    docs = materialize(documents(spark, root).select(
        "doc_id", "source", word_count().alias("size")))
    return mix(docs, F.col("size"), cyclic_weights(docs)).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("times") * F.col("size") + F.col("words")).alias("taken"))
