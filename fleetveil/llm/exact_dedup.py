"""Exact duplicates by an extendible-hash index kept on shared files.

Texts are equal when they agree byte for byte after white space is taken
out.  Every distinct text becomes one index entry under its 64-bit key.  The
directory starts as one bucket and doubles until no bucket is overfull; each
bucket is a range of keys and one owner task resolves it, chaining the texts
that share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetveil.llm.common import SPACES, documents, text_of
from fleetveil.session import materialize

#: Leading key bits that the directory can tell apart, so at most 65,536 slots.
SLOT_BITS = 16


def build_directory(index: DataFrame, capacity: int) -> DataFrame:
    """Map each slot (leading key bits) to its bucket.

    ``index`` has one row per distinct text with its ``key``.  A bucket is
    named by the first slot of its range.  While a bucket holds more than
    ``capacity`` texts, its range is halved.
    """
    slots = materialize(index.groupBy(_slot().alias("slot")).agg(F.count("*").alias("texts"))
                        .withColumns({"bucket": F.lit(0).cast("bigint"), "depth": F.lit(0)}))
    for depth in range(SLOT_BITS):
        load = F.sum("texts").over(Window.partitionBy("bucket"))
        slots = slots.withColumn("split", (load > capacity) & (F.col("depth") == depth))
        if slots.where("split").isEmpty():
            break
        half = F.lit(SLOT_BITS - depth - 1)
        start = F.call_function("shiftleft", F.call_function("shiftright", "slot", half), half)
        slots = materialize(slots.select(
            "slot", "texts", F.when(F.col("split"), start).otherwise(F.col("bucket")).alias("bucket"),
            (F.col("depth") + F.col("split").cast("int")).alias("depth")))
    return slots.select("slot", "bucket")


def _slot():
    return F.shiftrightunsigned("key", 64 - SLOT_BITS)


def exact_duplicates(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """One row per document with the class of equal texts it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    result has ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``length`` (code points of the original text).  The
    longest original text stays, then the smallest id; of repeated rows with
    one id a single row is kept.  A null text counts as empty, all empty
    texts are equal, and a null id comes after all others.
    """
    text = text_of()
    entries = docs.select("doc_id", F.length(text).cast("bigint").alias("length"),
                          F.translate(text, SPACES, "").alias("stripped"))
    entries = entries.withColumn("key", F.xxhash64("stripped"))
    # The aggregation compares whole texts and combines copies before they are
    # shuffled; after it the text is only needed as a digest.
    texts = entries.groupBy("key", "stripped", "length").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    index = materialize(texts.select("key", F.sha2("stripped", 256).alias("text_sha256"),
                                     "length", "first_id", "copies"))
    directory = build_directory(index, capacity)
    owned = (index.join(F.broadcast(directory), _slot() == F.col("slot"))
             .repartition("bucket"))
    classes = owned.groupBy("bucket", "key", "text_sha256").agg(
        F.sum("copies").alias("group_size"),
        F.min(F.struct((-F.col("length")).alias("shortness"), F.col("first_id").isNull(),
                       "first_id")).alias("best"))
    classes = classes.select("key", "text_sha256", "group_size",
                             F.col("best.first_id").alias("keep_id"),
                             (-F.col("best.shortness")).alias("longest"))
    rows = entries.select("doc_id", "length", "key", F.sha2("stripped", 256).alias("text_sha256"))
    repeat = F.row_number().over(
        Window.partitionBy("doc_id", "text_sha256", "length").orderBy("key"))
    return (rows.withColumn("repeat", repeat).join(classes, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id"))
                     & (F.col("length") == F.col("longest")) & (F.col("repeat") == 1)).alias("kept"),
                    "text_sha256", "length"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of equal texts over the whole ``documents`` table."""
    return exact_duplicates(documents(spark, root)).drop("length")
