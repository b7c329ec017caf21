"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept and is written
as Parquet before the next one reads it.  All but the last return rows of
``documents`` with their columns unchanged:

1. ``quality`` drops texts that the quality classifier rejects;
2. ``exact_copies`` keeps one document of each class of equal texts;
3. ``near_copies`` keeps the document with the smallest id of each group of
   near duplicates;
4. ``mixture`` repeats or leaves out documents so that the sources reach
   their target weights to the word;
5. ``sequences`` packs what is left into token windows.

Null texts count as empty, repeated rows are copies of each other, an empty
table gives an empty result, and further columns of ``documents`` are kept
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.llm.common import SPACES, documents, keep_one, text_of
from fleetveil.llm.exact_dedup import exact_duplicates
from fleetveil.llm.mixing import cyclic_weights, first_words, mix, word_count
from fleetveil.llm.packing import default_tokenizer, pack
from fleetveil.llm.quality import ACCEPT, fit_on_labels, statistics
from fleetveil.llm.simhash import near_duplicates
from fleetveil.session import stage_folder
from fleetveil.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    stats = statistics(text_of())
    model = fit_on_labels(docs.select("doc_id", stats.alias("stats")),
                          read_table(spark, root, "labels"))
    return docs.where(model.score(stats) >= ACCEPT)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The longest original of each class of texts equal but for white space."""
    kept = exact_duplicates(docs).where("kept")
    digest = F.sha2(F.translate(text_of(), SPACES, ""), 256)
    return keep_one(docs, F.struct("doc_id", digest.alias("text_sha256"),
                                   F.length(text_of()).cast("bigint").alias("length")),
                    kept.select(F.struct("doc_id", "text_sha256", "length").alias("key")))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group within 3 bits by SimHash of three-word shingles."""
    name = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle=3, max_bits=3)
    return keep_one(docs, name, groups.select(F.col("component_id").alias("key")).distinct())


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them; source weights go 1, 2, 3, 1, ...

    The document on which a source's budget ends is also taken in part: its
    first words up to the budget.
    """
    mixed = mix(docs, word_count(), cyclic_weights(docs))
    whole = F.array_repeat(F.lit(0).cast("bigint"), F.col("times"))
    part = F.when(F.col("words") > 0, F.array("words")).otherwise(F.array().cast("array<bigint>"))
    taken = mixed.select("doc", F.explode(F.concat(whole, part)).alias("words"))
    text = F.when(F.col("words") > 0, first_words(F.col("doc.text"), F.col("words"))).otherwise(
        F.col("doc.text"))
    return taken.select([(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in windows of 2048 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [("quality", good_documents), ("exact_copies", without_copies),
          ("near_copies", without_near_copies), ("mixture", mixture), ("sequences", sequences)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    folder, rows = stage_folder(spark), documents(spark, root)
    for name, stage in STAGES:
        stage(spark, rows, root).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
    return rows
