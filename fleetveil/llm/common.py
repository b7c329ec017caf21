"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetveil.session import materialize
from fleetveil.tables import read_table

#: The ASCII white space that separates words.
SPACES = " \t\n\x0b\x0c\r"
#: One word, as a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def keep_one(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``key`` that ``kept`` holds, in full.

    The key is a struct, so nulls in it are equal to each other.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"))
    return keyed.join(kept.select("key"), "key").dropDuplicates(["key"]).select("doc.*")


def ranked(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with their ``place`` (from 1) in the given order.

    The table is sorted by ranges, so no task sees more than its share.
    ``rows`` should be a table scan: it is read once more to find the ranges,
    and rows that tie in ``order`` stand in any order, all in one range.
    """
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()))
    # The id holds the range's number in its upper bits and the row's below.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(F.shiftright("place", 33).alias("range")).agg(F.count("*").alias("rows"))
              .select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    within = F.col("place").bitwiseAND(F.lit(2 ** 33 - 1)) + 1
    return (placed.join(F.broadcast(starts), F.shiftright("place", 33) == F.col("range"))
            .withColumn("place", within + F.col("before")).drop("range", "before"))
