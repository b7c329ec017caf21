"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for links (``a``, ``b``).

    Alternates two contractions until nothing changes: every node first
    points its larger neighbours to its smallest one, then itself and its
    smaller neighbours.  Each halves path lengths, so long chains end in a
    logarithmic number of turns.  Nodes without links are left out, except
    that the smallest member of a component is given with itself.
    """
    stars = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("node"),
                                              F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where("low > node").join(least, "node").select(
            F.col("low").alias("node"), F.col("least").alias("low"))
        low = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(low, "node").where("low != least").select(
            F.col("low").alias("node"), F.col("least").alias("low"))
        stars = materialize(small.union(low).distinct())
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
                              ).first())
        if now == state:
            return stars.select("node", F.col("low").alias("component")).union(
                stars.select("low", "low").distinct())
        state = now
