"""Dummy places from a vehicle's own place catalog.

The real place of a reading is the catalog place nearest to it.  It is
released together with ``k - 1`` of the least used other places of the same
catalog, drawn without replacement, in a seeded random order.  Every released
place counts as used once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetveil.functions.noise import noise_key, uniform
from fleetveil.operators.popularity import (nearest_place_releases, popularity_rank,
                                            popularity_update)


def _with_choices(readings: DataFrame, homes: DataFrame, places: DataFrame,
                  pool: int) -> DataFrame:
    """Readings with their real place and the other places to draw from."""
    # One row of at most pool + 1 places per catalog, so that pool of them are
    # left when the real place is among them.
    least_used = (popularity_rank(places).where(F.col("rank") <= pool)
                  .join(places.select("place_id", "lat", "lon"), "place_id")
                  .groupBy("catalog_id").agg(F.array_sort(F.collect_list(
                      F.struct("rank", "place_id", "lat", "lon"))).alias("_least")))
    real = nearest_place_releases(readings, homes, places).join(
        places.select("place_id", "lat", "lon"), "place_id")
    others = F.slice(F.filter("_least", lambda p: p["place_id"] != F.col("place_id")), 1, pool)
    return real.join(least_used, "catalog_id").withColumn("_others", others)


def catalog_dummies(readings: DataFrame, homes: DataFrame, places: DataFrame, k: int = 3,
                    pool: int = 15, seed: int = 0) -> DataFrame:
    """Per reading ``released``: the real place and ``k - 1`` dummies.

    Dummies come from the ``pool`` least used other places.  Readings whose
    catalog has fewer than ``k`` places are in ``catalog_rejects``.
    """
    def place(p, u):
        return F.struct(u.alias("u"), p["place_id"].alias("place_id"), p["lat"].alias("lat"),
                        p["lon"].alias("lon"))

    draw = noise_key(seed, F.col("vehicle_id"), F.col("seq"), F.lit("catalog"))
    order = noise_key(seed, F.col("vehicle_id"), F.col("seq"), F.lit("catalog-order"))
    drawn = F.slice(F.array_sort(F.transform(
        "_others", lambda p: place(p, uniform(draw, p["place_id"])))), 1, k - 1)
    real = F.struct("place_id", "lat", "lon")
    mixed = F.array_sort(F.transform(
        F.concat(F.array(place(real, F.lit(0.0))), drawn),
        lambda p: place(p, uniform(order, p["place_id"]))))
    ready = _with_choices(readings, homes, places, pool).where(F.size("_others") >= k - 1)
    return ready.select("vehicle_id", "seq", "catalog_id", F.transform(
        mixed, lambda p: F.struct(p["place_id"], p["lat"], p["lon"])).cast(
        "array<struct<place_id:bigint,lat:double,lon:double>>").alias("released"))


def catalog_rejects(readings: DataFrame, homes: DataFrame, places: DataFrame, k: int = 3,
                    pool: int = 15) -> DataFrame:
    """Readings that ``catalog_dummies`` cannot release, with the reason."""
    offered = _with_choices(readings, homes, places, pool).select(
        "vehicle_id", "seq", F.size("_others").alias("_n"))
    reason = F.when(F.col("_n").isNull(), F.lit("no_catalog")).when(
        F.col("_n") < k - 1, F.lit("small_catalog"))
    return (readings.select("vehicle_id", "seq").join(offered, ["vehicle_id", "seq"], "left")
            .select("vehicle_id", "seq", reason.alias("reason")).where(F.col("reason").isNotNull()))


def catalog_use_counts(places: DataFrame, released: DataFrame) -> DataFrame:
    """Use counts after counting every released place once per release."""
    uses = released.select(F.explode("released").alias("p")).select("p.place_id")
    return popularity_update(places, uses)
