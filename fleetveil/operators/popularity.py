"""Place catalogs: popularity ranks, nearest places and use counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetveil.functions.geo import planar_distance
from fleetveil.operators.sequence import Scan, ordered_scan
from fleetveil.session import materialize

def popularity_rank(places: DataFrame) -> DataFrame:
    """0-based rank of each place in its catalog, least used first (a null
    count is 0), ties by place_id.

    Numbered by a bucketed ordered scan whose buckets follow the sort
    order (use count, then blocks of place ids), so even a catalog that
    holds most places is ranked by many tasks.
    """
    df = places.select("place_id", "catalog_id",
                       F.coalesce(F.col("amount"), F.lit(0)).cast("bigint").alias("amount"))
    bucket = F.struct(F.col("amount"), F.floor(F.col("place_id") / F.lit(65536)))
    ranked = ordered_scan(df, ["catalog_id"], ["amount", "place_id"], bucket,
                          {"_n": Scan("count")})
    return ranked.select("place_id", "catalog_id", "amount",
                         (F.col("_n") - 1).cast("int").alias("rank"))


RING_LEVELS = (0.001, 0.016)
BOUND_LEVELS = (1.0, 0.05, 0.005)
_PT = ["catalog_id", "lat", "lon"]


def _ring_level(pending: DataFrame, places: DataFrame, g: float) -> DataFrame:
    """Points whose nearest place lies in the 3 x 3 cells of size g around
    them (provably, when the best found is within g)."""
    pl = places.select("catalog_id", "place_id", F.col("lat").alias("p_lat"),
                       F.col("lon").alias("p_lon"),
                       F.floor(F.col("lat") / g).cast("bigint").alias("cy"),
                       F.floor(F.col("lon") / g).cast("bigint").alias("cx"))
    cy, cx = F.floor(F.col("lat") / g).cast("bigint"), F.floor(F.col("lon") / g).cast("bigint")
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probe = pending.select(*_PT, F.explode(offsets).alias("o")) \
        .select(*_PT, (cy + F.col("o.dy")).alias("cy"), (cx + F.col("o.dx")).alias("cx"))
    best = _closest(probe.join(pl, ["catalog_id", "cy", "cx"], "inner"))
    return best.where(F.col("distance") <= F.lit(g))


def _closest(cand: DataFrame) -> DataFrame:
    d = planar_distance(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
    return (cand.groupBy(*_PT)
            .agg(F.min_by(F.struct(d.alias("dist"), F.col("place_id")),
                          F.struct(d, F.col("place_id"))).alias("b"))
            .select(*_PT, F.col("b.place_id").alias("place_id"),
                    F.col("b.dist").alias("distance")))


def _box_distance():
    dy = F.greatest(F.col("min_lat") - F.col("lat"), F.col("lat") - F.col("max_lat"), F.lit(0.0))
    dx = F.greatest(F.col("min_lon") - F.col("lon"), F.col("lon") - F.col("max_lon"), F.lit(0.0))
    return F.sqrt(dy * dy + dx * dx)


def _bounded_descent(pending: DataFrame, places: DataFrame) -> DataFrame:
    """Exact nearest places by branch and bound over nested cell summaries.

    Each cell keeps one representative place and the bounding box of its
    places.  The distance to a representative bounds the nearest distance
    from above (U); a cell whose box is farther than U cannot hold the
    nearest place and is dropped before its children are opened.
    """
    keys = []
    pl = places.select("catalog_id", "place_id", F.col("lat").alias("p_lat"),
                       F.col("lon").alias("p_lon"))
    for i, g in enumerate(BOUND_LEVELS):
        pl = pl.withColumns({f"cy{i}": F.floor(F.col("p_lat") / g).cast("bigint"),
                             f"cx{i}": F.floor(F.col("p_lon") / g).cast("bigint")})
    pl = materialize(pl)
    kept = None
    point = Window.partitionBy(*_PT)
    for i, _g in enumerate(BOUND_LEVELS):
        keys = keys + [f"cy{i}", f"cx{i}"]
        cells = pl.groupBy("catalog_id", *keys).agg(
            F.min_by(F.struct(F.col("p_lat").alias("r_lat"), F.col("p_lon").alias("r_lon")),
                     F.col("place_id")).alias("rep"),
            F.min("p_lat").alias("min_lat"), F.max("p_lat").alias("max_lat"),
            F.min("p_lon").alias("min_lon"), F.max("p_lon").alias("max_lon"))
        parent = ["catalog_id", *keys[:-2]]
        cand = (pending.join(cells, "catalog_id", "inner") if kept is None
                else kept.select(*_PT, *keys[:-2], "_u").join(cells, parent, "inner"))
        rep_d = planar_distance(F.col("lat"), F.col("lon"), F.col("rep.r_lat"), F.col("rep.r_lon"))
        # The bound of a point: the nearest representative among its cells
        # (a small window over one point's candidate cells).
        u = F.min(rep_d).over(point)
        if kept is not None:
            u = F.least(u, F.col("_u"))
        kept = materialize(cand.withColumns({"_box_d": _box_distance(), "_u2": u})
                           .where(F.col("_box_d") <= F.col("_u2"))
                           .select(*_PT, *keys, F.col("_u2").alias("_u")).dropDuplicates())
    cand = kept.join(pl, ["catalog_id", *keys], "inner")
    return _closest(cand)


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct (catalog_id, lat, lon), the nearest place of that
    catalog by planar distance, ties to the smaller place_id.

    Points near a place resolve by a ring search on fine grids: at cell
    size g the places in the 3 x 3 cells around the point are compared,
    and when the best of them is within g no place outside can be nearer.
    The rest (points far from every place of their catalog) descend nested
    cell summaries with branch and bound, so they meet only the places on
    the side of the catalog that faces them, never the whole catalog.
    """
    pending = materialize(points.select(*_PT).distinct())
    resolved = []
    for g in RING_LEVELS:
        done = materialize(_ring_level(pending, places, g))
        resolved.append(done)
        pending = pending.join(done, _PT, "left_anti")
    resolved.append(materialize(_bounded_descent(pending, places)))
    out = resolved[0]
    for r in resolved[1:]:
        out = out.unionByName(r)
    return out


def popularity_update(places: DataFrame, releases: DataFrame) -> DataFrame:
    """Counts after adding one use per release row (``place_id``).

    The release counts aggregate map-side before the join, so a very
    popular place costs no more than any other.
    """
    counts = releases.groupBy("place_id").agg(F.count(F.lit(1)).alias("released"))
    before = F.coalesce(F.col("amount"), F.lit(0)).cast("bigint")
    return (places.join(counts, "place_id", "left")
            .select("place_id", "catalog_id", before.alias("amount_before"),
                    F.coalesce(F.col("released"), F.lit(0)).cast("bigint").alias("released"),
                    (before + F.coalesce(F.col("released"), F.lit(0))).cast("bigint")
                    .alias("amount_after")))


def nearest_place_releases(readings: DataFrame, homes: DataFrame,
                           places: DataFrame) -> DataFrame:
    """One release row per reading of a vehicle with a place catalog: the
    catalog's place nearest to the reading."""
    with_cat = readings.join(homes.where(F.col("catalog_id").isNotNull())
                             .select("vehicle_id", "catalog_id"), "vehicle_id", "inner")
    near = nearest_place(with_cat, places)
    return with_cat.join(near, ["catalog_id", "lat", "lon"], "inner") \
        .select("vehicle_id", "seq", "catalog_id", "place_id", "distance")
