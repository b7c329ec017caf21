"""Grid, rank probabilities, set scores and dummy lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetveil.operators.location import (dummy_set_score, dummy_trials, location_dummies,
                                          location_dummies_true_anchor, location_grid,
                                          rank_probabilities)


def readings(spark, n=40):
    rows = [(1 + i % 3, i, 48.985774202242 + i * 1e-5, 8.3942114974065 - i * 1e-5)
            for i in range(n)]
    return spark.createDataFrame(rows, "vehicle_id long, seq long, lat double, lon double")


def test_rank_probability_checks(spark):
    rp = {(r.r, r.e): r.prob for r in rank_probabilities(spark).where("r = 49").collect()}
    assert abs(rp[(49, 48)] - 0.0353896256) < 1e-9
    assert abs(rp[(49, 50)] - 0.0353896431) < 1e-9
    assert abs(rp[(49, 55)] - 0.0317171185) < 1e-9
    sums = rank_probabilities(spark).groupBy("r").agg(F.sum("prob").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums) and len(sums) == 100


def test_set_scores(spark):
    ds = dummy_set_score(spark)
    assert ds.count() == 4851
    got = {(r.a, r.b): r.score for r in ds.collect()}
    assert abs(got[(48, 50)] - 0.0359003559) < 1e-9
    assert abs(got[(50, 51)] - 0.0359003559) < 1e-9
    assert abs(got[(40, 55)] - 0.0195969913) < 1e-9
    assert abs(got[(20, 80)] - 0.0000111906) < 1e-9


def test_grid_cells(spark):
    g = {r.cell: (r.lat, r.lon) for r in location_grid(readings(spark, 1)).collect()}
    lat, lon = 48.985774202242, 8.3942114974065
    assert len(g) == 100 and g[55] == (lat, lon)
    assert abs(g[49][0] - (lat + 1e-4)) < 1e-12 and abs(g[49][1] - (lon - 4e-4)) < 1e-12


def test_dummy_laws(spark):
    out = location_dummies(spark, readings(spark), seed=11).collect()
    for r in out:
        pts = [(p.lat, p.lon) for p in r.location]
        assert len(set(pts)) == 3
    first = {r.seq: r.location[0] for r in out}
    p = first[0]
    assert abs(p.lat - (48.985774202242 + 1e-4)) < 1e-9
    assert abs(p.lon - (8.3942114974065 - 4e-4)) < 1e-9
    again = location_dummies(spark, readings(spark).repartition(5), seed=11).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_trials_are_distinct_and_skip_anchor(spark):
    t = dummy_trials(readings(spark), seed=5).collect()
    assert len(t) == 40 * 15
    assert all(len(set(r.ranks)) == 2 and 49 not in r.ranks for r in t)


def test_true_anchor_has_true_point_once(spark):
    rows = location_dummies_true_anchor(spark, readings(spark), seed=2).collect()
    base = {r.seq: (48.985774202242 + r.seq * 1e-5, 8.3942114974065 - r.seq * 1e-5)
            for r in rows}
    for r in rows:
        pts = [(p.lat, p.lon) for p in r.location]
        assert len(set(pts)) == 3 and pts.count(base[r.seq]) == 1


def test_nearest_place_matches_brute_force(spark):
    import random

    from fleetveil.operators.popularity import nearest_place

    rng = random.Random(5)
    # Made-up places in two catalogs and query points near and far away.
    places = [(i, 1 + i % 2, 49.0 + rng.uniform(-0.2, 0.2), 9.0 + rng.uniform(-0.3, 0.3), 0)
              for i in range(300)]
    points = [(1 + j % 2, 49.0 + rng.choice([0, 0.05, 1.5, -4.0]) + rng.uniform(-0.1, 0.1),
               9.0 + rng.choice([0, 0.1, -2.0, 6.0]) + rng.uniform(-0.1, 0.1)) for j in range(200)]
    p_df = spark.createDataFrame(places, "place_id long, catalog_id long, lat double, "
                                         "lon double, amount long")
    q_df = spark.createDataFrame(points, "catalog_id long, lat double, lon double")
    got = {(r.catalog_id, r.lat, r.lon): r.place_id for r in nearest_place(q_df, p_df).collect()}
    for cat, lat, lon in points:
        best = min((((lat - pl[2]) ** 2 + (lon - pl[3]) ** 2) ** 0.5, pl[0])
                   for pl in places if pl[1] == cat)
        assert got[(cat, lat, lon)] == best[1]
