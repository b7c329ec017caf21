"""The bucketed ordered scan equals a plain per-key window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetveil.operators.sequence import Scan, ordered_scan


def test_scan_matches_unsplit_window(spark):
    rng = random.Random(3)
    rows = []
    for key in (1, 2, 3):
        for seq in range(rng.randint(1, 60)):
            val = rng.choice([None, rng.randint(-5, 5)])
            rows.append((key, seq, rng.randint(0, 40), val))
    # A key holding most rows, as a hot vehicle would.
    rows += [(9, s, s // 3, s % 7 if s % 4 else None) for s in range(300)]
    df = spark.createDataFrame(rows, "k long, seq long, t long, v long")
    scanned = ordered_scan(df, ["k"], ["t", "seq"], (F.col("t") / 5).cast("long"), {
        "s": Scan("sum", F.coalesce(F.col("v"), F.lit(0))),
        "n": Scan("count"),
        "last": Scan("last", F.col("v")),
        "pl": Scan("prev_last", F.col("v")),
        "prev": Scan("prev", F.col("v")),
        "next": Scan("next", F.col("v")),
        "pm": Scan("prev_max", F.col("v")),
    })
    w = Window.partitionBy("k").orderBy("t", "seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "k", "seq", F.sum(F.coalesce(F.col("v"), F.lit(0))).over(run).alias("s"),
        F.row_number().over(w).alias("n"), F.last("v", True).over(run).alias("last"),
        F.last("v", True).over(before).alias("pl"), F.lag("v").over(w).alias("prev"),
        F.lead("v").over(w).alias("next"), F.max("v").over(before).alias("pm"))
    cols = ["k", "seq", "s", "n", "last", "pl", "prev", "next", "pm"]
    got = sorted(tuple(r) for r in scanned.select(*cols).collect())
    want = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert got == want
