"""Stage-timer and redeploy logs: parsing and latency summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAMPS_PER_STREAM = {"gps": 5, "img": 4}


def _stamps(line):
    return F.transform(F.split(line, ",", -1), lambda s: F.trim(s))


def classify_timer_lines(timer_log: DataFrame) -> DataFrame:
    """Each distinct line with its stamps and whether it is valid.

    Valid: exactly 5 (gps) or 4 (img) integer stamps that never decrease.
    """
    df = timer_log.dropDuplicates(["run_id", "line_no"])
    parts = _stamps(F.col("line"))
    expected = F.coalesce(*[F.when(F.col("stream") == s, F.lit(n))
                            for s, n in STAMPS_PER_STREAM.items()], F.lit(-1))
    all_int = F.forall(parts, lambda s: s.rlike(r"^[+-]?[0-9]+\z"))
    nums = F.transform(parts, lambda s: s.try_cast("bigint"))
    rising = F.forall(F.sequence(F.lit(1), F.greatest(F.size(nums) - 1, F.lit(1))),
                      lambda i: (F.size(nums) < 2) | (F.get(nums, i) >= F.get(nums, i - 1)))
    valid = ((F.size(parts) == expected) & all_int
             & F.forall(nums, lambda x: x.isNotNull()) & rising)
    return df.select("run_id", "stream", "line_no", "line", nums.alias("stamps"),
                     F.coalesce(valid, F.lit(False)).alias("valid"))


def stage_latency(timer_log: DataFrame) -> DataFrame:
    """Per valid line: stage s >= 1 lasts stamp s - stamp s-1; stage 0 is
    last - first."""
    valid = classify_timer_lines(timer_log).where(F.col("valid"))
    st = F.col("stamps")
    stages = F.concat(
        F.array(F.struct(F.lit(0).alias("stage"),
                         (F.element_at(st, -1) - F.element_at(st, 1)).alias("d"))),
        F.transform(F.sequence(F.lit(1), F.size(st) - 1),
                    lambda i: F.struct(i.alias("stage"), (F.get(st, i) - F.get(st, i - 1))
                                       .alias("d"))))
    return (valid.select("run_id", "stream", "line_no", F.explode(stages).alias("s"))
            .select("run_id", "stream", "line_no", F.col("s.stage").cast("int").alias("stage"),
                    F.col("s.d").cast("bigint").alias("duration_ns")))


def invalid_timer_lines(timer_log: DataFrame) -> DataFrame:
    """Number of invalid timer lines per run and stream."""
    return (classify_timer_lines(timer_log).where(~F.col("valid"))
            .groupBy("run_id", "stream").agg(F.count(F.lit(1)).alias("invalid_lines")))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: dict[str, float],
                      accuracy: int = 10_000) -> DataFrame:
    """Exact linearly interpolated percentiles per group, without holding a
    group in one task.

    A mergeable sketch (``percentile_approx``, rank error at most
    n / accuracy) brackets each target rank; rows below a bracket are only
    counted, and just the distinct values inside the brackets (about
    4 n / accuracy of them, with their counts) reach one task per group,
    where the exact order statistics are read off.  Rank r (0-based) of a
    sorted group is interpolated as in ``quantile_cont``:
    ``x[floor(pos)] + frac(pos) * (x[floor(pos) + 1] - x[floor(pos)])`` with
    ``pos = (n - 1) p``.
    """
    margin = 2.0 / accuracy
    probes = []
    for p in ps.values():
        probes += [max(p - margin, 0.0), min(p + margin, 1.0)]
    v = F.col(value)
    stats = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.percentile_approx(v, probes, accuracy).alias("_b")))
    j = df.select(*keys, value).join(stats, keys, "inner")
    # A group below 4 * accuracy rows is bounded, so all its distinct
    # values are used; larger groups use only their brackets, which then
    # reach several ranks past the sketch's error on both sides.
    small = F.col("_n") < F.lit(4 * accuracy)
    below, inside = [], small
    for i, name in enumerate(ps):
        lo, hi = F.col("_b")[2 * i], F.col("_b")[2 * i + 1]
        below.append(F.count(F.when(~small & (v < lo), 1)).alias(f"_below_{name}"))
        inside = inside | ((v >= lo) & (v <= hi))
    counts = j.groupBy(*keys).agg(*below)
    values = (j.where(inside).groupBy(*keys, value, "_n", "_b")
              .agg(F.count(F.lit(1)).alias("_c"))
              .join(counts, keys, "inner"))
    # The bracketed distinct values of a group are few (bounded above), so
    # a running count over them in one task is cheap.
    run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picks = []
    for i, (name, p) in enumerate(ps.items()):
        lo, hi = F.col("_b")[2 * i], F.col("_b")[2 * i + 1]
        mine = values.where(small | ((v >= lo) & (v <= hi)))
        mine = mine.withColumn("_upto", F.sum("_c").over(run))
        pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(float(p))
        k0 = F.floor(pos).cast("bigint") - F.col(f"_below_{name}")
        k1 = F.least(F.floor(pos).cast("bigint") + F.lit(1), F.col("_n") - F.lit(1)) \
            - F.col(f"_below_{name}")

        def holds(k):
            return (F.col("_upto") > k) & (F.col("_upto") - F.col("_c") <= k)
        x0 = F.max(F.when(holds(k0), v)).alias("_x0")
        x1 = F.max(F.when(holds(k1), v)).alias("_x1")
        frac = F.first(pos - F.floor(pos)).alias("_frac")
        picked = mine.groupBy(*keys).agg(x0, x1, frac).select(
            *keys, (F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0"))).alias(name))
        picks.append(picked)
    out = picks[0]
    for extra in picks[1:]:
        out = out.join(extra, keys, "inner")
    cols = list(ps)
    return out.select(*keys, *cols)


def latency_summary(stages: DataFrame) -> DataFrame:
    """Per run, stream and stage: n, min, mean, median, p95, max in ms.

    Percentiles are exact and interpolate linearly between order
    statistics; see ``exact_percentiles`` for how a run with a huge log
    is kept off a single task.
    """
    keys = ["run_id", "stream", "stage"]
    ms = stages.select(*keys, (F.col("duration_ns") / F.lit(1e6)).alias("ms"))
    basic = (ms.groupBy(*keys)
             .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.min("ms").alias("min_ms"),
                  F.avg("ms").alias("avg_ms"), F.max("ms").alias("max_ms")))
    pct = exact_percentiles(ms, keys, "ms", {"p50_ms": 0.5, "p95_ms": 0.95})
    return basic.join(pct, keys, "inner").select(
        *keys, "n", "min_ms", "avg_ms", "p50_ms", "p95_ms", "max_ms")


def latency_quantiles_approx(stages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stream and stage across all runs: exact n and approximate
    p50/p95/p99 in ms (rank error at most n / accuracy), from mergeable
    sketches that combine map-side."""
    ms = F.col("duration_ns") / F.lit(1e6)
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    return (stages.groupBy("stream", "stage")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("stream", "stage", "n", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")))


def latency_by_load(timer_log: DataFrame, span_ns: int = 1_000_000_000) -> DataFrame:
    """Per stream and load: records and their first-to-last latency in ms.

    A record's load is the number of records of its run and stream that
    started within ``span_ns`` up to its own start, itself included.  Runs
    are counted in slices of that span; a record also stands in the slice
    after its own, so a slice holds all that its records look back on and a
    long run is spread over many tasks.
    """
    stamps = F.col("stamps")
    records = classify_timer_lines(timer_log).where(F.col("valid")).select(
        "run_id", "stream", F.element_at(stamps, 1).alias("start"),
        ((F.element_at(stamps, -1) - F.element_at(stamps, 1)) / F.lit(1e6)).alias("ms"))
    slice_no = F.call_function("floor", F.col("start") / F.lit(span_ns).cast("decimal(20,0)"))
    copies = records.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    recent = (Window.partitionBy("run_id", "stream", "slice").orderBy("start")
              .rangeBetween(1 - span_ns, Window.currentRow))
    loads = (copies.withColumn("slice", slice_no + F.col("later"))
             .withColumn("load", F.count(F.lit(1)).over(recent))
             .where(F.col("later") == 0).select("stream", "load", "ms"))
    keys = ["stream", "load"]
    basic = loads.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("ms").alias("avg_ms"))
    return basic.join(exact_percentiles(loads, keys, "ms", {"p50_ms": 0.5, "p95_ms": 0.95}), keys)


def redeploy_summary(redeploy_log: DataFrame) -> DataFrame:
    """Per action (add / remove): n, min, mean, median, max in ms."""
    df = redeploy_log.dropDuplicates(["run_id", "line_no"])
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    ns = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    ms = F.col("_ns") / F.lit(1e6)
    rows = df.select("action", ns.alias("_ns")).where(F.col("_ns").isNotNull()) \
        .select("action", ms.alias("ms"))
    basic = (rows.groupBy("action")
             .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.min("ms").alias("min_ms"),
                  F.avg("ms").alias("avg_ms"), F.max("ms").alias("max_ms")))
    med = exact_percentiles(rows, ["action"], "ms", {"median_ms": 0.5})
    return basic.join(med, "action", "inner").select(
        "action", "n", "min_ms", "avg_ms", "median_ms", "max_ms")
