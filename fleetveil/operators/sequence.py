"""Per-key ordered scans that stay parallel when one key is huge.

Running counts, last-known values and previous-row values per vehicle are
the backbone of policy control.  A plain ``Window.partitionBy("vehicle_id")``
puts all of one vehicle's rows into one task; when one vehicle sends a
third of the fleet's data that task holds a third of the job.

``ordered_scan`` splits each key further by a *bucket* column that never
decreases along the order (for event time: the hour of ``ts``).  Each
``(key, bucket)`` partition is scanned by an ordinary window, a one-row
summary per bucket is aggregated map-side, a tiny window over the summaries
gives every bucket the state carried in from the buckets before it, and a
join on ``(key, bucket)`` - which reuses the window's hash partitioning -
combines the two.  The result equals the unsplit window exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
_BKT = "_scan_bucket"
_FIRST = "_scan_first"
_LAST = "_scan_last"


@dataclass(frozen=True)
class Scan:
    """One running value.

    kind:
      ``sum``       inclusive running sum of ``expr``
      ``count``     inclusive row number (1-based)
      ``last``      last non-null ``expr`` up to and including the row
      ``prev_last`` last non-null ``expr`` strictly before the row
      ``prev``      ``expr`` of the previous row (null for the first)
      ``next``      ``expr`` of the next row (null for the last)
      ``prev_max``  largest ``expr`` strictly before the row
    """

    kind: str
    expr: Column | None = None


def time_bucket(ts: Column, width_us: int = HOUR_US) -> Column:
    """Bucket number of an event time; null times share one bucket."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(width_us)),
                      F.lit(-(2 ** 62))).cast("bigint")


def ordered_scan(df: DataFrame, keys: list[str], order: list[str],
                 bucket: Column, scans: dict[str, Scan]) -> DataFrame:
    """Add one column per entry of ``scans``.

    ``keys`` must be non-null (an empty list scans the whole table, still
    split by bucket); ``order`` lists ascending sort columns that
    make the order total within a key; ``bucket`` must not decrease along
    that order.
    """
    df = df.withColumn(_BKT, bucket)
    part = [*keys, _BKT]
    w = Window.partitionBy(*part).orderBy(*order)
    w_incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w.rowsBetween(Window.unboundedPreceding, -1)
    order_key = F.struct(*[F.col(c) for c in order])

    # Every summary reads a window output, so Catalyst cannot push the
    # aggregate below the window: both branches then share one shuffle of
    # the input (exchange reuse) and an expensive input is computed once.
    needs_edges = any(s.kind in ("prev", "next") for s in scans.values())
    window_cols = {}
    if needs_edges:
        window_cols[_FIRST] = F.lag(F.lit(1)).over(w).isNull()
        window_cols[_LAST] = F.lead(F.lit(1)).over(w).isNull()
    aggs = []
    for name, s in scans.items():
        loc = f"_l_{name}"
        lc = F.col(loc)
        if s.kind == "sum":
            window_cols[loc] = F.sum(s.expr).over(w_incl)
            agg = F.max_by(lc, order_key)
        elif s.kind == "count":
            window_cols[loc] = F.row_number().over(w)
            agg = F.max(lc)
        elif s.kind == "last":
            window_cols[loc] = F.last(s.expr, True).over(w_incl)
            agg = F.max_by(lc, order_key)
        elif s.kind == "prev_last":
            window_cols[loc] = F.last(s.expr, True).over(w_excl)
            agg = F.max_by(F.coalesce(s.expr, lc), order_key)
        elif s.kind == "prev":
            window_cols[loc] = F.lag(s.expr).over(w)
            agg = F.max_by(F.when(F.col(_LAST), s.expr), F.when(F.col(_LAST), order_key))
        elif s.kind == "next":
            window_cols[loc] = F.lead(s.expr).over(w)
            agg = F.max_by(F.when(F.col(_FIRST), s.expr), F.when(F.col(_FIRST), order_key))
        elif s.kind == "prev_max":
            window_cols[loc] = F.max(s.expr).over(w_excl)
            agg = F.max(F.greatest(s.expr, lc))
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")
        aggs.append(agg.alias(f"_b_{name}"))
    local = df.withColumns(window_cols)

    # Summaries are computed from the windowed rows, which are already
    # hash-partitioned by (keys, bucket): the aggregate adds no shuffle.
    summary = local.groupBy(*part).agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy(_BKT)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, s in scans.items():
        b = F.col(f"_b_{name}")
        if s.kind in ("sum", "count"):
            c = F.coalesce(F.sum(b).over(before), F.lit(0))
        elif s.kind in ("last", "prev_last"):
            c = F.last(b, True).over(before)
        elif s.kind == "prev":
            c = F.lag(b).over(wb)
        elif s.kind == "prev_max":
            c = F.max(b).over(before)
        else:
            c = F.lead(b).over(wb)
        carry_cols.append(c.alias(f"_c_{name}"))
    carry = summary.select(*part, *carry_cols)

    out = local.join(carry, on=part, how="inner")
    values = {}
    for name, s in scans.items():
        loc, car = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if s.kind in ("sum", "count"):
            val = loc + car
        elif s.kind in ("last", "prev_last"):
            val = F.coalesce(loc, car)
        elif s.kind == "prev":
            val = F.when(F.col(_FIRST), car).otherwise(loc)
        elif s.kind == "prev_max":
            val = F.greatest(loc, car)
        else:
            val = F.when(F.col(_LAST), car).otherwise(loc)
        values[name] = val
    out = out.withColumns(values)
    drop = [_BKT] + [f"_l_{n}" for n in scans] + [f"_c_{n}" for n in scans]
    if needs_edges:
        drop += [_FIRST, _LAST]
    return out.drop(*drop)
