"""Time conversions and small aggregates used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(seconds: Column, unit: str = "s") -> Column:
    """Sensor epoch time to a timestamp, rounded to the microsecond.

    ``unit="ms"`` reads the number as whole milliseconds (the fraction is
    cut), which reproduces the 1970 dates of a pipeline that mistook
    seconds for milliseconds.
    """
    if unit == "ms":
        return F.timestamp_millis(seconds.try_cast("bigint"))
    scale = {"s": 1e6, "us": 1.0}[unit]
    micros = F.round(seconds * F.lit(scale)).try_cast("bigint")
    return F.timestamp_micros(micros)


def parse_sensor_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.nnnnnnnnn' (UTC) to a timestamp.

    The nanoseconds are cut (not rounded) to microseconds; the zone is
    given explicitly so the session time zone plays no part.
    """
    cut = F.substring(F.trim(text), 1, 26)
    return F.to_timestamp(F.concat(cut, F.lit("Z")),
                          "yyyy-MM-dd HH:mm:ss.SSSSSSX")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def entropy(probs: Column) -> Column:
    """-sum p log2 p over p > 0, without normalising."""
    kept = F.filter(probs, lambda p: p > F.lit(0.0))
    return F.aggregate(kept, F.lit(0.0),
                       lambda acc, p: acc - p * F.log2(p))
