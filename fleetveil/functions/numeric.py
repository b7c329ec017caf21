"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  nan, inf, N/A and hex do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# The same, but too short to overflow a double.
SHORT_DECIMAL_PATTERN = (r"^[+-]?([0-9]{1,99}[.]?[0-9]{0,99}|[.][0-9]{1,99})"
                         r"([eE][+-]?[0-9]{1,2})?\z")
# An integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An integer id in a command: optional minus and ASCII digits.
COMMAND_ID_PATTERN = r"^-?[0-9]+\z"

_INF = float("inf")


def finite_double(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    value = text.try_cast("double")
    return (F.when(text.rlike(SHORT_DECIMAL_PATTERN), value)
            .when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) != F.lit(_INF)), value))


def strict_int(text: Column, pattern: str = INTEGER_PATTERN) -> Column:
    """The text as an int when it is all digits (with a sign) and fits."""
    return F.when(text.rlike(pattern), text.try_cast("int"))


def strict_long(text: Column, pattern: str = INTEGER_PATTERN) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def clamp(x: Column, lo, hi) -> Column:
    """Limit ``x`` to ``[lo, hi]``; null stays null and NaN stays NaN.

    A bare ``least(greatest(...))`` would turn null into ``lo`` and NaN
    into ``hi``.
    """
    lo, hi = F.lit(lo) if not isinstance(lo, Column) else lo, \
        F.lit(hi) if not isinstance(hi, Column) else hi
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(x), x)
            .otherwise(F.least(F.greatest(x, lo), hi)))


def round_half_ceiling(x: Column, digits: int) -> Column:
    """Round with halves towards +infinity: -2.5 to 0 digits gives -2.

    Spark's ``round`` sends halves away from zero (-3), so this is
    ``floor(x * 10^d + 0.5) / 10^d``.
    """
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def percent_label(x: Column, digits: int = 2) -> Column:
    """Percent text with at most ``digits`` decimals and a ``\\%`` suffix.

    Halves go to even, trailing zeros and a bare point are dropped: 0.5
    gives ``50\\%``.  ``x`` is the share in [0, 1].
    """
    pattern = "#." + "#" * digits if digits > 0 else "#"
    text = F.call_function("format_number", x * F.lit(100.0), F.lit(pattern))
    return F.concat(text, F.lit("\\%"))
