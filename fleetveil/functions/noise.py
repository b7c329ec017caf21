"""Repeatable Beta noise as Spark expressions.

A draw is a pure function of (seed, record key, purpose, draw numbers), so
the same seed gives the same rows under any partitioning, retry or replay.
Uniforms come from ``xxhash64``; Beta variates from Cheng's algorithm BA
("Generating beta variates with nonintegral shape parameters", CACM 21(4),
1978), which needs only ``ln`` and ``exp`` and so stays inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: About one attempt in five is rejected, so all 24 fail once in 10^16 draws.
MAX_ATTEMPTS = 24
_TWO_52 = float(2 ** 52)


def noise_key(seed, *parts) -> Column:
    """A 64-bit key for one record and purpose; draws hash it further."""
    cols = [F.lit(seed).cast("bigint")]
    for p in parts:
        cols.append(p if isinstance(p, Column) else F.lit(p))
    return F.xxhash64(*cols)


def uniform(key: Column, *parts) -> Column:
    """A uniform double in (0, 1) from the top 52 bits of a hash."""
    cols = [key] + [p if isinstance(p, Column) else F.lit(p) for p in parts]
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def beta_shape(mode, gamma):
    """Beta parameters (alpha, beta) with the given mode and concentration.

    ``f(x) = ((gamma - 2) x + 1) / (1 - x)``; ``(f(mode), gamma)`` when
    ``mode <= 0.5``, else ``(gamma, f(1 - mode))``.
    Works on Columns and on plain floats.
    """
    if isinstance(mode, Column):
        g = gamma if isinstance(gamma, Column) else F.lit(float(gamma))

        def f(x):
            return ((g - F.lit(2.0)) * x + F.lit(1.0)) / (F.lit(1.0) - x)
        low = mode <= F.lit(0.5)
        alpha = F.when(low, f(mode)).otherwise(g)
        beta = F.when(low, g).otherwise(f(F.lit(1.0) - mode))
        return alpha, beta
    g = float(gamma)

    def fp(x):
        return ((g - 2.0) * x + 1.0) / (1.0 - x)
    if mode <= 0.5:
        return fp(mode), g
    return g, fp(1.0 - mode)


def beta_draw(alpha: Column, beta: Column, key: Column, *parts,
              fallback: Column | None = None) -> Column:
    """One Beta(alpha, beta) variate, repeatable from ``key`` and ``parts``.

    Cheng's BA: with ``c = a + b`` and ``lam = 1 / min(a, b)`` when
    ``min <= 1`` else ``sqrt((c - 2) / (2ab - c))``, draw ``u1, u2``, set
    ``v = lam ln(u1 / (1 - u1))`` and ``w = a e^v``; accept ``w / (b + w)``
    when ``c ln(c / (b + w)) + (a + 1/lam) v - ln 4 >= ln(u1^2 u2)``.
    After ``MAX_ATTEMPTS`` rejections the fallback (the mode) is used.
    """
    c = alpha + beta
    mn = F.least(alpha, beta)
    lam = F.when(mn <= F.lit(1.0), F.lit(1.0) / mn).otherwise(
        F.sqrt((c - F.lit(2.0)) / (F.lit(2.0) * alpha * beta - c)))
    if fallback is None:
        fallback = F.when(alpha + beta > F.lit(2.0),
                          (alpha - F.lit(1.0)) / (alpha + beta - F.lit(2.0))
                          ).otherwise(alpha / (alpha + beta))
    ln4 = F.lit(math.log(4.0))
    # A fold over the attempts keeps the expression the same size whatever
    # the number of attempts; once one is accepted the rest only pass the
    # result on, so about 1.2 attempts are computed on average.
    start = F.struct(F.lit(False).alias("done"), fallback.cast("double").alias("x"))

    def attempt(acc, i):
        u1 = uniform(key, *parts, i, F.lit(1))
        u2 = uniform(key, *parts, i, F.lit(2))
        v = lam * F.log(u1 / (F.lit(1.0) - u1))
        w = alpha * F.exp(v)
        ok = (c * F.log(c / (beta + w)) + (alpha + F.lit(1.0) / lam) * v - ln4
              >= F.log(u1 * u1 * u2))
        accepted = F.struct(F.lit(True).alias("done"), (w / (beta + w)).alias("x"))
        return F.when(acc["done"], acc).when(ok, accepted).otherwise(acc)
    return F.aggregate(F.sequence(F.lit(0), F.lit(MAX_ATTEMPTS - 1)), start, attempt)["x"]
