"""Allow and block lists for URLs as Bloom filter cascades.

A cascade's first filter encodes the listed keys.  The next one encodes the
keys of the corpus that pass it wrongly, the one after that the listed keys
which pass the second, and so on until nothing passes wrongly.  For every key
of the corpus the answer is then exact, from filters alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetveil.session import materialize, ship_package

HASHES, BITS_PER_KEY, SEED = 7, 10, 42
#: The filters travel to every task; 400 million keys take this much.
MOST_BYTES = 512 << 20


@dataclass
class Cascade:
    """Exact membership for the keys it was built over."""

    levels: list[np.ndarray] = field(default_factory=list)

    def passes(self, level: int, keys: list[str]) -> np.ndarray:
        bits = self.levels[level]
        salt = f"{level}:"
        hashes = np.fromiter((xxhash.xxh64_intdigest(salt + k, SEED) for k in keys),
                             np.uint64, len(keys))
        low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
        found = np.ones(len(keys), bool)
        for i in range(HASHES):
            at = (low + np.uint64(i) * high) % np.uint64(64 * len(bits))
            found &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return found

    def contains(self, keys: list[str]) -> np.ndarray:
        listed = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for level in range(len(self.levels)):
            left = left[self.passes(level, [keys[i] for i in left])]
            listed[left] = level % 2 == 0
        return listed


def _filter(keys: DataFrame, level: int) -> np.ndarray:
    """The bits of one level; what reaches the driver is the filter itself."""
    words = keys.count() * BITS_PER_KEY // 64 + 1
    if 8 * words > MOST_BYTES:
        raise ValueError(f"a filter of {8 * words} bytes is more than tasks can hold; "
                         "judge the URLs by parts of the list")
    hashed = F.xxhash64(F.concat(F.lit(f"{level}:"), "key"))
    low, high = hashed.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(hashed, 32).bitwiseOR(1)
    at = F.explode(F.array(*[(low + i * high) % (64 * words) for i in range(HASHES)]))
    rows = keys.select(at.alias("at")).groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                 (F.col("at") % 64).cast("int"))).alias("bits")).toPandas()
    bits = np.zeros(words, np.uint64)
    bits[rows.word.to_numpy(np.int64)] = rows.bits.to_numpy(np.int64).view(np.uint64)
    return bits


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for ``listed`` keys that is exact over all ``universe`` keys."""
    cascade = Cascade()
    wanted = materialize(listed.select("key").distinct())
    others = universe.select("key").distinct().join(wanted, "key", "left_anti")
    while not wanted.isEmpty():
        level = len(cascade.levels)
        cascade.levels.append(_filter(wanted, level))
        passing = F.pandas_udf(lambda k: pd.Series(cascade.passes(level, list(k)), dtype=bool),
                               "boolean")
        wanted, others = materialize(others.where(passing("key"))), wanted
    return cascade


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit, longest host first: domains with path starts."""
    labels = host.split(".")
    starts = [path[:n] for n in lengths if n <= len(path)]
    return [".".join(labels[i:]) + start for i in range(len(labels)) for start in starts]


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``urls`` needs ``url``; columns of it that bear one of the new names are
    replaced.  ``rules`` has ``host``, ``path`` and ``verdict`` (allow or
    block).  A rule fits its host and all subdomains when the path starts
    with the rule's; the longest one decides, and a block wins over an allow
    of the same rule.  What no rule fits is allowed.  A null URL or one
    without ``://`` has an empty host and path.
    """
    ship_package(urls.sparkSession)
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict",
                         F.length("path").alias("length"))
    lengths = sorted(r.length for r in rules.select("length").distinct().collect())
    if not lengths:
        lengths = [0]
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})

    @F.pandas_udf("array<string>")
    def keys(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([rule_keys(h, p, lengths) for h, p in zip(hosts, paths)])

    universe = materialize(parts.select("host", "path").distinct()
                           .select(F.explode(keys("host", "path")).alias("key")).distinct())
    allowed, blocked = [build_cascade(rules.where(F.col("verdict") == v), universe)
                        for v in ("allow", "block")]

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        fitting = [rule_keys(h, p, lengths) for h, p in zip(hosts, paths)]
        flat = [k for keys in fitting for k in keys]
        allow, block = allowed.contains(flat), blocked.contains(flat)
        row = np.repeat(np.arange(len(fitting)), [len(k) for k in fitting])
        rules, verdicts = [None] * len(fitting), ["allow"] * len(fitting)
        for i in np.flatnonzero(allow | block):
            if len(flat[i]) > len(rules[row[i]] or ""):
                rules[row[i]], verdicts[row[i]] = flat[i], "block" if block[i] else "allow"
        return pd.DataFrame({"rule": rules, "verdict": verdicts})

    found = parts.withColumn("rule", judged("host", "path"))
    return found.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
