"""Resolve catalog ids to techniques and apply them to records.

Every catalog entry becomes one branch of a ``CASE`` on the record's
policy id, so a policy switch loads nothing at run time: all branches are
in the plan.  User techniques plug in through ``register_technique``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.operators.location import (DEFAULT_ANCHOR, location_dummies_column,
                                          location_passthrough)
from fleetveil.operators.speed import speed_walk
from fleetveil.sources.catalog import policy_catalog

MAX_CATALOG_ROWS = 10_000

# Built-in technique names of the catalog, per kind.
SPEED_SUPPRESS = "speed.suppress"
SPEED_WALK = "speed.bounded_walk"
LOCATION_IDENTITY = "location.identity"
LOCATION_DUMMIES = "location.grid_dummies"
IMAGE_IDENTITY = "image.identity"
IMAGE_PIXELATE = "image.pixelate"
IMAGE_BLUR = "image.blur"
IMAGE_BLACKOUT = "image.blackout"


@dataclass(frozen=True)
class Technique:
    kind: str
    policy_id: int
    name: str
    params: dict = field(default_factory=dict)

    def num(self, key: str, default: float) -> float:
        value = self.params.get(key)
        return float(value) if value is not None else float(default)


def technique_table(catalog: DataFrame) -> dict[tuple[str, int], Technique]:
    """The catalog as a dict keyed by (kind, policy_id).

    The catalog is a configuration table of a handful of rows; it is
    checked to stay small before it is brought to the driver.
    """
    resolved = policy_catalog(catalog)
    rows = resolved.limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError("technique catalog is too large")
    return {(r["kind"], r["policy_id"]): Technique(r["kind"], r["policy_id"],
                                                   r["technique"], dict(r["params"] or {}))
            for r in rows}


def of_kind(table: dict, kind: str) -> list[Technique]:
    return sorted((t for (k, _), t in table.items() if k == kind),
                  key=lambda t: t.policy_id)


# User techniques: name -> fn(value Column, params dict) -> Column.  A
# function may return an array Column to turn one value into many.
_CUSTOM: dict[str, Callable[[Column, dict], Column]] = {}


def register_technique(name: str, fn: Callable[[Column, dict], Column]) -> None:
    """Make a user technique available to catalog entries named ``name``."""
    _CUSTOM[name] = fn


def custom_technique_column(value: Column, technique: Technique) -> Column:
    if technique.name not in _CUSTOM:
        raise KeyError(f"no technique registered under {technique.name!r}")
    return _CUSTOM[technique.name](value, technique.params)


def apply_speed(df: DataFrame, table: dict, seed: int,
                policy_col: str = "speed_policy") -> DataFrame:
    """Replace ``vel`` per row by the speed technique its policy id selects.

    Walk techniques remember their last output only while a vehicle stays
    on the same policy id: each run of equal ids is walked on its own.
    """
    techniques = of_kind(table, "SPEED")
    walks = [t for t in techniques if t.name == SPEED_WALK]
    parts = []
    policy = F.col(policy_col)
    stateless = df.where(~policy.isin(*[t.policy_id for t in walks]) | policy.isNull()) \
        if walks else df
    vel = F.lit(None).cast("double")
    for t in techniques:
        if t.name == SPEED_SUPPRESS:
            vel = F.when(policy == t.policy_id, F.lit(0.0)).otherwise(vel)
        elif t.name in _CUSTOM:
            vel = F.when(policy == t.policy_id,
                         custom_technique_column(F.col("vel"), t)).otherwise(vel)
        elif t.name != SPEED_WALK:
            raise ValueError(f"unknown speed technique {t.name!r}")
    parts.append(stateless.withColumn("vel", vel))
    for t in walks:
        parts.append(speed_walk(df, lo=t.num("lo", 75), hi=t.num("hi", 83),
                                gamma=t.num("gamma", 10), deviation=t.num("deviation", 2.5),
                                relax=t.num("relax", 1.0), seed=seed,
                                policy_col=policy_col, policy_id=t.policy_id))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def location_column(spark: SparkSession, table: dict, seed: int,
                    policy_col: str = "location_policy") -> Column:
    """The released location list for the technique each row's id selects."""
    policy = F.col(policy_col)
    out = F.lit(None).cast("array<struct<lat:double,lon:double>>")
    for t in of_kind(table, "LOCATION"):
        if t.name == LOCATION_IDENTITY:
            branch = location_passthrough(None)
        elif t.name == LOCATION_DUMMIES:
            branch = location_dummies_column(
                spark, k=int(t.num("k", 3)), m=int(t.num("m", 15)),
                gamma=t.num("gamma", 10), anchor=int(t.num("anchor", DEFAULT_ANCHOR)),
                seed=seed)
        elif t.name in _CUSTOM:
            branch = custom_technique_column(
                F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")), t)
        else:
            raise ValueError(f"unknown location technique {t.name!r}")
        out = F.when(policy == t.policy_id, branch).otherwise(out)
    return out
