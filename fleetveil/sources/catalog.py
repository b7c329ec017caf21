"""The technique catalog and the scene-class table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of record field a technique can apply to.
KINDS = ("SPEED", "LOCATION", "IMAGE")


def policy_catalog(catalog: DataFrame) -> DataFrame:
    """Resolve (kind, policy_id) to a technique and its arguments.

    ``params`` is a JSON object; each value becomes its JSON text (strings
    without quotes), e.g. ``lo -> '75.0'``, ``k -> '3'``.  A kind other
    than SPEED, LOCATION or IMAGE stops the job with an error.
    """
    kind = F.col("kind")
    checked = F.when(kind.isin(*KINDS), kind).otherwise(
        F.raise_error(F.concat(F.lit("unknown technique kind: "),
                               F.coalesce(kind, F.lit("null")))))
    params = F.coalesce(F.from_json(F.col("params"), "map<string,string>"),
                        F.create_map().cast("map<string,string>"))
    return (catalog.select(checked.alias("kind"),
                           F.col("policy_id").cast("int").alias("policy_id"),
                           "technique", params.alias("params"))
            .dropDuplicates(["kind", "policy_id"]))
