"""Apply a user's technique from the catalog, one value to one or many.

A user technique is a Column function ``fn(value, params) -> Column``
registered under the technique name its catalog entry carries (see
``techniques.register_technique``).  When it returns an array, each
element becomes its own output row, as a one-to-many technique (several
candidate positions, say) requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetveil.operators.techniques import custom_technique_column, technique_table


def apply_custom_technique(df: DataFrame, catalog: DataFrame, kind: str, policy_id: int,
                           value: Column, out: str = "value") -> DataFrame:
    """Rows of ``df`` with ``out`` set by the catalog's (kind, policy_id)
    technique; array results are exploded into one row per element with
    ``value_index``."""
    technique = technique_table(catalog)[(kind, policy_id)]
    result = custom_technique_column(value, technique)
    staged = df.withColumn(out, result)
    if isinstance(staged.schema[out].dataType, T.ArrayType):
        return staged.select(*[c for c in df.columns],
                             F.posexplode(F.col(out)).alias("value_index", out))
    return staged.withColumn("value_index", F.lit(0))
