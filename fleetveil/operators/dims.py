"""Size-checked broadcasting of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is small.

    Above the limit the frame is returned unhinted and Spark plans a
    shuffle join (or AQE converts it at run time from real statistics).
    The count reads only the dimension table, never the fact table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
