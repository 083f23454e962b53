"""Join helpers that only broadcast what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small.

    ``bound`` is a DataFrame with at least as many rows as ``df`` (for
    instance the stored table ``df`` deduplicates or filters); counting it
    instead is a plain scan, with no shuffle.  The count stops after
    ``max_rows + 1`` rows.  Above the limit the join is left to the
    planner: a shuffle join, which adaptive execution may still turn into a
    broadcast once it has measured the real sizes.
    """
    n = (bound if bound is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Identical repeated rows once, then the wanted columns."""
    return df.dropDuplicates().select(*columns) if columns else df.dropDuplicates()
