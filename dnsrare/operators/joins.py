"""Join helpers: broadcast a side only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side that is broadcast; beyond it the join shuffles.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when ``rows * row_bytes`` is within ``max_bytes``.

    ``rows`` is a count the caller has already measured, so the decision
    rests on the actual size and not on an estimate; a larger side is left
    to a shuffle join (with adaptive skew splitting).
    """
    return F.broadcast(df) if rows * row_bytes <= max_bytes else df
