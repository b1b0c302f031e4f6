"""Broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are shipped to every task; beyond it
# the join falls back to a shuffle join chosen by the optimizer.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is.

    The side is cached while it is counted, so the check also computes what
    is then broadcast (a lost cache block is simply recomputed).  A side over
    the limit is released again and joined by shuffle instead.
    """
    cached = df.cache()
    n = cached.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df
