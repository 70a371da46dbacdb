"""Size checks that decide whether a side of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that is shipped to every executor as a broadcast side.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a count proves it holds at most ``limit`` rows.

    The frame is cached first so the count and the later join read it once.  Past the limit it
    is returned as is and Spark plans a shuffled join instead.
    """
    cached = df.cache()
    if cached.count() <= limit:
        return F.broadcast(cached)
    return cached
