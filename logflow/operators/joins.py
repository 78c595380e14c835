"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fleet inventory holds one row per machine and validity period; a fleet
# of a few hundred thousand machines is still a few tens of megabytes.
INVENTORY_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is a cheap job on a small dimension table. Past the limit the
    frame is returned unmarked and Spark plans a shuffle join (AQE may still
    switch to a broadcast at run time from the measured size).
    """
    if df.isStreaming:
        return df
    limited = df.limit(max_rows + 1).count()
    return F.broadcast(df) if limited <= max_rows else df
