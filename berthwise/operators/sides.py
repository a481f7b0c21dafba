"""Small derived join sides: broadcast only after their row count is checked.

Per-group statistics (bounds, bandwidths, cell offsets, coefficients) have one
row per group, which is small for berths or terminals but is not bounded by
anything the code controls. Such a side is persisted, counted and hinted for
broadcast only under a row limit; above it the join stays a shuffle join, which
adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side hinted for broadcast; a million short rows is tens of megabytes.
BROADCAST_ROWS = 1_000_000


def checked_side(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` persisted, with a broadcast hint when it holds at most ``max_rows`` rows."""
    side = side.persist(StorageLevel.MEMORY_AND_DISK)
    if side.count() <= max_rows:
        return F.broadcast(side)
    return side
