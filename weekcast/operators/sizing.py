"""Broadcast only behind a checked size.

A side is broadcast when a bounded count proves it small; otherwise the join
is left to the planner (sort-merge, or a runtime broadcast chosen by adaptive
execution from measured shuffle sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    side is large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
