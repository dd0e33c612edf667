"""Broadcast behind a measured size.

A dimension-sized side (one row per item) is written once to the checkpoint
folder and counted.  Under ``max_rows`` it is broadcast, so the fact table is
joined where it is read and never shuffled for the join; above it the join
is left to a sort-merge join whose skewed partitions adaptive execution
splits.  The written copy also serves the join itself, so the side is
computed once either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginkit.session import checkpoint_root

# About 80 bytes per item row: a million rows is a broadcast of roughly 80 MB.
# A session can change the bound with the setting below.
BROADCAST_MAX_ROWS = 1_000_000
MAX_ROWS_SETTING = "marginkit.broadcast.maxRows"


def materialize(df: DataFrame) -> DataFrame:
    """Write a small, reused frame once to the checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def within_broadcast(fixed: DataFrame, max_rows: int | None = None) -> bool:
    """Whether a materialised frame is small enough to be sent to every task."""
    if max_rows is None:
        max_rows = int(fixed.sparkSession.conf.get(MAX_ROWS_SETTING, str(BROADCAST_MAX_ROWS)))
    return fixed.count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` materialised; marked for broadcast only when it has at most ``max_rows`` rows."""
    if df.isStreaming:
        return df
    fixed = materialize(df)
    return F.broadcast(fixed) if within_broadcast(fixed, max_rows) else fixed
