"""Joins against small side tables whose size is checked before broadcasting.

Seek positions, consumer-group positions and replay requests have one row per
topic partition (or per request and partition).  Their size is bounded by the
log's layout, not by its data volume, so broadcasting them avoids shuffling
the log.  The bound is still checked at run time: the side table is first
written to the shared checkpoint folder (which also cuts its lineage, so the
log is scanned for it once), counted, and broadcast only when it holds at most
``max_rows`` rows.  Beyond that the join falls back to a shuffle join, which
adaptive execution splits if one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.session import checkpoint_dir

DEFAULT_MAX_BROADCAST_ROWS = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the checkpoint folder and return it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    materialized: bool = False,
) -> DataFrame:
    """Join ``big`` with a side table, broadcasting it only after a size check."""
    side = small if materialized else materialize(small)
    if side.count() <= max_rows:
        side = F.broadcast(side)
    return big.join(side, on, how)
