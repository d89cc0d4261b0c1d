"""Seeking a partitioned log by time or offset.

A start time is a *seek*, not a filter: each partition is read from its
first offset whose timestamp is at or after the time, and every later record
is returned whatever its own timestamp.  An end time is an inclusive filter
on the record timestamp, not a stop: a record past the end does not end the
partition, so later records with earlier (late) timestamps still count.

Positions are resolved by one aggregate per topic partition.  The map side
of that aggregate combines rows before the shuffle, so it costs one scan of
four narrow columns and a shuffle of one row per partition and task.  The
resolved positions are then applied with a checked broadcast join, which
leaves the log where it is.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logreel.plans.bounded import join_small, materialize


def _instant(t) -> Column:
    if isinstance(t, Column):
        return t
    if isinstance(t, (int,)) and not isinstance(t, bool):
        return F.timestamp_millis(F.lit(t))
    return F.lit(t).cast("timestamp")


def offsets_for_timestamp(log: DataFrame, t) -> DataFrame:
    """Per topic partition, the first offset whose timestamp is at or after ``t``.

    Returns ``topic, partition, offset, timestamp``, one row per partition
    present in ``log``; ``offset`` and ``timestamp`` are NULL when no record
    of the partition qualifies.  Copies of a record agree, so they do not
    change the result and need not be removed first.
    """
    found = F.when(F.col("timestamp") >= _instant(t), F.col("offset"))
    return log.groupBy("topic", "partition").agg(F.min(found).alias("offset"), F.min_by("timestamp", found).alias("timestamp"))


def start_positions(offsets: DataFrame) -> DataFrame:
    """Turn an offset frame into start positions, leaving out unresolved partitions."""
    return offsets.where(F.col("offset").isNotNull()).select(
        "topic", "partition", F.col("offset").alias("start_offset")
    )


def read_from_offsets(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each listed partition's ``start_offset`` (inclusive).

    Partitions missing from ``starts`` are not read.  The smallest start also
    bounds the scan, so Parquet skips row groups before it.
    """
    cols = log.columns
    starts = materialize(starts.select("topic", "partition", "start_offset"))
    least = starts.agg(F.min("start_offset")).first()[0]
    return (
        join_small(log.where(F.col("offset") >= F.lit(least)), starts, ["topic", "partition"], materialized=True)
        .where(F.col("offset") >= F.col("start_offset"))
        .select(*cols)
    )


def read_from_timestamp(log: DataFrame, t) -> DataFrame:
    """Seek every partition to time ``t`` and read everything after it."""
    first = log.where(F.col("timestamp") >= _instant(t)).groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"))
    return read_from_offsets(log, first)


def filter_end_time(log: DataFrame, end) -> DataFrame:
    """Keep records stamped at or before ``end``; ``None`` or ``0`` means no bound.

    The comparison is on the bare column, so Parquet row groups are skipped.
    """
    if end is None or (isinstance(end, int) and end == 0):
        return log
    return log.where(F.col("timestamp") <= _instant(end))


def replay_range(log: DataFrame, start, end) -> DataFrame:
    """Seek to ``start``, then keep records stamped at or before ``end``."""
    return filter_end_time(read_from_timestamp(log, start), end)


def lookback(log: DataFrame, now: datetime, duration: timedelta, bounded: bool = True) -> DataFrame:
    """Read from ``now - duration``; up to ``now`` inclusive when ``bounded``.

    ``now`` is a fixed instant chosen once by the caller, so a rerun or a
    restart reads the same records.
    """
    start = now - duration
    if bounded:
        return replay_range(log, start, now)
    return read_from_timestamp(log, start)
