"""Parquet archives of partitioned logs, read as log frames.

An archive row is one copy of a log record.  Copying can repeat a record; the
copies agree in every column, so ``(topic, partition, offset)`` identifies
the record.  Readers filter by topic and partition first, so Parquet skips
row groups, and remove copies last, on the rows that are left.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logreel.schemas import LOG_COLUMNS, RECORD_KEY


def read_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Read a log archive; optionally keep only some topics (pushed to the scan)."""
    log = spark.read.parquet(path)
    return log if topics is None else log.where(F.col("topic").isin(list(topics)))


def read_logs(spark: SparkSession, paths: Iterable[str], topics: Iterable[str] | None = None) -> DataFrame:
    """Read several archives as one log frame."""
    frames = [read_log(spark, p, topics).select(*LOG_COLUMNS) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def distinct_records(frame: DataFrame) -> DataFrame:
    """One row per log record: archive copies of a record collapse into one.

    Copies agree in every column, and so do all columns computed from a
    record.  The frame therefore only needs to carry the record key
    ``(topic, partition, offset)`` for a plain ``distinct`` to remove exactly
    the copies.  Call it after projecting and decoding: the hash aggregate
    then shuffles only the narrow columns a query keeps, not the payloads,
    its map side drops copies before the shuffle, and hashing on the whole
    row spreads a hot topic or partition evenly over tasks.  On a stream only
    the record keys are remembered.
    """
    missing = [c for c in RECORD_KEY if c not in frame.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record key; missing {missing}")
    return frame.dropDuplicates(RECORD_KEY) if frame.isStreaming else frame.distinct()


def non_empty(log: DataFrame) -> DataFrame:
    """Drop NULL and zero-length payloads; white space is content."""
    return log.where(F.length("value") > 0)
