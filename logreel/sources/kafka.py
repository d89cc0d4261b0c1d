"""Kafka topics as log frames.

The Kafka connector is not bundled with Spark; these helpers only build the
reader, so a cluster with the ``spark-sql-kafka`` package gets log frames
with the same columns the archive readers return.  Start positions map to the
connector's own options: earliest, per-partition offsets, or a timestamp
(which the broker resolves, so no scan of the topic is needed).
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logreel.schemas import LOG_COLUMNS


def _millis(t: datetime) -> int:
    return int(t.timestamp() * 1000)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    start: str | Mapping[int, int] | datetime = "earliest",
    group_id: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for one topic and a start position.

    ``start`` is ``"earliest"``, ``"latest"``, a map of partition to first
    offset (inclusive), or a ``datetime`` to seek to.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if isinstance(start, datetime):
        opts["startingTimestamp"] = str(_millis(start))
        # A partition with no record at or after the time starts at its end.
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    elif isinstance(start, Mapping):
        opts["startingOffsets"] = json.dumps({topic: {str(p): int(o) for p, o in start.items()}})
    else:
        opts["startingOffsets"] = start
    if group_id:
        opts["kafka.group.id"] = group_id
    if extra:
        opts.update(extra)
    return opts


def as_log_frame(raw: DataFrame) -> DataFrame:
    """Cast the connector's binary key and value to text, in log-frame order."""
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    ).select(*LOG_COLUMNS)


def read_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a topic once, up to its current end (batch)."""
    return as_log_frame(spark.read.format("kafka").options(**options).load())


def stream_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Follow a topic as a stream."""
    return as_log_frame(spark.readStream.format("kafka").options(**options).load())
