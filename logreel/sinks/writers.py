"""Batch writers.  Streaming jobs call them from ``foreachBatch``.

Writers that can be made idempotent are: a batch writes its own folder
(named by the batch id) in overwrite mode, so a retried batch replaces its
earlier attempt instead of adding to it.  A JDBC append cannot be undone
by Spark; a retried batch may append its rows twice (at-least-once).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logreel.schemas import LOG_COLUMNS

DEFAULT_JDBC_BATCH = 1000


def append_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_JDBC_BATCH,
    connections: int | None = None,
) -> None:
    """Append rows to a relational table in batches of ``batch_size``.

    Credentials come from ``properties`` (``user``, ``password``, ``driver``).
    ``connections`` caps the number of parallel connections by coalescing.
    """
    out = rows.coalesce(connections) if connections else rows
    opts = {"batchsize": str(batch_size), **(dict(properties) if properties else {})}
    out.write.mode("append").options(**opts).jdbc(url, table)


def write_batch_folder(rows: DataFrame, base: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one batch's rows to ``base/batch=<id>``, replacing an earlier attempt."""
    path = os.path.join(base, f"batch={batch_id}")
    rows.write.mode("overwrite").format(fmt).save(path)
    return path


def write_text_lines(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write a one-column frame of text lines to a text folder."""
    lines.select(F.col(lines.columns[0]).alias("value")).write.mode(mode).text(path)


def write_archive(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a log frame as an archive laid out by topic and partition.

    Files of one log partition sit together and are sorted by offset, so
    readers that filter on topic and partition read only their folders, and
    offset ranges skip row groups.  Records are range-partitioned on
    ``(topic, partition, offset)``, so a hot log partition is split over
    several tasks instead of landing in one.
    """
    (
        records.select(*LOG_COLUMNS)
        .repartitionByRange("topic", "partition", "offset")
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode(mode)
        .partitionBy("topic", "partition")
        .parquet(path)
    )


def read_archive(spark, path: str) -> DataFrame:
    """Read an archive written by :func:`write_archive` back as a log frame."""
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def publish_to_log(messages: DataFrame, path: str, batch_id: int = 0) -> None:
    """Append keyed messages to a log folder, by topic and partition.

    Each batch has a folder of its own, so publishing again under the same
    ``batch_id`` replaces that batch only; all other batches and topics stay.
    ``timestamp`` is kept where the messages have one.  On a Kafka cluster the
    same frame goes to ``write.format("kafka")``.
    """
    columns = [c for c in LOG_COLUMNS if c in messages.columns]
    (
        messages.select(*columns)
        .repartitionByRange("topic", "partition", "offset")
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode("overwrite")
        .partitionBy("topic", "partition")
        .parquet(os.path.join(path, f"batch={batch_id}"))
    )


def next_offsets(spark: SparkSession, path: str, before_batch: int) -> DataFrame:
    """``topic, partition, next_offset`` behind the batches published before ``before_batch``."""
    log = read_if_written(spark, path)
    if log is None:
        return spark.createDataFrame([], "topic string, partition int, next_offset bigint")
    return log.where(F.col("batch") < before_batch).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if it does not exist; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def replace_base(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the table's new base.

    The base is written under a new name first and named as the current one last,
    so readers see the old base or the new one, never a part.  Earlier bases stay
    for readers that have begun with them.
    """
    spark = rows.sparkSession
    name = uuid.uuid4().hex
    rows.write.parquet(os.path.join(path, "bases", name))
    named = read_if_written(spark, os.path.join(path, "current"))
    number = 0 if named is None else named.agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, name)], "number bigint, name string").write.mode("append").parquet(os.path.join(path, "current"))


def read_base(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's current base, or None before the first."""
    named = read_if_written(spark, os.path.join(path, "current"))
    return None if named is None else spark.read.parquet(os.path.join(path, "bases", named.orderBy(F.desc("number")).first()["name"]))


def print_rows(rows: DataFrame) -> None:
    """Print every row in full, one line each; rows reach the driver one partition at a time."""
    for row in rows.toLocalIterator():
        print(*row, sep="\t")
