"""Log streams and their start positions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logreel.operators.seek import offsets_for_timestamp
from logreel.plans.bounded import DEFAULT_MAX_BROADCAST_ROWS
from logreel.schemas import LOG_COLUMNS, LOG_SCHEMA, RECORD_KEY
from logreel.sinks.writers import read_if_written

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_archive(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Follow an archive folder as a stream: every new Parquet file is new records."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*LOG_COLUMNS)


def follow_log(spark: SparkSession, path: str) -> DataFrame:
    """Follow one archive, a Parquet file or a folder of them, as a stream.

    A stream's path has to be a folder or a pattern; the last character is given
    as a pattern, which matches either.
    """
    return spark.readStream.schema(LOG_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]").select(*LOG_COLUMNS)


def without_copies(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Emit each record once, however many archive copies of it arrive.

    By default every record key seen is remembered, which is exact whatever
    order files arrive in; the state grows with the number of records read.
    With ``horizon`` (for example ``"3 days"``) keys are kept only for that
    span of log time behind the newest record, which bounds the state, but
    Spark then drops records that arrive later than the horizon, such as a
    slow partition's records behind a fast one: use it only when every
    partition of the source advances together.  Kafka sources deliver each
    offset once and need no such step.
    """
    if horizon is None:
        return stream.dropDuplicates(RECORD_KEY)
    return stream.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(RECORD_KEY)


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state lies on the executors' disks, so that it does not fill their memory as records add up.

    A state store that the session names is kept, and so is a checkpoint's own.
    """
    named = spark.conf.get(STATE_STORE, None)
    if named not in (None, STATE_IN_MEMORY):
        return writer.start()
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE) if named is None else spark.conf.set(STATE_STORE, named)


def saved_positions(spark: SparkSession, checkpoint: str, resolve) -> DataFrame:
    """Start positions saved beside a checkpoint, resolved by ``resolve()`` on first start.

    On a restart the saved positions are read back, so the start is not
    resolved again from a new time.
    """
    path = os.path.join(checkpoint, "start_positions")
    saved = read_if_written(spark, path)
    if saved is None:
        resolve().write.parquet(path)
        saved = spark.read.parquet(path)
    return saved


def positions_at_time(snapshot: DataFrame, t) -> DataFrame:
    """Per partition, where a stream starting at time ``t`` begins.

    A partition with a record at or after ``t`` starts at the first such
    offset; one without starts after its current last offset, so it only
    delivers records that arrive later.  Returns ``topic, partition, start_offset``.
    """
    found = offsets_for_timestamp(snapshot, t)
    last = snapshot.groupBy("topic", "partition").agg(F.max("offset").alias("_last"))
    return found.join(last, ["topic", "partition"]).select(
        "topic", "partition", F.coalesce(F.col("offset"), F.col("_last") + 1).alias("start_offset")
    )


def from_positions(stream: DataFrame, positions: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Records at or after each partition's start; partitions created later are read in full.

    ``positions`` is a saved table of one row per partition; it is broadcast
    when its row count is within ``max_rows``.
    """
    starts = positions.select("topic", "partition", F.col("start_offset").alias("_start"))
    if starts.count() <= max_rows:
        starts = F.broadcast(starts)
    return (
        stream.join(starts, ["topic", "partition"], "left")
        .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
        .select(*LOG_COLUMNS)
    )
