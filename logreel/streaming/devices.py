"""Device sessions and profiles kept up to date by continuous jobs.

A batch of starts only concerns the devices in it.  Their sessions are read,
joined with the new starts and written again under the batch's id, so late
starts lengthen or join sessions, and a retried batch replaces its own attempt.
A device's current sessions are those of its latest batch.

Profiles need no reading back: each batch writes what it tells about its devices,
and reading the table combines these parts, in whatever order they came.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logreel.operators.devices import PAUSE, combine_known, join_sessions, profiles, single_starts
from logreel.sinks.writers import read_if_written, write_batch_folder
from logreel.streaming.sources import start_with_state_on_disk

SENT_ONCE = ["topic", "partition", "timestamp", "key", "content"]


def current_sessions(spark: SparkSession, output: str, before: int | None = None) -> DataFrame | None:
    """All devices' sessions, or as they stood before a batch; None if there are none yet."""
    written = read_if_written(spark, output)
    if written is None:
        return None
    kept = written if before is None else written.where(F.col("batch") < before)
    latest = F.max("batch").over(Window.partitionBy("mid_id"))
    return kept.withColumn("_latest", latest).where("batch = _latest").drop("batch", "_latest")


def start_sessions(
    log_stream: DataFrame, decode: Callable[[DataFrame], DataFrame], output: str, checkpoint: str, pause: str = PAUSE, trigger: dict | None = None
) -> StreamingQuery:
    """Group each device's starts into sessions, until stopped.

    ``decode`` turns log records into starts with ``mid_id`` and ``timestamp``.
    Records that the producer sent again, and archive copies, count once: the
    digests of all payloads are remembered.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = single_starts(decode(batch))
        before = current_sessions(batch.sparkSession, output, batch_id)
        if before is not None:
            new = new.unionByName(before.join(new.select("mid_id").distinct(), "mid_id", "left_semi"))
        write_batch_folder(join_sessions(new, pause), output, batch_id)

    once = log_stream.withColumn("content", F.unhex(F.sha2("value", 256))).dropDuplicates(SENT_ONCE)
    writer = once.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_with_state_on_disk(once.sparkSession, writer.trigger(**trigger) if trigger else writer)


def current_profiles(spark: SparkSession, output: str) -> DataFrame | None:
    """One row per device from all batches so far; None if there are none yet."""
    written = read_if_written(spark, output)
    return None if written is None else profiles(combine_known(written.drop("batch")))


def start_profiles(log_stream: DataFrame, known: Callable[[DataFrame], DataFrame], output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each device's last known fields, until stopped.

    ``known`` turns log records into rows of :func:`~logreel.operators.devices.last_known`.
    Late records, archive copies and retried batches change no newer value.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(known(batch), output, batch_id)

    writer = log_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_with_state_on_disk(log_stream.sparkSession, writer.trigger(**trigger) if trigger else writer)
