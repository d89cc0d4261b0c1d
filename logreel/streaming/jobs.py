"""Continuous jobs: event loads, SQL scripts, tails and windowed cell loads.

Every job writes through ``foreachBatch`` with its own checkpoint, so a
stopped job restarts from its progress record: it neither loses nor
repeats the input of committed batches.  Outputs are written per batch id
where the sink allows it, so a retried batch replaces its earlier attempt.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logreel.functions.json_decode import EventLayout
from logreel.functions.json_encode import flat_json
from logreel.functions.time import timestamp_to_epoch_ms
from logreel.operators.publish import assign_offsets
from logreel.operators.seek import filter_end_time
from logreel.plans import etl
from logreel.plans.statements import plan_script
from logreel.sinks.writers import next_offsets, print_rows, publish_to_log, write_batch_folder
from logreel.streaming.sources import from_positions, positions_at_time, saved_positions, start_with_state_on_disk, without_copies

BatchWriter = Callable[[DataFrame, int], None]


def _start(frame: DataFrame, write: BatchWriter, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = frame.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return start_with_state_on_disk(frame.sparkSession, writer)


def start_event_load(
    log_stream: DataFrame,
    layout: EventLayout,
    write_rows: BatchWriter,
    write_rejects: BatchWriter | None,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode each micro-batch, append sink rows, quarantine rejected records.

    Sink rows are ``mid_id, user_id, event_time_test``: epoch-millisecond
    layouts go through the registered SQL function, ISO layouts are read
    directly.  The batch is cached while both outputs are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            write_rows(etl.sink_rows(spark, batch, layout), batch_id)
            if write_rejects is not None:
                write_rejects(etl.quarantine(batch, layout), batch_id)
        finally:
            batch.unpersist()

    return _start(log_stream, write, checkpoint, trigger, None)


def start_passthrough(frame: DataFrame, write: BatchWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream's rows as they arrive (for replays, tails and typed tables)."""
    return _start(frame, write, checkpoint, trigger, None)


def start_range_replay(
    log_stream: DataFrame, snapshot: DataFrame, start, end, write: BatchWriter, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Replay a time range and keep listening for further records in it, until stopped.

    Every partition is read from its first offset stamped at or after ``start``,
    found in ``snapshot`` on the first start and kept with the checkpoint.  One
    without such a record is read from its end.  Records stamped after ``end`` are
    left out but end nothing, so late ones still come through.
    """
    positions = saved_positions(log_stream.sparkSession, checkpoint, lambda: positions_at_time(snapshot, start))
    return _start(filter_end_time(from_positions(without_copies(log_stream), positions), end), write, checkpoint, trigger, None)


def start_console_tail(values: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every payload to the console in full, until stopped."""
    return _start(values, lambda batch, _: print_rows(batch), checkpoint, trigger, None)


def start_publish(messages: DataFrame, path: str, order: list[str], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of messages (``topic, partition, key, value``) to a log folder.

    Each batch continues every partition's offsets behind the batches before
    it, in ``order`` (a source partition and offset), so a retried batch gets
    the same offsets again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        base = next_offsets(batch.sparkSession, path, batch_id)
        publish_to_log(assign_offsets(batch, order, base=base), path, batch_id)

    return _start(messages, write, checkpoint, trigger, None)


def start_conversion(
    log_stream: DataFrame, existing: DataFrame, layout: EventLayout, topic: str, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a topic's events, as flat JSON with the time in milliseconds, to another topic that already holds records.

    Partition, time and key stay as they are.  ``existing`` is the target topic as
    it is on the first start: offsets go on behind it, and a retried batch gets
    the same ones again.  Messages go to ``output/log``, rejected records with
    their reason to ``output/quarantine``; they take no offset.
    """
    columns = ["partition", "offset", "timestamp", "key"]
    ends = saved_positions(log_stream.sparkSession, checkpoint, lambda: existing.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")))
    log = os.path.join(output, "log")

    def write(batch: DataFrame, batch_id: int) -> None:
        events = etl.accepted(etl.decode_events(batch, layout, keep=columns)).withColumn("app_time", timestamp_to_epoch_ms(F.col("app_time")))
        json = flat_json(layout.names, dict(events.dtypes)).alias("value")
        messages = events.select("partition", F.col("partition").alias("_from"), F.col("offset").alias("_place"), "timestamp", "key", json)
        own = next_offsets(batch.sparkSession, log, batch_id).select("partition", "next_offset")
        base = ends.unionByName(own).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
        numbered = assign_offsets(messages, ["_from", "_place"], base=base)
        publish_to_log(numbered.withColumn("topic", F.lit(topic)), log, batch_id)
        write_batch_folder(etl.quarantine(batch, layout), os.path.join(output, "quarantine"), batch_id)

    return _start(without_copies(log_stream), write, checkpoint, trigger, None)


def start_script(
    spark: SparkSession,
    text: str,
    writers: dict[str, BatchWriter],
    checkpoint_root: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Run a SQL script over streaming views: one streaming query per insert.

    Declarations run in order (views over streams stay streaming); every
    ``INSERT INTO sink SELECT ...`` is bound to the sink table's columns by
    position and written by ``writers[sink]`` with its own checkpoint under
    ``checkpoint_root``.
    """
    declarations, inserts = plan_script(text)
    for stmt in declarations:
        spark.sql(stmt)
    started = []
    for i, ins in enumerate(inserts):
        rows = etl.insert_by_position(spark.sql(ins.query), spark.table(ins.sink).schema)
        started.append(_start(rows, writers[ins.sink], f"{checkpoint_root}/insert-{i}-{ins.sink}", trigger, None))
    return started
