"""A continuous event load that keeps its progress as commits of a consumer group.

The load starts where the group stands and writes a commit for every partition
it has read, after the rows themselves.  Its commits have the columns of the
group's history, so the next start, and every report on groups, reads them like
any other commit.

Restarted with its checkpoint, the load goes on from there.  If the checkpoint
is lost, a new one starts at the last commits.  Rows whose commit was never
written belong to no finished batch; :func:`loaded` leaves them out, and the new
start reads their records again.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logreel.functions.json_decode import EventLayout
from logreel.operators.groups import group_start_positions
from logreel.plans import etl
from logreel.sinks.writers import read_if_written
from logreel.streaming.sources import from_positions, saved_positions, start_with_state_on_disk, without_copies

COMMIT_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "commit_time", "metadata"]


def group_commits(spark: SparkSession, output: str, history: DataFrame) -> DataFrame:
    """The group history together with the commits that loads into ``output`` have made."""
    own = read_if_written(spark, os.path.join(output, "commits"))
    history = history.select(*COMMIT_COLUMNS)
    return history if own is None else history.unionByName(own.select(*COMMIT_COLUMNS))


def loaded(spark: SparkSession, output: str, part: str = "rows") -> DataFrame | None:
    """Rows (or ``quarantine``) of all batches that are committed; None before the first."""
    commits, rows = (read_if_written(spark, os.path.join(output, p)) for p in ("commits", part))
    if commits is None or rows is None:
        return None
    return rows.join(F.broadcast(commits.select("run", "batch").distinct()), ["run", "batch"], "left_semi").drop("run", "batch")


def start_group_load(
    log_stream: DataFrame,
    snapshot: DataFrame,
    history: DataFrame,
    group_id: str,
    topic: str,
    layout: EventLayout,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load a topic's events from a group's committed positions on, until stopped.

    ``snapshot`` is the log as it is now; it bounds the positions on the first
    start.  ``output`` receives ``rows``, ``quarantine`` (rejected records with
    their reason) and ``commits``, each by start and batch, so a retried batch
    replaces its own attempt only.  Rejected records count as read.
    """
    spark = log_stream.sparkSession

    def first_start() -> DataFrame:
        starts = group_start_positions(group_commits(spark, output, history), snapshot, group_id, topic)
        return starts.withColumn("run", F.lit(f"start-{uuid.uuid4().hex}"))

    positions = saved_positions(spark, checkpoint, first_start)
    known = positions.select("run").first()
    run = known["run"] if known else "start-empty"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        place = lambda part: os.path.join(output, part, f"run={run}", f"batch={batch_id}")
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            etl.sink_rows(spark, batch, layout).write.mode("overwrite").parquet(place("rows"))
            etl.quarantine(batch, layout).write.mode("overwrite").parquet(place("quarantine"))
            read = batch.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
            before = read_if_written(spark, os.path.join(output, "commits"))
            if before is not None:
                # Files can bring earlier offsets after later ones; a commit never goes back for that.
                own = before.where((F.col("run") == run) & (F.col("batch") < batch_id)).select("partition", "committed_offset")
                read = read.unionByName(own.join(F.broadcast(read.select("partition")), "partition", "left_semi")).groupBy("partition").agg(F.max("committed_offset").alias("committed_offset"))
            commits = read.select(
                F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "committed_offset", F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata")
            )
            commits.coalesce(1).write.mode("overwrite").parquet(place("commits"))
        finally:
            batch.unpersist()

    stream = from_positions(without_copies(log_stream.where(F.col("topic") == topic)), positions)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_with_state_on_disk(stream.sparkSession, writer.trigger(**trigger) if trigger else writer)
