"""Consumer-group positions: where a group stood, and where it would resume.

``group_offsets`` is a history of commits.  A group's position on a
partition is its latest commit (latest ``commit_time``, then the larger
offset); exact repeats of a commit row do not change a maximum, so they need
no separate pass.  All aggregates here run over the commit history or over
per-partition bounds of the log, never over the log joined with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logreel.operators.seek import _instant
from logreel.sources.archive import distinct_records

GROUP_PARTITION = ["group_id", "topic", "partition"]
#: Offsets, and time, that one task counts or searches through for one partition.
OFFSET_RANGE = 1 << 16
TIME_RANGE = "hour"


def latest_commits(group_offsets: DataFrame, at=None) -> DataFrame:
    """Each group's latest commit per partition, optionally as it stood at ``at``.

    Returns ``group_id, topic, partition, committed_offset, commit_time``.
    Offsets are reported as committed, -1 and out-of-range values included.
    """
    commits = group_offsets
    if at is not None:
        commits = commits.where(F.col("commit_time") <= _instant(at))
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (
        commits.groupBy(*GROUP_PARTITION)
        .agg(latest.alias("_c"))
        .select(*GROUP_PARTITION, F.col("_c.committed_offset").alias("committed_offset"), F.col("_c.commit_time").alias("commit_time"))
    )


def partition_bounds(log: DataFrame) -> DataFrame:
    """First and last archived offset of every topic partition."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def resume_positions(group_offsets: DataFrame, log: DataFrame) -> DataFrame:
    """Where each group would resume on each partition of the topics it commits on.

    The latest commit is used (``source = 'committed'``) when it lies between
    the partition's first archived offset and its last plus one; otherwise,
    or with no commit, the reader resets to the first archived offset
    (``source = 'reset'``).  Returns ``group_id, topic, partition,
    start_offset, source``.
    """
    bounds = partition_bounds(log)
    group_topics = group_offsets.select("group_id", "topic").distinct()
    slots = group_topics.join(bounds, "topic")
    latest = latest_commits(group_offsets).select(*GROUP_PARTITION, "committed_offset")
    c = F.col("committed_offset")
    usable = c.isNotNull() & (c >= F.col("first_offset")) & (c <= F.col("last_offset") + 1)
    return slots.join(latest, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION,
        F.when(usable, c).otherwise(F.col("first_offset")).alias("start_offset"),
        F.when(usable, F.lit("committed")).otherwise(F.lit("reset")).alias("source"),
    )


def records_below(points: DataFrame, records: DataFrame, width: int = OFFSET_RANGE) -> DataFrame:
    """How many of ``records`` lie below each ``topic, partition, offset`` of ``points``, as ``below``.

    Records are distinct.  Each range of ``width`` offsets is counted on its own,
    and the sums of earlier ranges are added, so the work is one pass over the
    records whatever the number of points.
    """
    place = ["topic", "partition"]
    asked = points.select(*place, "offset").distinct().withColumn("_n", F.lit(0))
    both = asked.unionByName(records.select(*place, "offset", F.lit(1).alias("_n"))).withColumn("_range", F.floor(F.col("offset") / width))
    # A point sorts before a record at the same offset, so the record is not below it.
    inside = both.withColumn("_inside", F.sum("_n").over(Window.partitionBy(*place, "_range").orderBy("offset", "_n").rowsBetween(Window.unboundedPreceding, 0)))
    sizes = both.groupBy(*place, "_range").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy(*place).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*place, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    return inside.where("_n = 0").join(starts, [*place, "_range"]).select(*place, "offset", (F.col("_start") + F.col("_inside")).alias("below"))


def pending_records(positions: DataFrame, log: DataFrame) -> DataFrame:
    """How many distinct records lie at or above each position's ``start_offset``.

    Positions past the last record count 0.
    """
    records = distinct_records(log.select("topic", "partition", "offset"))
    total = records.groupBy("topic", "partition").agg(F.count("*").alias("_all"))
    place = ["topic", "partition", "start_offset"]
    below = records_below(positions.withColumnRenamed("start_offset", "offset"), records).withColumnRenamed("offset", "start_offset")
    return positions.join(below, place).join(total, ["topic", "partition"]).select(*GROUP_PARTITION, "start_offset", (F.col("_all") - F.col("below")).alias("pending"))


def log_ends(times: DataFrame, records: DataFrame, span: str = TIME_RANGE) -> DataFrame:
    """Where each partition's log ended at some times: the first offset stamped later, or the last plus one.

    ``times`` has ``topic, partition, time``; ``records`` also ``timestamp``.
    Returns distinct times with ``end_offset``, for archived partitions only.
    Late records make offsets and times run apart, so the smallest offset is
    looked up over everything stamped later: inside the time's own span record by
    record, beyond it from one value per span.
    """
    place = ["topic", "partition"]
    asked = times.select(*place, F.col("time").alias("_time"), F.lit(None).cast("bigint").alias("offset")).distinct()
    both = asked.unionByName(records.select(*place, F.col("timestamp").alias("_time"), "offset")).withColumn("_range", F.date_trunc(span, "_time"))
    # From the latest back; a time sorts before records of the same instant, which are not later.
    later = Window.partitionBy(*place, "_range").orderBy(F.desc("_time"), F.col("offset").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_inside", F.min("offset").over(later)).where("offset IS NULL")
    least = both.groupBy(*place, "_range").agg(F.min("offset").alias("_least"), F.max("offset").alias("_most"))
    after = Window.partitionBy(*place).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ends = least.select(*place, "_range", F.min("_least").over(after).alias("_after"), (F.max("_most").over(Window.partitionBy(*place)) + 1).alias("_end"))
    found = F.coalesce(F.least("_inside", "_after"), F.col("_end"))
    return inside.join(ends, [*place, "_range"]).where("_end IS NOT NULL").select(*place, F.col("_time").alias("time"), found.alias("end_offset"))


def lag_history(group_offsets: DataFrame, log: DataFrame) -> DataFrame:
    """How many records each group was behind the end of its log at every commit.

    Adds ``end_offset`` and ``lag`` to the distinct commits of archived
    partitions.  Commits below the first record count from there; commits at or
    past the end have lag 0.
    """
    records = distinct_records(log.select("topic", "partition", "offset", "timestamp"))
    commits = group_offsets.select(*GROUP_PARTITION, "commit_time", "committed_offset").distinct()
    ends = log_ends(commits.withColumnRenamed("commit_time", "time"), records).withColumnRenamed("time", "commit_time")
    ended = commits.join(ends, ["topic", "partition", "commit_time"])
    points = ended.select("topic", "partition", F.explode(F.array("committed_offset", "end_offset")).alias("offset"))
    below = records_below(points, records)
    at = lambda column: below.select("topic", "partition", F.col("offset").alias(column), F.col("below").alias(f"_{column}"))
    counted = ended.join(at("committed_offset"), ["topic", "partition", "committed_offset"]).join(at("end_offset"), ["topic", "partition", "end_offset"])
    lag = F.greatest(F.col("_end_offset") - F.col("_committed_offset"), F.lit(0))
    return counted.select(*GROUP_PARTITION, "commit_time", "committed_offset", "end_offset", lag.alias("lag"))


def group_start_positions(group_offsets: DataFrame, log: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Start offset per partition of ``topic`` for a group resuming its reads.

    Every archived partition of the topic gets a row: the group's latest
    commit when it lies between the first archived offset and the last plus
    one, else the first archived offset.  Returns ``topic, partition,
    start_offset``.
    """
    bounds = partition_bounds(log.where(F.col("topic") == topic))
    mine = group_offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    latest = latest_commits(mine).select("topic", "partition", "committed_offset")
    c = F.col("committed_offset")
    usable = c.isNotNull() & (c >= F.col("first_offset")) & (c <= F.col("last_offset") + 1)
    return bounds.join(latest, ["topic", "partition"], "left").select(
        "topic", "partition", F.when(usable, c).otherwise(F.col("first_offset")).alias("start_offset")
    )
