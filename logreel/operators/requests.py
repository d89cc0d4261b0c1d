"""Replay requests: wall-clock windows in a named zone, resolved and served.

A request names a topic and local start and end times in a zone.  Bounds
are parsed strictly and shifted to instants; requests that cannot be served
carry a status saying why.  Serving a request is a seek on its topic at its
start, then an inclusive end filter, like any other replay.

Requests are a small table (hundreds of rows), so per-request positions are
joined against the log as a checked broadcast; the positions themselves are
found per hour of log time, so each request reads only the records of the
hour its start falls in, plus one small row per later hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logreel.functions.time import wall_clock_in_zone
from logreel.plans.bounded import join_small, materialize

OK = "ok"
BAD_ZONE = "bad zone"
BAD_START = "bad start"
BAD_END = "bad end"
EMPTY_RANGE = "empty range"


#: IANA names that the JVM lacks, and the zones they stand for.
LINKED_ZONES = {"EST": "America/Panama", "HST": "Pacific/Honolulu", "MST": "America/Phoenix", "ROC": "Asia/Taipei"}


def zone_ids(spark: SparkSession) -> DataFrame:
    """IANA region ids (``zone_id``) and the zone by whose rules Spark converts each (``rules``).

    Spark uses the JVM's time-zone database, which also has names of its own
    (``SystemV/...``); these are left out.
    """
    known = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    ids = {z: z for z in known if not z.startswith("SystemV/")} | LINKED_ZONES
    return spark.createDataFrame(sorted(ids.items()), "zone_id string, rules string")


def resolve_bounds(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """``request_id, topic, start_time, end_time, status`` for every request.

    NULL zone means UTC; other zones must be known region ids, matched
    exactly.  An end of NULL or ``'0'`` means no end.  Status is the first of
    ``bad zone``, ``bad start``, ``bad end``, ``empty range`` (end before
    start) that applies, else ``ok``.  Session time zone must be UTC.
    """
    known = F.broadcast(zones.select(F.col("zone_id").alias("_zone"), F.col("rules").alias("_rules")))
    r = requests.join(known, requests["zone"] == known["_zone"], "left")
    zone_ok = F.col("zone").isNull() | F.col("_rules").isNotNull()
    zone = F.coalesce(F.col("_rules"), F.lit("UTC"))
    start, start_ok = wall_clock_in_zone(F.col("start_local"), zone, zone_ok)
    open_end = F.col("end_local").isNull() | (F.col("end_local") == F.lit("0"))
    end, end_ok = wall_clock_in_zone(F.col("end_local"), zone, zone_ok)
    end_ok = open_end | end_ok
    status = (
        F.when(~zone_ok, F.lit(BAD_ZONE))
        .when(~start_ok, F.lit(BAD_START))
        .when(~end_ok, F.lit(BAD_END))
        .when(~open_end & (end < start), F.lit(EMPTY_RANGE))
        .otherwise(F.lit(OK))
    )
    return r.select(
        "request_id",
        "topic",
        start.alias("start_time"),
        F.when(~open_end, end).alias("end_time"),
        status.alias("status"),
    )


def servable(bounds: DataFrame, log: DataFrame) -> DataFrame:
    """Requests with status ``ok`` whose topic exists in ``log``, with their partitions."""
    partitions = log.select("topic", "partition").distinct()
    ok = bounds.where(F.col("status") == OK).select("request_id", "topic", "start_time", "end_time")
    return ok.join(partitions, "topic")


def request_offsets(slots: DataFrame, log: DataFrame) -> DataFrame:
    """Seek offset of every (request, partition) slot at the request's start.

    Returns the slots with ``offset`` and ``timestamp`` of the first record
    at or after ``start_time``, both NULL when none qualifies.  The first
    qualifying record lies either in the hour of the start (found by an
    equi-join on topic, partition and hour with a time condition) or is the
    first record of a later hour (found from per-hour minima).
    """
    hour = F.date_trunc("hour", F.col("timestamp"))
    slots = materialize(slots.withColumn("_hour", F.date_trunc("hour", F.col("start_time"))))
    first_in_hour = log.groupBy("topic", "partition", hour.alias("_hour")).agg(
        F.min(F.struct("offset", "timestamp")).alias("_m")
    )
    later = (
        slots.join(first_in_hour.withColumnRenamed("_hour", "_h"), ["topic", "partition"])
        .where(F.col("_h") > F.col("_hour"))
        .groupBy("request_id", "topic", "partition")
        .agg(F.min("_m").alias("_later"))
    )
    same = (
        join_small(log.withColumn("_hour", hour), slots, ["topic", "partition", "_hour"], materialized=True)
        .where(F.col("timestamp") >= F.col("start_time"))
        .groupBy("request_id", "topic", "partition")
        .agg(F.min(F.struct("offset", "timestamp")).alias("_same"))
    )
    key = ["request_id", "topic", "partition"]
    best = F.least(F.col("_same"), F.col("_later"))
    return (
        slots.drop("_hour")
        .join(same, key, "left")
        .join(later, key, "left")
        .select(*[c for c in slots.columns if c != "_hour"], best.offset.alias("offset"), best.timestamp.alias("timestamp"))
    )


def _windows(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("offset").isNotNull()).select(
        "request_id", "topic", "partition", F.col("offset").alias("_start"), F.col("end_time").alias("_end")
    )


def _in_window() -> Column:
    return (F.col("offset") >= F.col("_start")) & (F.col("_end").isNull() | (F.col("timestamp") <= F.col("_end")))


def serve(positions: DataFrame, log: DataFrame) -> DataFrame:
    """Records of each request: at or after its seek offset, up to its end.

    Returns ``request_id`` and the log frame's columns.  A record inside two
    requests' windows gives a row for each.
    """
    return join_small(log, _windows(positions), ["topic", "partition"]).where(_in_window()).select("request_id", *log.columns)


def requested(positions: DataFrame, log: DataFrame) -> DataFrame:
    """Records that any request asks for, each as often as ``log`` has it.

    Removing copies and decoding come before :func:`serve` that way, on no more
    records than needed and once for all requests.
    """
    windows = _windows(positions).select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "_start", "_end").distinct()
    same = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
    return join_small(log, windows, same & _in_window(), "left_semi")
