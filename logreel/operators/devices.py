"""What devices do over time: daily activity, retention, version periods, sessions, hourly starts, delays and profiles.

Input rows are decoded app starts with a device (``mid_id``) and the record's
``timestamp``.  One device may send a large part of all records, so nothing
here gathers a device's records in one task: they are combined per day, or per
hour, before a device's rows come together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logreel.operators.percentiles import percentiles

#: Version changes are found inside such spans first; one device's records of a span are sorted by one task.
SPAN = "hour"
#: A longer time without a start ends a session.
PAUSE = "30 MINUTES"
#: An hour is closed when its partition holds a record stamped this long after the hour's end.
GRACE = "10 MINUTES"
#: A start that reaches the log later than this, or before it happened, comes from a phone with a wrong clock.
MOST_DELAY_MS = 24 * 60 * 60 * 1000
DELAY_PERCENTS = [50, 95, 99]


def daily_activity(starts: DataFrame, breakdowns: list[str]) -> DataFrame:
    """Starts and distinct devices per day, in total and by each of some text columns.

    Returns ``day, breakdown, item, starts, devices``; the total has breakdown
    ``all`` and no item.  A NULL in a column is an item of its own, and a NULL
    device is no device.  Each start is read once: counts per day, device and
    items are formed first, and all breakdowns are made of those.
    """
    counted = starts.groupBy(F.to_date("timestamp").alias("day"), "mid_id", *breakdowns).agg(F.count("*").alias("n"))
    item = lambda name, value: F.struct(F.lit(name).alias("breakdown"), value.alias("item"))
    items = F.array(item("all", F.lit(None).cast("string")), *[item(b, F.col(b)) for b in breakdowns])
    by_device = counted.select("day", "mid_id", "n", F.inline(items)).groupBy("day", "breakdown", "item", "mid_id").agg(F.sum("n").alias("n"))
    return by_device.groupBy("day", "breakdown", "item").agg(F.sum("n").alias("starts"), F.count("mid_id").alias("devices"))


def retention(starts: DataFrame) -> DataFrame:
    """For the devices first seen on each day, how many are active that many days later.

    Returns ``first_day, days_later, cohort_size, devices``, with a row only
    where a device is active.  A device is reduced to the set of its active days.
    """
    active = starts.where("mid_id IS NOT NULL").select("mid_id", F.to_date("timestamp").alias("day")).distinct()
    days = active.groupBy("mid_id").agg(F.collect_set("day").alias("days")).select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counted = days.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("devices"))
    return counted.select("first_day", "days_later", F.max("devices").over(Window.partitionBy("first_day")).alias("cohort_size"), "devices")


def periods(records: DataFrame, value: str, order: list[str], span: str = SPAN) -> DataFrame:
    """Each device's periods of one unchanged ``value``, in the order of ``timestamp`` and then ``order``.

    Returns ``mid_id, period`` (from 1), ``value``, ``valid_from`` and
    ``valid_to``, the next period's start or NULL.  Records without a device or
    value are left out.

    Runs of equal values are found inside spans of time.  One row per device and
    span then tells whether its first run continues the span before, how many
    periods began earlier, and when the next one begins.
    """
    known = records.where(F.col("mid_id").isNotNull() & F.col(value).isNotNull()).withColumn("_span", F.date_trunc(span, "timestamp"))
    inside = Window.partitionBy("mid_id", "_span").orderBy("timestamp", *order)
    before = F.lag(value).over(inside)
    runs = known.withColumn("_new", before.isNull() | (before != F.col(value))).where("_new").select(
        "mid_id", "_span", value, "timestamp", F.row_number().over(inside).alias("_run"), F.lead("timestamp").over(inside).alias("_to")
    )
    spans = runs.groupBy("mid_id", "_span").agg(
        F.max("_run").alias("_runs"), F.min_by(value, "_run").alias("_first"), F.max_by(value, "_run").alias("_last"),
        F.min("timestamp").alias("_starts"), F.min(F.when(F.col("_run") == 2, F.col("timestamp"))).alias("_changes"),
    )
    ahead = Window.partitionBy("mid_id").orderBy("_span")
    linked = spans.withColumn("_same", F.coalesce(F.lag("_last").over(ahead) == F.col("_first"), F.lit(False)).cast("int"))
    earlier = ahead.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("mid_id").orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.when(F.col("_same") == 1, F.col("_changes")).otherwise(F.col("_starts"))
    placed = linked.select(
        "mid_id", "_span", "_same", F.coalesce(F.sum(F.col("_runs") - F.col("_same")).over(earlier), F.lit(0)).alias("_before"), F.last(begins, ignorenulls=True).over(later).alias("_next")
    )
    return runs.join(placed, ["mid_id", "_span"]).where("_run > _same").select(
        "mid_id", (F.col("_before") + F.col("_run") - F.col("_same")).cast("int").alias("period"), value,
        F.col("timestamp").alias("valid_from"), F.coalesce("_to", "_next").alias("valid_to"),
    )


def _joined(sessions: DataFrame, pause: str, *group: str) -> DataFrame:
    """Sessions of each group that follow one another within ``pause``, made into one."""
    order = Window.partitionBy(*group).orderBy("session_start", "session_end")
    ended = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ended.isNull() | (F.col("session_start") > ended + F.expr(f"INTERVAL {pause}"))
    numbered = sessions.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(*group, "_session").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("starts").alias("starts")).drop("_session")


def join_sessions(sessions: DataFrame, pause: str = PAUSE, span: str = SPAN) -> DataFrame:
    """Join each device's sessions (``mid_id, session_start, session_end, starts``) that are at most ``pause`` apart.

    Joining in any order gives the same sessions, so they are joined inside spans
    of time first, and later ones can be joined with earlier results.
    """
    inside = _joined(sessions.withColumn("_span", F.date_trunc(span, "session_start")), pause, "mid_id", "_span")
    return _joined(inside.drop("_span"), pause, "mid_id").select("mid_id", "session_start", "session_end", "starts")


def single_starts(starts: DataFrame) -> DataFrame:
    """Every start with a device as a session of its own."""
    time = F.col("timestamp")
    return starts.where("mid_id IS NOT NULL").select("mid_id", time.alias("session_start"), time.alias("session_end"), F.lit(1).cast("bigint").alias("starts"))


def with_lateness(records: DataFrame, arrival: str = "arrival", grace: str = GRACE) -> DataFrame:
    """Add ``hour`` and ``late``: whether the log had passed the hour's end by ``grace`` when the record arrived."""
    hour = F.date_trunc("hour", "timestamp")
    return records.withColumn("hour", hour).withColumn("late", F.col(arrival) >= hour + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {grace}"))


def delivery_delays(starts: DataFrame) -> DataFrame:
    """How long starts took to reach the log (``delay_ms``), per day of ``timestamp`` and ``network``.

    Returns ``day, network, starts, wrong_clock, p50_ms, p95_ms, p99_ms``.  Starts
    from phones with a wrong clock are counted apart; the percentiles are those of
    the others, and NULL if there are none.  A NULL delay is too long to be counted
    in milliseconds, so it is one of a wrong clock.
    """
    group = ["day", "network"]
    right = F.when(F.col("delay_ms").between(0, MOST_DELAY_MS), F.col("delay_ms"))
    delays = starts.select(F.to_date("timestamp").alias("day"), "network", right.alias("delay"))
    totals = delays.groupBy(*group).agg(F.count("*").alias("starts"), F.count_if(F.col("delay").isNull()).alias("wrong_clock"))
    both = totals.unionByName(percentiles(delays, group, "delay", DELAY_PERCENTS), allowMissingColumns=True)
    marks = [F.max(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}_ms") for p in DELAY_PERCENTS]
    return both.groupBy(*group).agg(F.max("starts").alias("starts"), F.max("wrong_clock").alias("wrong_clock"), *marks)


def last_known(records: DataFrame, fields: list[str], order: list[str]) -> DataFrame:
    """Per device, when it was seen and each field's last value that is not NULL.

    "Last" is by ``timestamp`` and then ``order``.  Returns ``mid_id, first_seen,
    last_seen`` and per field a struct of its place in that order and its ``value``,
    so that results of several batches can be combined by :func:`combine_known`, in
    any order and repeatedly.  Copies of records change nothing.
    """
    known = lambda f: F.when(F.col(f).isNotNull(), F.struct("timestamp", *order, F.col(f).alias("value"))).alias(f)
    seen = F.col("timestamp")
    return combine_known(records.where("mid_id IS NOT NULL").select("mid_id", seen.alias("first_seen"), seen.alias("last_seen"), *[known(f) for f in fields]))


def combine_known(parts: DataFrame) -> DataFrame:
    """One row per device from several of :func:`last_known`."""
    fields = [c for c in parts.columns if c not in ("mid_id", "first_seen", "last_seen")]
    return parts.groupBy("mid_id").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), *[F.max(f).alias(f) for f in fields])


def profiles(known: DataFrame) -> DataFrame:
    """The plain values of :func:`last_known`; a field ``place`` becomes ``lng`` and ``lat``."""
    fields = [c for c in known.columns if c not in ("mid_id", "first_seen", "last_seen", "place")]
    place = [F.col(f"place.value.{c}").alias(c) for c in ("lng", "lat")]
    return known.select("mid_id", "first_seen", "last_seen", *[F.col(f"{f}.value").alias(f) for f in fields], *place)
