"""The jobs of the package as named queries over a folder of log tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the
Parquet tables ``start_log`` and ``cell_log`` (log archives),
``cell_store`` (the wide-column table's export), ``group_offsets``
(consumer-group commits) and ``replay_windows`` (replay requests), and
returns the job's result as a DataFrame.  Jobs that load a sink return the
rows they append; :mod:`logreel.plans.jobs` and :mod:`logreel.streaming`
write them.

Time parameters are fixed instants (UTC) so that a rerun reads the same
records; they are module constants and every job also exists as a library
function taking them as arguments.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logreel.functions.json_decode import EPOCH_EVENTS, ISO_DECLARED_EVENTS, ISO_EVENTS, STRICT_ISO_EVENTS, app_time_text
from logreel.functions.params import local_to_instant
from logreel.functions.time import rfc3339_to_timestamp, rfc3339_valid, timestamp_to_epoch_ms
from logreel.operators import cells as C
from logreel.operators import devices as D
from logreel.operators import groups as G
from logreel.operators import payloads as P
from logreel.operators import requests as R
from logreel.operators import seek as S
from logreel.operators.windows import arrival_buckets, assign_windows, window_batches, with_arrival
from logreel.plans import etl
from logreel.plans.app_starts import ISO_TOPIC, START_TOPIC, known_fields
from logreel.plans.app_starts import app_starts as _app_starts
from logreel.plans.bounded import materialize
from logreel.plans.statements import run_script
from logreel.schemas import CELL_COLUMNS, EVENT_FIELD_NAMES, LOG_COLUMNS, LOG_SCHEMA, RECORD_KEY, SINK_SCHEMA
from logreel.session import scratch_path, use_utc
from logreel.sources.archive import distinct_records, non_empty, read_log, read_logs
from logreel.streaming.groups import group_commits, loaded, start_group_load
from logreel.streaming.jobs import start_conversion
from logreel.streaming.sources import follow_log

FEED_TOPIC = "row_feed"

# Fixed job parameters (UTC).
SEEK_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)
RANGE_START = datetime(2025, 3, 10, tzinfo=timezone.utc)
RANGE_END = datetime(2025, 3, 12, tzinfo=timezone.utc)
LOOKBACK_NOW = datetime(2025, 3, 16, 12, tzinfo=timezone.utc)
LOOKBACK = timedelta(hours=2)
EXPORT_START_LOCAL = "2025-03-10 10:26:00"
EXPORT_END_LOCAL = "2025-03-10 10:28:00"
EXPORT_ZONE = "Asia/Shanghai"
REWIND_GROUP = "starts-to-sql"
STRICT_GROUP = "starts-strict"
REWIND_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)
ASSIGNED = (0, 1)
ASSIGN_MODULUS = 8
CLEAN_TOPIC = "app_start_clean"
REPLAY_TOPIC = "app_start_replay"
PUBLISH_PARTITIONS = 8


def _table(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _start_log(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    use_utc(spark)
    return read_log(spark, _table(folder, "start_log"), topics)


def _cell_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, _table(folder, "cell_log"), [FEED_TOPIC])


def _both_logs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_logs(spark, [_table(folder, "start_log"), _table(folder, "cell_log")])


def _records(frame: DataFrame) -> DataFrame:
    return distinct_records(frame.select(*LOG_COLUMNS))


# ---------------------------------------------------------------- replay


def scan_assigned_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the assigned partitions of ``app_start``, in full."""
    log = _start_log(spark, folder, [START_TOPIC])
    return _records(log.where(F.pmod(F.col("partition"), F.lit(ASSIGN_MODULUS)).isin(list(ASSIGNED))))


def offsets_for_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """First offset at or after the seek time, for every archived topic partition."""
    return S.offsets_for_timestamp(_both_logs(spark, folder), SEEK_TIME)


def read_from_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """``app_start`` from the seek time on: a seek per partition, then everything after."""
    return _records(S.read_from_timestamp(_start_log(spark, folder, [START_TOPIC]), SEEK_TIME))


def read_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """``app_start`` from the positions a group had committed at the rewind time."""
    log = _start_log(spark, folder, [START_TOPIC])
    commits = spark.read.parquet(_table(folder, "group_offsets")).where(
        (F.col("group_id") == REWIND_GROUP) & (F.col("topic") == START_TOPIC)
    )
    at = G.latest_commits(commits, REWIND_TIME).where(F.col("committed_offset") != -1)
    starts = at.select("topic", "partition", F.col("committed_offset").alias("start_offset"))
    return _records(S.read_from_offsets(log, starts))


def replay_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """``app_start`` between two instants, inclusive; seek at the start, filter at the end."""
    return _records(S.replay_range(_start_log(spark, folder, [START_TOPIC]), RANGE_START, RANGE_END))


def replay_range_follow(spark: SparkSession, folder: str) -> DataFrame:
    """The records a following range replay emits over the whole archive."""
    return replay_time_range(spark, folder)


def lookback_two_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The last two hours of ``app_start`` up to a fixed now."""
    return _records(S.lookback(_start_log(spark, folder, [START_TOPIC]), LOOKBACK_NOW, LOOKBACK))


def lookback_follow(spark: SparkSession, folder: str) -> DataFrame:
    """``app_start`` from two hours before a fixed now, with no end."""
    return _records(S.lookback(_start_log(spark, folder, [START_TOPIC]), LOOKBACK_NOW, LOOKBACK, bounded=False))


def tail_from_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payloads of ``app_start`` from the seek time on."""
    return read_from_timestamp(spark, folder).select("value")


def export_lines(records: DataFrame) -> DataFrame:
    """One text line per record: offset, partition, epoch ms, key and value."""
    line = F.concat(
        F.lit("offset = "),
        F.col("offset").cast("string"),
        F.lit(",p = "),
        F.col("partition").cast("string"),
        F.lit(", timestamp = "),
        timestamp_to_epoch_ms(F.col("timestamp")).cast("string"),
        F.lit(" key = "),
        F.coalesce(F.col("key"), F.lit("null")),
        F.lit(", value = "),
        F.coalesce(F.col("value"), F.lit("null")),
        F.lit(" "),
    )
    return records.select(line.alias("line"))


def export_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines for the ``app_start`` records of a wall-clock range in a zone."""
    start = local_to_instant(EXPORT_START_LOCAL, EXPORT_ZONE)
    end = local_to_instant(EXPORT_END_LOCAL, EXPORT_ZONE)
    records = _records(S.replay_range(_start_log(spark, folder, [START_TOPIC]), start, end))
    return export_lines(records)


def dedupe_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """The start-log archive with each record exactly once, all topics."""
    return _records(_start_log(spark, folder))


# ---------------------------------------------------------------- groups


def group_positions_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's committed position per partition as it stood at the rewind time."""
    use_utc(spark)
    commits = spark.read.parquet(_table(folder, "group_offsets"))
    return G.latest_commits(commits, REWIND_TIME).select(
        "group_id", "topic", "partition", "committed_offset", "commit_time"
    )


def group_resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each group would resume on every partition of its topics."""
    commits = spark.read.parquet(_table(folder, "group_offsets"))
    return G.resume_positions(commits, _both_logs(spark, folder))


def pending_after_resume(spark: SparkSession, folder: str) -> DataFrame:
    """How many archived records each group would read on restart, per partition."""
    logs = _both_logs(spark, folder)
    commits = spark.read.parquet(_table(folder, "group_offsets"))
    return G.pending_records(G.resume_positions(commits, logs), logs)


def group_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group was behind the end of its log at every commit it made."""
    commits = spark.read.parquet(_table(folder, "group_offsets"))
    return G.lag_history(commits, _both_logs(spark, folder))


# ---------------------------------------------------------------- decoding


def decode_events_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """``app_start`` payloads decoded leniently into the 17 typed fields."""
    return etl.decoded_records(_start_log(spark, folder, [START_TOPIC]), EPOCH_EVENTS)


def decode_events_strict(spark: SparkSession, folder: str) -> DataFrame:
    """``app_start_v2`` payloads decoded with every declared key required."""
    return etl.decoded_records(_start_log(spark, folder, [ISO_TOPIC]), STRICT_ISO_EVENTS)


def typed_table_iso_events(spark: SparkSession, folder: str) -> DataFrame:
    """``app_start_v2`` as the named typed table of 16 declared fields."""
    return etl.register_typed_table(_start_log(spark, folder, [ISO_TOPIC]), "app_start_v2_events", ISO_DECLARED_EVENTS)


def decode_iso_app_time(spark: SparkSession, folder: str) -> DataFrame:
    """``app_time`` text of ``app_start_v2`` events, its instant, and whether it is valid."""
    log = _start_log(spark, folder, [ISO_TOPIC]).select(*RECORD_KEY, "value")
    text = app_time_text(log).select(*RECORD_KEY, "app_time_text")
    out = text.select(
        *RECORD_KEY,
        "app_time_text",
        rfc3339_to_timestamp(F.col("app_time_text")).alias("app_time"),
        rfc3339_valid(F.col("app_time_text")).alias("valid"),
    )
    return distinct_records(out)


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of both app-start topics with the reason."""
    lenient = etl.quarantine(_start_log(spark, folder, [START_TOPIC]), EPOCH_EVENTS)
    strict = etl.quarantine(_start_log(spark, folder, [ISO_TOPIC]), STRICT_ISO_EVENTS)
    return lenient.unionByName(strict)


def recover_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows of the records that are rejected for single fields, with the names of the faulty ones."""
    lenient = etl.recovered_rows(_start_log(spark, folder, [START_TOPIC]), EPOCH_EVENTS)
    return lenient.unionByName(etl.recovered_rows(_start_log(spark, folder, [ISO_TOPIC]), STRICT_ISO_EVENTS))


def query_to_stream(spark: SparkSession, folder: str) -> DataFrame:
    """``SELECT *`` over the declared 17-field event table."""
    etl.register_typed_table(_start_log(spark, folder, [START_TOPIC]), "start_log_events", EPOCH_EVENTS)
    return spark.sql(f"SELECT {', '.join(EVENT_FIELD_NAMES)} FROM start_log_events")


# ---------------------------------------------------------------- devices


def _sent_once(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    """App starts without those that the producer sent again: same partition, time, key and payload (by its digest)."""
    log = _start_log(spark, folder).withColumn("content", F.unhex(F.sha2("value", 256)))
    return _app_starts(log, fields, ["topic", "partition", "timestamp", "key", "content"]).distinct()


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """App starts and active devices per day: in total, by app version and by install channel."""
    return D.daily_activity(_sent_once(spark, folder, ["mid_id", "version_code", "source"]), ["version_code", "source"])


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the devices first seen on a day start the app again on each later day."""
    return D.retention(_app_starts(_start_log(spark, folder), ["mid_id"], ["timestamp"]))


def device_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per period in which a device reported the same app version."""
    records = distinct_records(_app_starts(_start_log(spark, folder), ["mid_id", "version_code"], [*RECORD_KEY, "timestamp"]))
    return D.periods(records, "version_code", RECORD_KEY).select("mid_id", "period", "version_code", "valid_from", "valid_to")


def device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's app starts in sessions that a pause of more than 30 minutes ends."""
    return D.join_sessions(D.single_starts(_sent_once(spark, folder, ["mid_id"])))


def hourly_starts_late_apart(spark: SparkSession, folder: str) -> DataFrame:
    """App starts per topic and hour, and the records that arrived after their hour was closed."""
    log = _start_log(spark, folder)
    arrived = with_arrival(distinct_records(log.select(*RECORD_KEY, "timestamp"))).select(*RECORD_KEY, "arrival")
    events = distinct_records(_app_starts(log, [], [*RECORD_KEY, "timestamp"]))
    placed = D.with_lateness(events.join(arrived, RECORD_KEY))
    hourly = placed.where("NOT late").groupBy("topic", "hour").agg(F.count("*").alias("starts"))
    late = placed.where("late").select(F.lit("late").alias("sink"), "topic", "hour", F.lit(None).cast("bigint").alias("starts"), "partition", "offset", "timestamp")
    return hourly.select(F.lit("hourly").alias("sink"), "*").unionByName(late, allowMissingColumns=True)


def delivery_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long app starts take from the phone's clock to the log, per day and network."""
    log = _start_log(spark, folder).withColumn("content", F.unhex(F.sha2("value", 256)))
    keep = ["topic", "partition", "timestamp", "key", "content"]
    # Whole milliseconds, rounded down; the clock of the first topic may be off by more than a number can hold.
    delays = {
        START_TOPIC: (EPOCH_EVENTS, "try_subtract(unix_millis(timestamp), app_time)"),
        ISO_TOPIC: (ISO_DECLARED_EVENTS, "CAST(floor((unix_micros(timestamp) - unix_micros(app_time)) / 1000BD) AS BIGINT)"),
    }
    epoch, iso = (
        etl.accepted(etl.decode_events(log.where(F.col("topic") == t), layout, keep)).where("app_time IS NOT NULL").select(*keep, "network", F.expr(delay).alias("delay_ms"))
        for t, (layout, delay) in delays.items()
    )
    # Written once, since the report reads the delays several times.
    return D.delivery_delays(materialize(epoch.unionByName(iso).distinct().select("timestamp", "network", "delay_ms")))


def device_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per device: when it was seen, and the last known value of each field it reports."""
    return D.profiles(known_fields(_start_log(spark, folder)))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields app-start payloads carry, declared or not, how often, with which JSON types and since when."""
    return P.field_profile(_start_log(spark, folder, [START_TOPIC, ISO_TOPIC]), EVENT_FIELD_NAMES)


# ---------------------------------------------------------------- event loads


def etl_json_to_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows for every ``app_start`` event from the earliest offsets."""
    return etl.epoch_sink_rows(spark, _start_log(spark, folder, [START_TOPIC]))


def etl_backfill_from_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows for ``app_start`` events from a seek at the backfill time."""
    log = S.read_from_timestamp(_start_log(spark, folder, [START_TOPIC]), SEEK_TIME)
    return etl.epoch_sink_rows(spark, log)


def backfill_range_to_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows for the ``app_start`` events of a closed time range."""
    log = S.replay_range(_start_log(spark, folder, [START_TOPIC]), RANGE_START, RANGE_END)
    return etl.epoch_sink_rows(spark, log)


def reload_last_two_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows for the last two hours of ``app_start`` up to a fixed now."""
    log = S.lookback(_start_log(spark, folder, [START_TOPIC]), LOOKBACK_NOW, LOOKBACK)
    return etl.epoch_sink_rows(spark, log)


def etl_from_lookback_follow(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows for ``app_start`` from two hours before a fixed now, with no end."""
    log = S.lookback(_start_log(spark, folder, [START_TOPIC]), LOOKBACK_NOW, LOOKBACK, bounded=False)
    return etl.epoch_sink_rows(spark, log)


def etl_strict_to_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows for strictly decoded ``app_start_v2`` events from the group's position."""
    log = _start_log(spark, folder, [ISO_TOPIC])
    commits = spark.read.parquet(_table(folder, "group_offsets"))
    starts = G.group_start_positions(commits, log, STRICT_GROUP, ISO_TOPIC)
    return etl.iso_sink_rows(spark, S.read_from_offsets(log, starts), strict=True)


def stream_resume_from_commits(spark: SparkSession, folder: str) -> DataFrame:
    """What the continuous strict load has written once it has read the archive: its sink rows and the group's last commits."""
    output, checkpoint = scratch_path(spark, "group-load"), scratch_path(spark, "group-load-checkpoint")
    history = spark.read.parquet(_table(folder, "group_offsets"))
    log = _start_log(spark, folder, [ISO_TOPIC])
    stream = follow_log(spark, _table(folder, "start_log"))
    start_group_load(stream, log, history, STRICT_GROUP, ISO_TOPIC, STRICT_ISO_EVENTS, output, checkpoint, {"availableNow": True}).awaitTermination()
    rows = loaded(spark, output)
    last = G.latest_commits(group_commits(spark, output, history).where((F.col("group_id") == STRICT_GROUP) & (F.col("topic") == ISO_TOPIC)))
    commits = last.join(log.select("partition").distinct(), "partition", "left_semi").select(F.lit("group_offsets").alias("sink"), "partition", "committed_offset")
    return commits if rows is None else rows.select(F.lit("start_sink").alias("sink"), "*").unionByName(commits, allowMissingColumns=True)


def append_v2_events_to_app_start(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that the continuous conversion of ``app_start_v2`` appends to ``app_start``."""
    output, checkpoint = scratch_path(spark, "conversion"), scratch_path(spark, "conversion-checkpoint")
    stream = follow_log(spark, _table(folder, "start_log")).where(F.col("topic") == ISO_TOPIC)
    start_conversion(stream, _start_log(spark, folder, [START_TOPIC]), ISO_EVENTS, START_TOPIC, output, checkpoint, {"availableNow": True}).awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(output, "log")).select(*LOG_COLUMNS)


# A job written only as SQL: the ISO-time source, the sink, one insert.
DECLARED_ETL_SCRIPT = """
# source: ISO-time app-start events, 16 declared fields
CREATE OR REPLACE TEMPORARY VIEW start_log_source AS
SELECT mid_id, user_id, version_code, version_name, lang, source, os, area, model, brand,
       sdk_version, height_width, app_time, network, lng, lat
FROM app_start_v2_events;

# sink: the relational table's columns
CREATE OR REPLACE TEMPORARY VIEW start_log_sink AS
SELECT CAST(NULL AS STRING) AS mid_id, CAST(NULL AS INT) AS user_id, CAST(NULL AS TIMESTAMP) AS event_time_test
WHERE FALSE;

INSERT INTO start_log_sink
SELECT mid_id, user_id, app_time FROM start_log_source;
"""


def etl_declared_in_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL-declared load of ``app_start_v2``: rows appended to its sink."""
    etl.register_typed_table(_start_log(spark, folder, [ISO_TOPIC]), "app_start_v2_events", ISO_DECLARED_EVENTS)
    return run_script(spark, DECLARED_ETL_SCRIPT)["start_log_sink"]


# One declared source feeding two sinks.
TWO_INSERTS_SCRIPT = """
CREATE OR REPLACE TEMPORARY VIEW start_sink AS
SELECT CAST(NULL AS STRING) AS mid_id, CAST(NULL AS INT) AS user_id, CAST(NULL AS TIMESTAMP) AS event_time_test
WHERE FALSE;

CREATE OR REPLACE TEMPORARY VIEW device_sink AS
SELECT CAST(NULL AS STRING) AS mid_id, CAST(NULL AS STRING) AS os, CAST(NULL AS STRING) AS version_code
WHERE FALSE;

INSERT INTO start_sink
SELECT mid_id, user_id, ms_to_time(app_time) FROM start_log_events;

INSERT INTO device_sink
SELECT mid_id, os, version_code FROM start_log_events;
"""


def sql_two_inserts_one_source(spark: SparkSession, folder: str) -> DataFrame:
    """Both sinks of a two-insert SQL job over one declared source, one row per sink row."""
    from logreel.functions.time import register_ms_to_time

    etl.register_typed_table(_start_log(spark, folder, [START_TOPIC]), "start_log_events", EPOCH_EVENTS)
    register_ms_to_time(spark)
    sinks = run_script(spark, TWO_INSERTS_SCRIPT)
    start = sinks["start_sink"].select(
        F.lit("start_sink").alias("sink"), "mid_id", "user_id", "event_time_test",
        F.lit(None).cast("string").alias("os"), F.lit(None).cast("string").alias("version_code"),
    )
    device = sinks["device_sink"].select(
        F.lit("device_sink").alias("sink"), "mid_id", F.lit(None).cast("int").alias("user_id"),
        F.lit(None).cast("timestamp").alias("event_time_test"), "os", "version_code",
    )
    return start.unionByName(device)


# A general script over both archives: decoded events and feed cells.
STATEMENTS_SCRIPT = """
# sources
CREATE OR REPLACE TEMPORARY VIEW feed_messages AS
SELECT topic, partition, offset, value FROM row_feed_log WHERE length(value) > 0;

# sinks
CREATE OR REPLACE TEMPORARY VIEW starts_by_os AS
SELECT CAST(NULL AS STRING) AS os, CAST(NULL AS BIGINT) AS starts WHERE FALSE;
CREATE OR REPLACE TEMPORARY VIEW feed_sizes AS
SELECT CAST(NULL AS INT) AS partition, CAST(NULL AS BIGINT) AS messages WHERE FALSE;

INSERT INTO starts_by_os
SELECT os, count(*) FROM start_log_events GROUP BY os;

INSERT INTO feed_sizes
SELECT partition, count(*) FROM (SELECT DISTINCT topic, partition, offset FROM feed_messages) GROUP BY partition;
"""


def run_sql_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Run a SQL script of declarations and inserts; return every sink's rows as JSON."""
    etl.register_typed_table(_start_log(spark, folder, [START_TOPIC]), "start_log_events", EPOCH_EVENTS)
    _cell_log(spark, folder).createOrReplaceTempView("row_feed_log")
    sinks = run_script(spark, STATEMENTS_SCRIPT)
    written = [rows.select(F.lit(name).alias("sink"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")) for name, rows in sinks.items()]
    out = written[0]
    for frame in written[1:]:
        out = out.unionByName(frame)
    return out


# ---------------------------------------------------------------- replay requests


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(_table(folder, "replay_windows"))


def resolve_replay_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's bounds as instants, or the reason it cannot be served."""
    return R.resolve_bounds(_requests(spark, folder), R.zone_ids(spark))


def _request_positions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    logs = _both_logs(spark, folder)
    bounds = R.resolve_bounds(_requests(spark, folder), R.zone_ids(spark))
    slots = R.servable(bounds, logs)
    return R.request_offsets(slots, logs), logs


def offsets_for_requested_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request and partition of its topic, where its replay starts."""
    positions, _ = _request_positions(spark, folder)
    return positions.select("request_id", "topic", "partition", "offset", "timestamp")


def replay_requested_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every valid request's window, tagged with the request."""
    positions, logs = _request_positions(spark, folder)
    return R.serve(positions, _records(R.requested(positions, logs)))


def backfill_requested_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sink rows for every valid request on an app-start topic."""
    positions, logs = _request_positions(spark, folder)
    positions = positions.where(F.col("topic").isin(START_TOPIC, ISO_TOPIC))
    logs = R.requested(positions, logs)
    keep = [*RECORD_KEY, "timestamp"]
    epoch, iso = (etl.sink_rows(spark, logs.where(F.col("topic") == topic), layout, keep) for topic, layout in ((START_TOPIC, EPOCH_EVENTS), (ISO_TOPIC, ISO_DECLARED_EVENTS)))
    return R.serve(positions, epoch.unionByName(iso)).select("request_id", *SINK_SCHEMA.names)


# ---------------------------------------------------------------- wide-column load


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty ``row_feed`` records, once each, with their fields."""
    feed = non_empty(_cell_log(spark, folder)).select(*RECORD_KEY, "value")
    return C.with_fields(distinct_records(feed))


def split_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty ``row_feed`` messages cut into fields."""
    return _messages(spark, folder).select(*RECORD_KEY, "fields")


def row_keys_of_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct row keys that ``row_feed`` messages address."""
    feed = C.with_fields(non_empty(_cell_log(spark, folder)))
    return feed.select(C.row_key(F.col("fields")).alias("row_key")).where(F.col("row_key").isNotNull()).distinct()


def explode_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell write of every ``row_feed`` message."""
    return C.explode_cells(_messages(spark, folder), RECORD_KEY)


def fixed_two_cells(spark: SparkSession, folder: str) -> DataFrame:
    """``column0`` and ``column1`` of every ``row_feed`` message with four or more fields."""
    return C.fixed_two_cells(_messages(spark, folder), RECORD_KEY)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty ``row_feed`` messages the load cannot write, with the reason."""
    msgs = _messages(spark, folder)
    reason = C.reject_reason(F.col("fields"))
    return msgs.where(reason.isNotNull()).select(*RECORD_KEY, "value", reason.alias("reason"))


def latest_cells_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of every cell the whole feed writes (last write per cell wins)."""
    feed = C.with_fields(non_empty(_cell_log(spark, folder)).select(*RECORD_KEY, "value"))
    return C.latest_writes(C.explode_cells(feed, ["offset", "partition"]), ["offset", "partition"])


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_table(folder, "cell_store"))


def upsert_cells_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """The wide-column table after upserting every cell the feed writes."""
    feed = C.with_fields(non_empty(_cell_log(spark, folder)).select(*RECORD_KEY, "value"))
    writes = C.explode_cells(feed, ["offset", "partition"])
    return C.upsert(_store(spark, folder), writes, ["offset", "partition"]).select(*CELL_COLUMNS)


def compact_cell_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The store export compacted to the current version of each cell."""
    return C.current_versions(_store(spark, folder)).select(*CELL_COLUMNS, "version")


def count_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Full windows of 100 ``row_feed`` records in (offset, partition) order."""
    feed = non_empty(_cell_log(spark, folder)).select(*RECORD_KEY)
    return assign_windows(distinct_records(feed)).select(*RECORD_KEY, "window_id", "ordinal")


def count_window_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """Full windows of 100 ``row_feed`` records in arrival order across partitions.

    A record never precedes an earlier offset of its own partition, however
    late its timestamp is.  Ties are broken by partition and offset, so the
    windows are the same on every run.
    """
    feed = non_empty(_cell_log(spark, folder)).select(*RECORD_KEY, "timestamp")
    arrived = materialize(with_arrival(distinct_records(feed)))
    windows = assign_windows(arrived, order=["arrival", "partition", "offset"], buckets=arrival_buckets(arrived))
    return windows.select(*RECORD_KEY, "timestamp", "window_id", "ordinal")


def count_window_batches(spark: SparkSession, folder: str) -> DataFrame:
    """For every full window of 100 records, its ordered row writes."""
    return window_batches(assign_windows(_messages(spark, folder)))


def _windowed_load(spark: SparkSession, folder: str, messages: DataFrame) -> DataFrame:
    windowed = assign_windows(messages)
    writes = C.explode_cells(windowed, ["offset", "partition"])
    return C.upsert(_store(spark, folder), writes, ["offset", "partition"]).select(*CELL_COLUMNS)


def cell_store_compaction_with_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The wide-column table's new base: the windowed load merged into the stored versions, one version per cell."""
    writes = C.explode_cells(assign_windows(_messages(spark, folder)), ["window_id", "ordinal"])
    return C.merge_loads(_store(spark, folder), writes)


def cell_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each window of the wide-column load changes in the table, with old and new values."""
    writes = C.explode_cells(assign_windows(_messages(spark, folder)), ["window_id", "ordinal"])
    return C.changes(_store(spark, folder), writes)


def load_wide_column(spark: SparkSession, folder: str) -> DataFrame:
    """The wide-column table after loading ``row_feed`` in full windows of 100."""
    return _windowed_load(spark, folder, _messages(spark, folder))


def load_wide_column_range(spark: SparkSession, folder: str) -> DataFrame:
    """The wide-column table after reloading one time range of ``row_feed``."""
    feed = S.replay_range(_cell_log(spark, folder), RANGE_START, RANGE_END)
    messages = C.with_fields(distinct_records(non_empty(feed).select(*RECORD_KEY, "value")))
    return _windowed_load(spark, folder, messages)


def current_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of the loaded table as one map of ``family:qualifier`` to value."""
    return C.wide_rows(load_wide_column(spark, folder))
