"""Event loads: JSON topic -> typed table -> projection -> relational sink rows.

The load reads the topic as a typed table, registers the milliseconds-to-time SQL function, selects
device id, user id and event time in SQL, and binds the result to the sink's
columns by position, as ``INSERT INTO sink SELECT ...`` does.  Rejected
records go to a quarantine frame with their reason.

Copies of a log record are removed after decoding, on the typed columns,
so the shuffle carries decoded fields rather than raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logreel.functions.json_decode import (
    EPOCH_EVENTS,
    ISO_DECLARED_EVENTS,
    MALFORMED,
    REASON,
    STRICT_ISO_EVENTS,
    EventLayout,
    accepted,
    decode_events,
    judge_fields,
    rejected,
)
from logreel.functions.time import epoch_ms_to_timestamp, register_ms_to_time
from logreel.schemas import RECORD_KEY, SINK_SCHEMA
from logreel.sources.archive import distinct_records

LAYOUTS = {"epoch": EPOCH_EVENTS, "iso": ISO_DECLARED_EVENTS, "strict": STRICT_ISO_EVENTS}


def decoded_records(log: DataFrame, layout: EventLayout) -> DataFrame:
    """One row per accepted record: the record key, then the declared fields.

    Works on archives and on streams.
    """
    decoded = decode_events(log.select(*RECORD_KEY, "value"), layout, keep=RECORD_KEY)
    return distinct_records(accepted(decoded))


def quarantine(log: DataFrame, layout: EventLayout) -> DataFrame:
    """One row per rejected record: ``topic, partition, offset, value, reason``."""
    decoded = decode_events(log.select(*RECORD_KEY, "value"), layout, keep=[*RECORD_KEY, "value"])
    bad = rejected(decoded).select(*RECORD_KEY, "value", F.col(REASON).alias("reason"))
    return distinct_records(bad)


def recovered_rows(log: DataFrame, layout: EventLayout) -> DataFrame:
    """Sink rows of records that are rejected for single fields, with the names of these in ``faults``.

    A faulty field is NULL, the others keep their values.  Accepted and malformed
    records give no row.  Only rejected records are decoded field by field.
    """
    decoded = rejected(decode_events(log.select(*RECORD_KEY, "value"), layout, keep=[*RECORD_KEY, "value"]))
    judged = judge_fields(decoded.where(F.col(REASON) != MALFORMED).select(*RECORD_KEY, "value"), layout, RECORD_KEY)
    time = epoch_ms_to_timestamp(F.col("app_time")) if dict(layout.fields)["app_time"] == "bigint" else F.col("app_time")
    return distinct_records(judged.select(*RECORD_KEY, "mid_id", "user_id", time.alias("event_time_test"), "faults"))


def register_typed_table(log: DataFrame, name: str, layout: EventLayout) -> DataFrame:
    """Expose a JSON topic as a named, typed table usable from SQL."""
    table = decoded_records(log, layout)
    table.createOrReplaceTempView(name)
    return table


def insert_by_position(df: DataFrame, sink: T.StructType) -> DataFrame:
    """Bind a query's columns to the sink's columns by position.

    The column count must match; each value is cast to the sink column's
    type, as an ``INSERT`` does.
    """
    if len(df.columns) != len(sink.fields):
        raise ValueError(f"query has {len(df.columns)} columns, sink {len(sink.fields)}")
    placed = df.toDF(*[f"_{i}" for i in range(len(sink.fields))])
    return placed.select(*[F.col(f"_{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(sink.fields)])


def sink_rows(spark: SparkSession, log: DataFrame, layout: EventLayout, keep: list[str] | None = None) -> DataFrame:
    """One row per accepted record: ``keep`` (none by default), then ``mid_id, user_id, event_time_test``.

    Copies are removed last, when only the record key and these columns are left.
    """
    keep = keep or []
    own = list(dict.fromkeys([*RECORD_KEY, *keep]))
    events = accepted(decode_events(log.select(*own, "value"), layout, keep=own))
    time = f"{register_ms_to_time(spark)}(app_time)" if dict(layout.fields)["app_time"] == "bigint" else "app_time"
    rows = distinct_records(spark.sql(f"SELECT {', '.join(own)}, mid_id, user_id, {time} FROM {{events}}", events=events))
    placed = insert_by_position(rows, T.StructType([*[rows.schema[c] for c in own], *SINK_SCHEMA.fields]))
    return placed.select(*keep, *SINK_SCHEMA.names)


def epoch_sink_rows(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Sink rows of the epoch-millisecond topic: mid_id, user_id, event_time_test."""
    return sink_rows(spark, log, EPOCH_EVENTS)


def iso_sink_rows(spark: SparkSession, log: DataFrame, strict: bool = False) -> DataFrame:
    """Sink rows of the ISO-time topic, read leniently (16 fields) or strictly (17)."""
    return sink_rows(spark, log, STRICT_ISO_EVENTS if strict else ISO_DECLARED_EVENTS)
