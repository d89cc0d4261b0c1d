"""Time conversions as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# RFC 3339 date-time: upper-case T, optional fraction of 1 to 9 digits, then Z or +hh:mm / -hh:mm.
RFC3339_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
RFC3339_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Wall-clock bounds of replay requests: exactly this form, one space, nothing else.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

MS_TO_TIME_FUNCTION = "ms_to_time"
MOST_MS = (2**63 - 1) // 1000


def epoch_ms_to_timestamp(c: Column) -> Column:
    """Milliseconds after 1970-01-01 00:00 UTC as a timestamp (no zone arithmetic).

    Values beyond what a timestamp can hold give NULL.
    """
    return F.when(F.abs(c.cast("decimal(20,0)")) <= MOST_MS, F.timestamp_millis(c))


def timestamp_to_epoch_ms(c: Column) -> Column:
    """A timestamp as whole milliseconds after the epoch (truncating)."""
    return F.unix_millis(c)


def register_ms_to_time(spark: SparkSession, name: str = MS_TO_TIME_FUNCTION) -> str:
    """Register the milliseconds-to-time scalar function for SQL.

    It is a SQL function, so Catalyst inlines its body and the query stays in
    generated code; it works in batch and streaming queries alike.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ms BIGINT) RETURNS TIMESTAMP "
        f"RETURN CASE WHEN ms BETWEEN -{MOST_MS} AND {MOST_MS} THEN timestamp_millis(ms) END"
    )
    return name


def rfc3339_valid(text: Column) -> Column:
    """TRUE when ``text`` is RFC 3339 and names a real instant; NULL for NULL."""
    parsed = F.try_to_timestamp(text, F.lit(RFC3339_FORMAT))
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        text.rlike(RFC3339_PATTERN) & parsed.isNotNull()
    )


def rfc3339_to_timestamp(text: Column) -> Column:
    """The instant RFC 3339 text names, offset applied; NULL when not valid."""
    parsed = F.try_to_timestamp(text, F.lit(RFC3339_FORMAT))
    return F.when(text.rlike(RFC3339_PATTERN), parsed)


def wall_clock_in_zone(text: Column, zone: Column, zone_ok: Column) -> tuple[Column, Column]:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` text as a wall clock in ``zone``.

    Returns ``(instant, valid)``.  ``valid`` is FALSE for text of another
    form, for dates or times that do not exist, and for local times skipped
    by a clock change; a repeated local time takes the earlier instant.  The
    session zone must be UTC.  ``zone`` is only evaluated where ``zone_ok``.
    """
    local = F.when(text.rlike(WALL_CLOCK_PATTERN), F.try_to_timestamp(text, F.lit(WALL_CLOCK_FORMAT)))
    instant = F.when(zone_ok & local.isNotNull(), F.to_utc_timestamp(local, zone))
    back = F.when(zone_ok & local.isNotNull(), F.from_utc_timestamp(instant, zone))
    valid = local.isNotNull() & zone_ok & (back == local)
    return F.when(valid, instant), F.coalesce(valid, F.lit(False))
