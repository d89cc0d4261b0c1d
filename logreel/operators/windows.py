"""Count windows: consecutive groups of ``n`` records in a total order.

Records are numbered 0, 1, 2 ... in the order (see
:mod:`logreel.operators.numbering`); record ``k`` falls in window
``k div n`` at place ``k mod n``.  The incomplete last window is withheld
unless asked for, as a count window never fires before it is full.  Each
window's batch of row writes is then one small group (at most ``n`` rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logreel.operators.cells import cell_values, row_key
from logreel.operators.numbering import DEFAULT_BUCKET_WIDTH, number_rows, offset_buckets

WINDOW_SIZE = 100


def with_arrival(records: DataFrame, name: str = "arrival", range_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add the earliest time each record can have reached its log partition.

    A record arrives after all smaller offsets of its partition, whatever its
    producer's clock says, so its arrival is the latest ``timestamp`` up to its
    own offset.  The running maximum is taken inside ranges of ``range_width``
    offsets and carried over from range to range, so no task sorts a whole
    partition.  Without any timestamp so far, the arrival is the epoch.
    """
    place = ["topic", "partition", "_range"]
    ranged = records.withColumn("_range", F.floor(F.col("offset") / F.lit(range_width)))
    earlier = Window.partitionBy("topic", "partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    tops = ranged.groupBy(*place).agg(F.max("timestamp").alias("_top")).select(*place, F.max("_top").over(earlier).alias("_before"))
    inside = F.max("timestamp").over(Window.partitionBy(*place).orderBy("offset"))
    return ranged.withColumn("_inside", inside).join(tops, place).select(
        *records.columns, F.coalesce(F.greatest("_before", "_inside"), F.timestamp_seconds(F.lit(0))).alias(name)
    )


def arrival_buckets(records: DataFrame, rows: int = DEFAULT_BUCKET_WIDTH) -> list[Column]:
    """Equal spans of ``arrival``, as many as give ``rows`` records each on average."""
    at = F.unix_micros("arrival")
    seen = records.agg(F.count("*").alias("n"), F.min(at).alias("first"), F.max(at).alias("last")).first()
    span = max(1, ((seen["last"] or 0) - (seen["first"] or 0)) * rows // max(1, seen["n"]))
    return [F.floor(at / F.lit(span)).cast("bigint")]


def assign_windows(
    records: DataFrame,
    n: int = WINDOW_SIZE,
    order: list[str] | None = None,
    buckets: list[Column] | None = None,
    emit_partial: bool = False,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``window_id`` and ``ordinal`` to records numbered in ``order``.

    The default order is ``(offset, partition)``, the order of a single-topic
    log.  Rows of an incomplete last window are dropped unless
    ``emit_partial``.
    """
    order = order or ["offset", "partition"]
    buckets = buckets or offset_buckets(bucket_width)
    numbered = number_rows(records, order, buckets, name="_k", total="_total")
    if not emit_partial:
        # Rows below the last multiple of n fill complete windows.
        numbered = numbered.where(F.col("_k") < F.floor(F.col("_total") / F.lit(n)) * F.lit(n))
    return numbered.select(
        *records.columns,
        F.floor(F.col("_k") / F.lit(n)).cast("bigint").alias("window_id"),
        F.pmod(F.col("_k"), F.lit(n)).cast("int").alias("ordinal"),
    )


def window_batches(windowed: DataFrame) -> DataFrame:
    """One row per window: its row writes in ordinal order.

    Each element is ``(ordinal, row_key, values)`` for a record with at least
    three fields; shorter records keep their place but write nothing.
    ``windowed`` needs ``window_id``, ``ordinal`` and ``fields``.
    """
    write = F.struct(
        F.col("ordinal").alias("ordinal"), row_key(F.col("fields")).alias("row_key"), cell_values(F.col("fields")).alias("values")
    )
    return (
        windowed.where(F.size("fields") >= 3)
        .groupBy("window_id")
        .agg(F.sort_array(F.collect_list(write)).alias("writes"))
    )
