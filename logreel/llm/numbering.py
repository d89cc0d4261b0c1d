"""Consecutive numbers for the rows of a table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logreel.plans.bounded import join_small, materialize

#: monotonically_increasing_id holds the partition above this bit and the row in it below.
_ROW_BITS = 33


def number_rows(rows: DataFrame, order: list[str] | None = None, group: str | None = None) -> DataFrame:
    """Add ``at``: 0, 1, 2 ... over all rows; with ``group`` also ``place`` inside the group and ``size``, its rows.

    Rows are numbered in ``order``, which then starts with ``group``; nulls come
    first.  Without an order, any numbering is given.  The rows are split into
    ranges, sorted there and written once, so a lost executor changes no number.
    What is gathered per range is one row, and one more for each group in it.
    """
    if order:
        rows = materialize(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    own = [group] if group else []
    kept = materialize(rows.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _ROW_BITS).alias("_part")
    counted = kept.groupBy(part, *own).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if group:
        whole = Window.partitionBy(group)
        starts = starts.withColumn("_base", F.min("_start").over(whole)).withColumn("size", F.sum("_n").over(whole))
    at = F.col("_start") + F.col("_id") - F.col("_first")
    extra = [(at - F.col("_base")).alias("place"), F.col("size")] if group else []
    return join_small(kept.withColumn("_part", part), starts, ["_part", *own]).select(*[c for c in rows.columns], at.alias("at"), *extra)
