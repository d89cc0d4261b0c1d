"""Delimited messages to wide-column cells, and the cell table's state.

A message ``k1,k2,v0,v1,...`` addresses row ``k1_k2`` and writes cell
``cf:column{i}`` with value ``v{i}``.  Splitting follows the original
loader: cut at every comma, quotes meaning nothing, and drop trailing empty
fields while keeping inner and leading ones.  Row keys are not escaped, so
``a_b,c`` and ``a,b_c`` address the same row.

The table's state is resolved on read: for every cell the write with the
highest order wins.  Loaded cells order by their record's position in the
log, stored cells by their version, and loaded cells beat stored ones.  All
of it is one aggregate per cell key with ``max_by``, which combines
map-side, so a hot row key never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logreel.schemas import CELL_KEY, LOADED_FAMILY

NO_KEY = "no key"
NO_CELLS = "no cells"
#: So many windows of writes to one cell are compared by one task.
WINDOWS_AT_ONCE = 1000


def split_fields(value: Column) -> Column:
    """Cut at every comma; drop trailing empty fields (all-comma text gives [])."""
    trimmed = F.regexp_replace(value, r",+\z", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields`` (see :func:`split_fields`) to a frame with a ``value`` column."""
    return messages.withColumn("fields", split_fields(F.col("value")))


def row_key(fields: Column) -> Column:
    """``field1 '_' field2``; NULL when there are fewer than two fields."""
    return F.when(F.size(fields) >= 2, F.concat(F.get(fields, 0), F.lit("_"), F.get(fields, 1)))


def cell_values(fields: Column) -> Column:
    """The value fields: everything from the third field on."""
    return F.when(F.size(fields) >= 3, F.slice(fields, 3, F.size(fields) - 2)).otherwise(
        F.array().cast("array<string>")
    )


def reject_reason(fields: Column) -> Column:
    """Why a split message cannot be written: ``no key`` or ``no cells``; NULL if fine."""
    n = F.size(fields)
    return F.when(n < 2, F.lit(NO_KEY)).when(n == 2, F.lit(NO_CELLS))


def explode_cells(split: DataFrame, keep: list[str]) -> DataFrame:
    """One row per cell write: ``keep`` columns, row_key, family, qualifier, value."""
    return split.where(F.size("fields") >= 3).select(
        *keep,
        row_key(F.col("fields")).alias("row_key"),
        F.posexplode(cell_values(F.col("fields"))).alias("_pos", "value"),
    ).select(
        *keep,
        "row_key",
        F.lit(LOADED_FAMILY).alias("family"),
        F.concat(F.lit("column"), F.col("_pos").cast("string")).alias("qualifier"),
        "value",
    )


def fixed_two_cells(split: DataFrame, keep: list[str]) -> DataFrame:
    """The older fixed-width mapping: exactly ``column0`` and ``column1`` per message.

    Messages with fewer than four fields give no rows; further fields are ignored.
    """
    two = F.array(
        F.struct(F.lit("column0").alias("qualifier"), F.get(F.col("fields"), 2).alias("value")),
        F.struct(F.lit("column1").alias("qualifier"), F.get(F.col("fields"), 3).alias("value")),
    )
    return split.where(F.size("fields") >= 4).select(
        *keep, row_key(F.col("fields")).alias("row_key"), F.lit(LOADED_FAMILY).alias("family"), F.inline(two)
    )


def latest_writes(cells: DataFrame, order: list[str]) -> DataFrame:
    """Per cell, the value of the write that is last in ``order`` (lexicographic)."""
    return cells.groupBy(*CELL_KEY).agg(F.max_by("value", F.struct(*order)).alias("value"))


def current_versions(store: DataFrame) -> DataFrame:
    """Per cell of the store, the value and version with the highest version."""
    top = F.max(F.struct(F.col("version"), F.col("value")))
    return store.groupBy(*CELL_KEY).agg(top.alias("_t")).select(
        *CELL_KEY, F.col("_t.value").alias("value"), F.col("_t.version").alias("version")
    )


def upsert(store: DataFrame, writes: DataFrame, order: list[str]) -> DataFrame:
    """The store's content after applying ``writes`` (cells ordered by ``order``).

    A written cell takes its last write, whatever the stored versions; every
    other stored cell keeps its highest version.  One aggregate over the
    union of both inputs.
    """
    if len(order) > 2:
        raise ValueError("order takes at most two columns")
    pad = [F.col(c).cast("bigint") for c in order] + [F.lit(0).cast("bigint")] * (2 - len(order))
    new = writes.select(*CELL_KEY, "value", F.struct(F.lit(1).alias("src"), pad[0].alias("o1"), pad[1].alias("o2")).alias("_o"))
    old = store.select(
        *CELL_KEY,
        "value",
        F.struct(F.lit(0).alias("src"), F.col("version").cast("bigint").alias("o1"), F.lit(0).cast("bigint").alias("o2")).alias("_o"),
    )
    return new.unionByName(old).groupBy(*CELL_KEY).agg(F.max_by("value", "_o").alias("value"))


def merge_loads(store: DataFrame, writes: DataFrame) -> DataFrame:
    """The table's content with one version per cell, after windowed ``writes`` (``window_id``, ``ordinal``).

    A written cell has its last write and that window's id as version, however
    high its stored versions are; merging the same writes again changes nothing.
    Every other cell keeps its highest version.
    """
    order = lambda loaded, first, second: F.struct(F.lit(loaded).alias("loaded"), first.cast("bigint").alias("first"), second.cast("bigint").alias("second")).alias("_o")
    new = writes.select(*CELL_KEY, "value", F.col("window_id").alias("version"), order(1, F.col("window_id"), F.col("ordinal")))
    old = store.select(*CELL_KEY, "value", "version", order(0, F.col("version"), F.lit(0)))
    last = new.unionByName(old).groupBy(*CELL_KEY).agg(F.max_by(F.struct("value", "version"), "_o").alias("_c"))
    return last.select(*CELL_KEY, "_c.value", "_c.version")


def changes(store: DataFrame, writes: DataFrame, span: int = WINDOWS_AT_ONCE) -> DataFrame:
    """What each window of ``writes`` (``window_id``, ``ordinal``) changes in the table.

    Returns ``window_id``, the cell, ``old_value`` (NULL for a new cell) and
    ``new_value``, for cells whose value after the window is not the one before it.

    A cell's windows are compared inside spans of windows; only the first window of
    a span is then compared with the span before, so a cell that is written all the
    time is not one task.
    """
    stored = store.select(*CELL_KEY, F.lit(-1).cast("bigint").alias("window_id"), F.col("version").cast("bigint").alias("_o"), "value")
    loaded = writes.select(*CELL_KEY, "window_id", F.col("ordinal").cast("bigint").alias("_o"), "value")
    spans = stored.unionByName(loaded).withColumn("_span", F.floor(F.col("window_id") / F.lit(span)).cast("bigint"))
    last = spans.repartition(*CELL_KEY, "_span").groupBy(*CELL_KEY, "_span", "window_id").agg(F.max_by("value", "_o").alias("new_value"))
    inside = Window.partitionBy(*CELL_KEY, "_span")
    ordered = inside.orderBy("window_id")
    placed = last.select(
        "*", F.lag("new_value").over(ordered).alias("_before"), (F.row_number().over(ordered) == 1).alias("_first"),
        F.last("new_value").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_ends"),
    )
    # The first windows of all spans of a cell meet; the others stay with their span.
    heads = Window.partitionBy(*CELL_KEY, F.when(~F.col("_first"), F.col("_span"))).orderBy("window_id")
    old = F.when(F.col("_first"), F.lag("_ends").over(heads)).otherwise(F.col("_before"))
    compared = placed.withColumn("old_value", old).where("window_id >= 0 AND NOT old_value <=> new_value")
    return compared.select("window_id", *CELL_KEY, "old_value", "new_value")


def wide_rows(cells: DataFrame) -> DataFrame:
    """Each row as one map from ``family:qualifier`` to value, with its width."""
    entry = F.struct(F.concat("family", F.lit(":"), "qualifier"), F.col("value"))
    return (
        cells.groupBy("row_key")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
        .select("row_key", "cells", F.size("cells").alias("width"))
    )
