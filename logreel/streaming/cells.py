"""The windowed wide-column load as a continuous job.

Each micro-batch: drop empty payloads, remove archive copies, form full
windows of ``n`` (holding the remainder for the next batch), split the
windowed messages into cells and write them to the cell log folder under
the batch id (replacing an earlier attempt).  Rejected messages go to a
quarantine folder the same way.  The table's content is resolved on read by
:func:`current_cells`: loaded cells (latest window and place win) over the
stored base (highest version wins).  Compaction writes that resolution as a
new base.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logreel.operators import cells as C
from logreel.schemas import CELL_COLUMNS, RECORD_KEY
from logreel.sinks.writers import read_if_written, write_batch_folder
from logreel.sources.archive import non_empty
from logreel.streaming.windows import CountWindowState, windows_for_batch
from logreel.streaming.sources import start_with_state_on_disk


def start_wide_column_load(messages: DataFrame, output: str, checkpoint: str, n: int = 100, trigger: dict | None = None) -> StreamingQuery:
    """Load a stream of delimited messages into the cell log under ``output``."""
    state = CountWindowState(os.path.join(checkpoint, "count_windows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        recs = non_empty(batch).select(*RECORD_KEY, "value").distinct()
        windowed = C.with_fields(windows_for_batch(recs, state, batch_id, n))
        cells = C.explode_cells(windowed, ["window_id", "ordinal"])
        write_batch_folder(cells.select(*CELL_COLUMNS, "window_id", "ordinal"), os.path.join(output, "cells"), batch_id)
        reason = C.reject_reason(F.col("fields"))
        rejects = C.with_fields(recs).where(reason.isNotNull()).select(*RECORD_KEY, "value", reason.alias("reason"))
        write_batch_folder(rejects, os.path.join(output, "quarantine"), batch_id)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return start_with_state_on_disk(messages.sparkSession, writer)


def current_cells(spark: SparkSession, output: str, base: DataFrame) -> DataFrame:
    """The table's content: loaded cells over the stored base."""
    loaded = read_if_written(spark, os.path.join(output, "cells"))
    if loaded is None:
        return C.current_versions(base).select(*CELL_COLUMNS)
    writes = loaded.select(*CELL_COLUMNS, F.col("window_id"), F.col("ordinal").cast("bigint").alias("ordinal"))
    return C.upsert(base, writes, ["window_id", "ordinal"]).select(*CELL_COLUMNS)
