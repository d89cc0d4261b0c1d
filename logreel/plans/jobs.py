"""Batch jobs that write their results: loads, exports, rewrites and compaction.

Each job composes the operators and a writer from :mod:`logreel.sinks`.
Outputs that a retry could duplicate are written in overwrite mode to a
folder of their own, so running a job again gives the same files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from logreel.functions.json_decode import EventLayout
from logreel.operators import cells as C
from logreel.plans import etl
from logreel.schemas import CELL_COLUMNS, LOG_COLUMNS
from logreel.sinks import writers as W
from logreel.sources.archive import distinct_records


def load_events_to_jdbc(
    spark: SparkSession,
    log: DataFrame,
    layout: EventLayout,
    url: str,
    table: str,
    properties: Mapping[str, str],
    quarantine_path: str,
    batch_size: int = W.DEFAULT_JDBC_BATCH,
) -> None:
    """Append decoded events to a relational table; write rejects to a quarantine folder."""
    W.append_jdbc(etl.sink_rows(spark, log, layout), url, table, properties, batch_size)
    etl.quarantine(log, layout).write.mode("overwrite").parquet(quarantine_path)


def rewrite_archive(log: DataFrame, path: str) -> None:
    """Write the archive with each record once, laid out by topic and partition."""
    W.write_archive(distinct_records(log.select(*LOG_COLUMNS)), path)


def export_text(lines: DataFrame, path: str) -> None:
    """Write one text line per row to a text folder (replacing an earlier run)."""
    W.write_text_lines(lines, path, mode="overwrite")


def compact_cells(store: DataFrame, path: str) -> None:
    """Write the current version of every cell as the table's new base."""
    C.current_versions(store).select(*CELL_COLUMNS, "version").write.mode("overwrite").parquet(path)


def compact_loads(store: DataFrame, writes: DataFrame, path: str) -> None:
    """Merge windowed cell writes into the stored versions and make the result the table's new base."""
    W.replace_base(C.merge_loads(store, writes), path)


def publish(messages: DataFrame, path: str, batch_id: int = 0) -> None:
    """Append keyed messages with fixed offsets to a log archive folder.

    Offsets are part of the rows, so publishing the same batch again rewrites
    the same offsets rather than new ones.
    """
    W.publish_to_log(messages, path, batch_id)
