"""Count windows over a stream: the incomplete window carries across batches.

Each micro-batch is numbered after the rows held back from earlier batches
(fewer than ``n``), full windows are emitted, and the new remainder and the
next window id are stored under the batch id in the state folder (on the
same shared storage as the checkpoint).  A retried batch reads the state of
the batch before it, so it produces the same windows again; a restarted job
continues from the last stored state.  Windows equal the batch job's as long
as batches arrive in log order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.operators.numbering import DEFAULT_BUCKET_WIDTH, number_rows
from logreel.operators.windows import WINDOW_SIZE
from logreel.plans.bounded import materialize
from logreel.sinks.writers import read_if_written


class CountWindowState:
    """Remainder rows and the next window id, stored per batch id.

    ``rows/batch=<id>`` holds the remainder, ``meta/batch=<id>`` the next
    window id; the meta entry is written last and marks the state complete.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def previous(self, spark, batch_id: int, schema) -> tuple[DataFrame, int]:
        """State left by the latest batch before ``batch_id`` (empty at the start)."""
        meta = read_if_written(spark, os.path.join(self.folder, "meta"))
        last = [] if meta is None else meta.where(F.col("batch") < batch_id).orderBy(F.col("batch").desc()).limit(1).collect()
        if not last:
            return spark.createDataFrame([], schema), 0
        held = spark.read.schema(schema).parquet(os.path.join(self.folder, "rows", f"batch={last[0]['batch']}"))
        return held, int(last[0]["next_window_id"])

    def save(self, batch_id: int, remainder: DataFrame, next_window_id: int) -> None:
        spark = remainder.sparkSession
        remainder.write.mode("overwrite").parquet(os.path.join(self.folder, "rows", f"batch={batch_id}"))
        meta = spark.createDataFrame([(next_window_id,)], "next_window_id long")
        meta.write.mode("overwrite").parquet(os.path.join(self.folder, "meta", f"batch={batch_id}"))


def windows_for_batch(
    batch: DataFrame,
    state: CountWindowState,
    batch_id: int,
    n: int = WINDOW_SIZE,
    order: list[str] | None = None,
) -> DataFrame:
    """Full windows of ``held rows + batch``; stores the new remainder.

    Returns the records of the batch's complete windows with ``window_id``
    and ``ordinal``.  Held rows come first, then the batch in ``order``
    (default offset, then partition).
    """
    order = order or ["offset", "partition"]
    spark = batch.sparkSession
    held, next_id = state.previous(spark, batch_id, batch.schema)
    rows = materialize(held.withColumn("_seq", F.lit(0)).unionByName(batch.withColumn("_seq", F.lit(1))))
    buckets = [F.col("_seq"), F.floor(F.col(order[0]) / F.lit(DEFAULT_BUCKET_WIDTH)).cast("bigint")]
    numbered = number_rows(rows, ["_seq", *order], buckets, name="_k", total="_total")
    counted = numbered.select("_total").limit(1).collect()
    full = (int(counted[0][0]) if counted else 0) // n * n
    state.save(batch_id, numbered.where(F.col("_k") >= full).select(*batch.columns), next_id + full // n)
    return numbered.where(F.col("_k") < full).select(
        *batch.columns,
        (F.lit(next_id) + F.floor(F.col("_k") / F.lit(n))).cast("bigint").alias("window_id"),
        F.pmod(F.col("_k"), F.lit(n)).cast("int").alias("ordinal"),
    )
