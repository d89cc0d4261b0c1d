"""Pack documents into padded batches with as little padding as possible.

Batches are rectangles: every document is padded to its bucket's width.  The
widths come from dynamic programming over the histogram of all lengths, which
finds the boundaries with the least padding.  Inside a bucket documents are
dealt into batches that hold at most the token budget, padding included.

A bucket with many documents is cut into parts of bounded size first, so no
task ever sorts a whole bucket; each part ends with at most one batch that is
not full.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logreel.plans.bounded import materialize

EXACT_LENGTHS = 1024
PART_ROWS = 50_000


#: How byte-level BPE vocabularies part a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def count_tokens(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text in a byte-level BPE vocabulary: ``key`` and ``n_tokens``.

    ``ranks_file`` is a local file of base64 tokens and their ranks; it is read
    once and sent with the tasks.  Null and empty texts have no tokens.
    """
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}

    def count(batches):
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            n = [len(coder.encode_ordinary(t.as_py() or "")) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(n, pa.int64())], ["_key", "n_tokens"])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, text).mapInArrow(count, f"_key {kind}, n_tokens bigint").withColumnRenamed("_key", key)


def rounded(length: Column) -> Column:
    """Lengths as the histogram has them: exact, then up to the next of 128 steps per doubling."""
    step = F.pow(F.lit(2), F.floor(F.log2(F.greatest(length, F.lit(EXACT_LENGTHS)).cast("double"))) - 7)
    return F.when(length <= EXACT_LENGTHS, length).otherwise(F.ceil(length / step) * step).cast("bigint")


def best_widths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket widths, at most ``buckets`` of them, that minimise the padding of this histogram."""
    n = len(lengths)
    if n == 0:
        return []
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    width = lengths.astype(np.float64)
    cost, choices = below[1:] * width, []
    for _ in range(min(buckets, n) - 1):
        new, choice = np.empty(n), np.empty(n, np.int64)
        for last in range(n):
            # the bucket before ends at each earlier length, or does not exist
            total = np.append(cost[:last] + (below[last + 1] - below[1 : last + 1]) * width[last], below[last + 1] * width[last])
            choice[last] = np.argmin(total)
            new[last] = total[choice[last]]
        cost = new
        choices.append(choice)
    widths, last = [int(lengths[-1])], n - 1
    for choice in reversed(choices):
        if choice[last] == last:
            break
        last = int(choice[last])
        widths.append(int(lengths[last]))
    return widths[::-1]


def pack(docs: DataFrame, length: Column, key: str = "doc_id", buckets: int = 16, token_budget: int = 65_536) -> DataFrame:
    """Assign every document to a batch.

    ``length`` gives a document's tokens; null counts as 0, and a document
    without tokens takes one place of padding.  Returns one row per document:
    ``key``, ``n_tokens``, ``width`` (padded length), ``part``, ``batch`` (its
    number within width and part, from 0) and ``slot`` (its place in the
    batch).  No batch holds more than ``token_budget`` padded tokens, except
    that a longer document has a batch of its own.  Rows with equal keys are
    kept apart.  Other columns are ignored.
    """
    sized = materialize(docs.select(F.col(key).alias("_key"), F.coalesce(length, F.lit(0)).cast("bigint").alias("n_tokens")))
    sized = sized.withColumn("_rounded", rounded(F.greatest("n_tokens", F.lit(1))))
    histogram = sized.groupBy("_rounded").count().orderBy("_rounded").toPandas()
    lengths, counts = histogram["_rounded"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    widths = best_widths(lengths, counts, buckets)
    if not widths:
        widths = [1]
    held = np.bincount(np.searchsorted(widths, lengths), counts, len(widths))
    parts = [int(n // PART_ROWS) + 1 for n in held]
    index = sum((F.when(F.col("_rounded") > w, 1).otherwise(0) for w in widths[:-1]), F.lit(0)) + 1
    pick = lambda values: F.element_at(F.lit(values), index)
    placed = sized.select("_key", "n_tokens", pick(widths).cast("bigint").alias("width"), F.pmod(F.xxhash64("_key", F.lit(1)), pick(parts)).cast("int").alias("part"))
    number = F.row_number().over(Window.partitionBy("width", "part").orderBy("_key", "n_tokens")) - 1
    rows = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("width")))
    return placed.withColumn("_n", number).select(
        F.col("_key").alias(key), "n_tokens", "width", "part", F.floor(F.col("_n") / rows).cast("bigint").alias("batch"), (F.col("_n") % rows).cast("int").alias("slot")
    )
