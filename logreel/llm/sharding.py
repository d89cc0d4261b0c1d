"""Deal documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, then by key, so equal texts are
neighbours.  A sample, in which a document's chance grows with its size, gives
quantile boundaries that cut this order into ranges.  Ranges that turn out
overfull are divided again by samples of their own, which may cut a group of
equal texts.  The ranges' exact sizes then place every document on the line of
all bytes, and equal stretches of that line are the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logreel.plans.bounded import materialize

RANGES = 256
DRAWS = 32
TOLERANCE = 0.005

Bounds = list[tuple[int, int]]


def _ranges(bounds: Bounds):
    """A function of Arrow batches that numbers each row's range."""
    hashes, keys = (np.array([b[i] for b in bounds], np.int64) for i in (0, 1))

    def place(batches):
        for batch in batches:
            h, k = batch.column("hash").to_numpy(), batch.column("key").to_numpy()
            at = np.searchsorted(hashes, h, "left")
            last = np.searchsorted(hashes, h, "right")
            for i in np.unique(at[last > at]):
                rows = np.flatnonzero((at == i) & (last > i))
                at[rows] += np.searchsorted(keys[i : last[rows[0]]], k[rows], "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.astype(np.int32))], [*batch.schema.names, "range"])

    return place


def _splitters(rows: DataFrame, size: int, pieces: int, whole_groups: bool) -> Bounds:
    """Size-weighted quantiles of ``rows``, whose sizes add up to ``size``, from about ``DRAWS * pieces`` rows."""
    draws = DRAWS * pieces
    chance = F.col("size") * (draws / max(1, size))
    drawn = rows.where(F.pmod(F.xxhash64("key", F.lit(5)), F.lit(1 << 30)) / (1 << 30) < chance)
    sample = sorted((r.hash, r.key, max(1.0, r.chance)) for r in drawn.select("hash", "key", chance.alias("chance")).collect())
    if not sample:
        return []
    line = np.cumsum([s[2] for s in sample])
    at = np.searchsorted(line, line[-1] * np.arange(1, pieces) / pieces)
    return sorted({(sample[i][0], -(1 << 63) if whole_groups else sample[i][1]) for i in at})


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a shard and a place in it.

    Returns ``key`` (an integer column), ``size`` (UTF-8 bytes of the text and
    one more), ``text_crc32``, ``shard`` from 0 and ``slot`` (without gaps from
    0 in each shard).  Shards differ by little more than the largest document
    or ``TOLERANCE`` of a shard, within which equal texts stay together.  Null
    texts count as empty.  Fewer documents than shards leave shards empty.
    Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(F.col(key).cast("bigint").alias("key"), (F.octet_length(body) + 1).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("hash")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    schema = "key bigint, size bigint, text_crc32 bigint, hash bigint, range int"
    bounds = _splitters(rows, total, RANGES, True)
    while True:
        placed = rows.mapInArrow(_ranges(bounds), schema)
        held = {r["range"]: (r.bytes, r.n) for r in placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
        full = {i: b for i, (b, n) in held.items() if b > 4 * total / RANGES and n > 1}
        more = {b for i, size in full.items() for b in _splitters(placed.where(F.col("range") == i), size, 1 + size * RANGES // total, False)}
        if not more - set(bounds):
            break
        bounds = sorted({*bounds, *more})
    before, starts = (0, 0), []
    for i in range(len(bounds) + 1):
        starts.append((i, *before))
        before = tuple(a + b for a, b in zip(before, held.get(i, (0, 0))))
    first = F.broadcast(docs.sparkSession.createDataFrame(starts, "range int, bytes_before bigint, rows_before bigint"))

    inside = Window.partitionBy("range").orderBy("hash", "key", "size")
    group = Window.partitionBy("range", "hash")
    start = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    lined = placed.join(first, "range").select("key", "size", "text_crc32", "range", "hash", F.coalesce(start, "bytes_before").alias("start"), (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"))
    together = F.when(F.sum("size").over(group) <= TOLERANCE * total / shards, F.min("start").over(group)).otherwise(F.col("start"))
    dealt = materialize(lined.select("key", "size", "text_crc32", "place", F.floor(together * shards / total).cast("int").alias("shard")))
    opening = F.broadcast(dealt.groupBy("shard").agg(F.min("place").alias("opening")))
    return dealt.join(opening, "shard").select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("place") - F.col("opening")).alias("slot"))
