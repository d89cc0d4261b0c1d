"""Find benchmark passages in documents by winnowed fingerprints.

Of every run of ten words the smallest five-word hash is a fingerprint, in
documents and benchmark items alike.  Two texts that share ten words therefore
share a fingerprint at the same place in them.  Fingerprints are joined, and
each match is extended over the words around it to the whole ten-word windows
that really occur.  A benchmark item shorter than a window is one window of
its own and is found by the hash of all its words.

Before the join, fingerprints that no item can have are dropped with a bitmap
of ``BITMAP_BITS`` bits, which has the same size for any benchmark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.llm import words as W
from logreel.plans.bounded import materialize

WINDOW = 10
GRAM = 5
BITMAP_BITS = 1 << 24
_REACH = WINDOW - GRAM


def _fingerprints(found: W.Words, short_sizes: list[int], short_only_whole: bool):
    """Fingerprints of a piece: word index, hash, words around it and window size."""
    at, hashes = W.winnow(found, GRAM, WINDOW)
    yield at, hashes, WINDOW
    counts = found.counts()
    for size in short_sizes:
        hashes, whole = W.grams(found, size)
        if short_only_whole:
            whole = whole & (counts[found.row[: len(whole)]] == size)
        at = np.flatnonzero(whole)
        yield at, hashes[at] + np.uint64(size), size


def _context(found: W.Words, at: np.ndarray, size: int, missing: int) -> np.ndarray:
    if size == WINDOW:
        return W.around(found, at, _REACH, GRAM + _REACH, missing)
    out = np.zeros((len(at), GRAM + 2 * _REACH), np.uint64)
    out[:, :size] = found.hash[at[:, None] + np.arange(size)]
    return out


def _scan(key: str, text: str, kind: str, short_sizes: list[int], bitmap: np.ndarray | None):
    """A function of Arrow batches: each text's word count and its fingerprints."""
    item = bitmap is None

    def scan(batches):
        for batch in batches:
            for begin, end, data, borders in W.pieces(batch.column(text)):
                found = W.find_words(data, borders, W.FOLDED)
                firsts = found.firsts()
                rows, parts = [], []
                for at, hashes, size in _fingerprints(found, short_sizes, item):
                    if not item:
                        held = hashes % np.uint64(BITMAP_BITS)
                        kept = (bitmap[held >> np.uint64(6)] >> (held & np.uint64(63))) & np.uint64(1) == 1
                        at, hashes = at[kept], hashes[kept]
                    row = found.row[at]
                    rows.append(row)
                    parts.append((hashes.view(np.int64), (at - firsts[row]).astype(np.int32), np.full(len(at), size, np.int32), _context(found, at, size, 1 + item)))
                row = np.concatenate(rows)
                order = np.argsort(row, kind="stable")
                gram, place, size, context = (np.concatenate(x)[order] for x in zip(*parts))
                prints = pa.StructArray.from_arrays([pa.array(gram), pa.array(place), pa.array(size), W.blobs(context)], ["gram", "place", "size", "context"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(begin, end - begin), pa.array(found.counts().astype(np.int64)), W.lists(prints, np.bincount(row, minlength=end - begin))],
                    ["_key", "n_words", "prints"],
                )

    return scan, f"_key {kind}, n_words bigint, prints array<struct<gram: bigint, place: int, size: int, context: binary>>"


def _extend(kind_doc: str, kind_item: str):
    """A function of joined fingerprints: the windows that occur around each."""

    def extend(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            same = W.matrix(batch.column("context")) == W.matrix(batch.column("item_context"))
            size, place = batch.column("size").to_numpy(), batch.column("place").to_numpy()
            doc, item = batch.column("_doc"), batch.column("_item")
            for shift in range(_REACH + 1):
                hit = np.flatnonzero(same[:, shift : shift + WINDOW].all(1) & ((size == WINDOW) | (shift == 0)))
                start = place[hit] + np.where(size[hit] == WINDOW, shift - _REACH, 0)
                yield pa.RecordBatch.from_arrays([doc.take(pa.array(hit)), item.take(pa.array(hit)), pa.array(start.astype(np.int32)), pa.array(size[hit])], ["_doc", "_item", "start", "size"])

    return extend, f"_doc {kind_doc}, _item {kind_item}, start int, size int"


def _bitmap(prints: DataFrame) -> np.ndarray:
    """Which remainders the items' fingerprints leave: at most BITMAP_BITS / 64 rows are collected."""
    low = F.col("gram").bitwiseAND(F.lit(BITMAP_BITS - 1))
    cells = prints.select(
        F.shiftright(low, 6).alias("cell"), F.expr(f"shiftleft(1L, int(gram & {min(63, BITMAP_BITS - 1)}L))").alias("bit")
    ).groupBy("cell").agg(F.bit_or("bit").alias("bits"))
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    for row in cells.collect():
        out[row.cell] = row.bits
    return out.view(np.uint64)


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Which words of each document lie in windows of benchmark items, and of which items.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words in
    any occurring window) and ``items`` (sorted ids of items with occurring
    windows).  Null and empty texts have no words and no hits; items without
    words are never found; repeated items count under each of their ids, and
    an item with a null id marks words but is not listed.  Other columns of
    either table are ignored.  An empty table on either side gives no hits.
    """
    types = dict(items.dtypes)
    bench = items.select(item_id, text)
    scan, schema = _scan(item_id, text, types[item_id], list(range(1, WINDOW)), None)
    item_prints = materialize(
        bench.mapInArrow(scan, schema).select(F.col("_key").alias("_item"), F.inline("prints"))
        .select("_item", F.col("gram"), F.col("size").alias("_size"), F.col("context").alias("item_context")).distinct()
    )
    short = sorted(r[0] for r in item_prints.where(F.col("_size") < WINDOW).select("_size").distinct().collect())
    kind = dict(docs.dtypes)[doc_id]
    scan, schema = _scan(doc_id, text, kind, short, _bitmap(item_prints))
    scanned = materialize(docs.select(doc_id, text).mapInArrow(scan, schema))
    matched = (
        scanned.select(F.col("_key").alias("_doc"), F.inline("prints"))
        .join(item_prints, "gram").where(F.col("size") == F.col("_size"))
        .select("_doc", "_item", "place", "size", "context", "item_context")
    )
    extend, schema = _extend(kind, types[item_id])
    windows = matched.mapInArrow(extend, schema)
    spans = F.collect_set(F.struct("start", "size"))
    hits = windows.groupBy("_doc").agg(spans.alias("_spans"), F.sort_array(F.collect_set("_item")).alias("_items"))
    covered = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))
    return scanned.join(hits, F.col("_key") == F.col("_doc"), "left").select(
        F.col("_key").alias(doc_id),
        "n_words",
        F.coalesce(F.size(covered), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("_items", F.array().cast(f"array<{types[item_id]}>")).alias("items"),
    )
