"""Remove word sequences that occur earlier in the corpus.

The suffixes of all texts, cut off after ``WINDOW`` words, form a suffix tree
whose nodes at full depth are the repeated windows.  The tree is never built
whole.  A suffix belongs to the group of the smallest ``PREFIX``-word sequence
within its window, so equal suffixes meet; sequences that occur only once are
left out at once, and suffixes around one sequence travel as one row.  Groups
are read in order and gathered into subtrees of bounded size.  A subtree is
kept as its sorted suffixes: neighbours with equal words are one deep node.

A sequence with more than ``HEAVY`` occurrences could make a group of any
size.  There, equal surroundings are first reduced to their first occurrence,
and the prefix is then lengthened to the whole window, where a group has a
single node and a plain aggregate finds its first occurrence.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.llm import words as W
from logreel.plans.bounded import materialize

WINDOW = 20
PREFIX = 6
HEAVY = 2_000
SUBTREE_ROWS = 20_000


def _anchors(batches):
    """Chosen sequences of each text: hash, document and word."""
    for batch in batches:
        for begin, end, data, borders in W.pieces(batch.column("text")):
            found = W.find_words(data, borders, W.PLAIN)
            at, hashes = W.winnow(found, PREFIX, WINDOW)
            row = found.row[at]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(row + begin)), pa.array((at - found.firsts()[row]).astype(np.int32))], ["gram", "id", "at"])


def _surroundings(batches):
    """For each marked sequence the windows that chose it, as one run of words."""
    for batch in batches:
        for begin, end, data, borders in W.pieces(batch.column("text")):
            found = W.find_words(data, borders, W.PLAIN)
            firsts = found.firsts()
            marks = batch.column("marks").slice(begin, end - begin)
            marked = np.repeat(firsts[:-1], marks.value_lengths().to_numpy()) + marks.flatten().to_numpy()
            start, chosen, hashes = W.chosen_grams(found, PREFIX, WINDOW)
            held = np.isin(chosen, marked)
            start, chosen, hashes = start[held], chosen[held], hashes[held]
            if not len(start):
                continue
            new = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (start[1:] != start[:-1] + 1)))
            n = np.diff(np.append(new, len(start)))
            first, hashes, sizes = start[new], hashes[new], n + WINDOW - 1
            ends = np.cumsum(sizes)
            flat = found.hash[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)].astype(np.uint32)
            words = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(flat)])
            row = found.row[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(row + begin)), pa.array((first - firsts[row]).astype(np.int32)), pa.array(n.astype(np.int32)), words],
                ["gram", "id", "at", "n", "words"],
            )


def _suffixes(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of a table of surroundings: its row, its number there and its words."""
    n, words = table.column("n").to_numpy(), table.column("words")
    if isinstance(words, pa.ChunkedArray):
        words = words.combine_chunks()
    borders = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words)] // 4
    row = np.repeat(np.arange(len(n)), n)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return row, inner, np.frombuffer(words.buffers()[2], np.uint32)[(borders[row] + inner)[:, None] + np.arange(WINDOW)]


def _windows(batches):
    """Each window of the surroundings with a hash of all its words."""
    for batch in batches:
        if batch.num_rows:
            row, inner, suffixes = _suffixes(batch)
            hashes = np.zeros(len(row), np.uint64)
            for word in suffixes.T:
                hashes = W.mix(hashes + word)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(row)), pa.array((batch.column("at").to_numpy()[row] + inner).astype(np.int32))], ["node", "id", "at"]
            )


def _repeats(table: pa.Table) -> pa.RecordBatch:
    """One subtree: which suffixes of each row are not the first of their deep node, as bits."""
    ids, at = table.column("id").to_numpy(), table.column("at").to_numpy()
    row, inner, suffixes = _suffixes(table)
    place = np.lexsort((at[row] + inner, ids[row]))
    order = place[np.argsort(np.ascontiguousarray(suffixes[place]).view(f"V{4 * WINDOW}").ravel(), kind="stable")]
    same = np.append(False, (suffixes[order[1:]] == suffixes[order[:-1]]).all(1))
    bits = np.zeros(len(ids), np.int64)
    later = order[same]
    np.bitwise_or.at(bits, row[later], np.int64(1) << inner[later])
    kept = np.flatnonzero(bits)
    return pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(at[kept]), pa.array(bits[kept])], ["id", "at", "bits"])


def _subtrees(batches):
    """Gather sorted groups into subtrees of about SUBTREE_ROWS rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SUBTREE_ROWS:
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))
            if cut:
                yield _repeats(table.slice(0, cut).combine_chunks())
                held = table.slice(cut).combine_chunks().to_batches()
    if held and sum(b.num_rows for b in held):
        yield _repeats(pa.Table.from_batches(held).combine_chunks())


def _rest(batches):
    """Each text without its repeated words."""
    for batch in batches:
        rows = []
        for text, marks in zip(batch.column("text"), batch.column("repeats")):
            words = (text.as_py() or "").encode().split()
            covered = np.zeros(len(words) + 1, np.int64)
            if marks.is_valid and len(marks.values):
                at, bits = marks.values.field("at").to_numpy(), marks.values.field("bits").to_numpy()
                start = np.concatenate([at[(bits >> i) & 1 == 1] + i for i in range(WINDOW)])
                np.add.at(covered, start, 1)
                np.add.at(covered, start + WINDOW, -1)
            gone = np.cumsum(covered)[:-1] > 0
            rest = b" ".join([w for w, g in zip(words, gone) if not g] if gone.any() else words)
            rows.append((len(words), int(gone.sum()), rest.decode()))
        n, removed, rest = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(rest, pa.string())], ["id", "n_words", "n_removed", "rest"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a window of WINDOW words that also starts earlier.

    Earlier means in a document with a smaller ``key`` (an integer column), or
    before it in the same one; windows are judged on the texts as given.
    Returns ``key``, ``n_words``, ``n_removed`` and ``rest`` (kept words joined
    by one space).  Words are parted by white space.  Null and empty texts have
    no words; texts shorter than a window lose none.  Other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    anchors = texts.mapInArrow(_anchors, "gram bigint, id bigint, at int")
    repeated = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram", (F.col("n") > HEAVY).alias("heavy"))
    marks = materialize(anchors.join(repeated, "gram").groupBy("id", "heavy").agg(F.collect_list("at").alias("marks")))

    around = lambda heavy: texts.join(marks.where(F.col("heavy") == heavy).drop("heavy"), "id").mapInArrow(_surroundings, "gram bigint, id bigint, at int, n int, words binary")
    found = around(False).repartition("gram").sortWithinPartitions("gram").mapInArrow(_subtrees, "id bigint, at int, bits bigint")

    here, first = F.struct("id", "at"), F.col("first")
    heavy = around(True)
    different = heavy.groupBy("words", "n").agg(F.min(here).alias("first"))
    copies = heavy.join(different.drop("n"), "words").where(here != first).select("id", "at", (F.expr("shiftleft(1L, n)") - 1).alias("bits"))
    windows = different.select("first.*", "n", "words").mapInArrow(_windows, "node bigint, id bigint, at int")
    nodes = windows.groupBy("node").agg(F.min(here).alias("first"))
    later = windows.join(nodes, "node").where(here != first).select("id", "at", F.lit(1).cast("bigint").alias("bits"))
    repeats = found.union(copies).union(later).groupBy("id").agg(F.collect_list(F.struct("at", "bits")).alias("repeats"))
    return texts.join(repeats, "id", "left").mapInArrow(_rest, "id bigint, n_words bigint, n_removed bigint, rest string").withColumnRenamed("id", key)
