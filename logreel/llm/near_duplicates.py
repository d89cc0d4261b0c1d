"""Join documents whose five-word shingles are alike, with a MinHash forest.

Each text gets ``TREES`` MinHash signatures of ``DEPTH`` values, seen as paths
in as many prefix tries.  Two texts are compared if their paths share a prefix
in any trie.  The prefix is shortened from the whole path until texts exactly
at the wanted similarity are compared with the target recall; texts in one
trie node are linked to the node's smallest document only, so a node with many
texts costs one link for each.  Texts that hang together by such links are
then compared with each other by their real shingles, in blocks of bounded
size, so no link depends on which text a node was linked to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.llm import words as W
from logreel.llm.components import components
from logreel.plans.bounded import materialize

SHINGLE = 5
TREES = 16
DEPTH = 12
BLOCK_ROWS = 256
_COLUMNS = 4096


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest shared prefix at which texts of this similarity meet with this probability."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _shingles(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of a piece and their rows; a shorter text is one shingle."""
    hashes, whole = W.grams(found, SHINGLE)
    rows, counts, firsts = found.row[: len(hashes)][whole], found.counts(), found.firsts()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    extra = np.array([int(np.bitwise_xor.reduce(W.mix(found.hash[firsts[r] : firsts[r + 1]] + np.arange(counts[r], dtype=np.uint64)))) for r in short], np.uint64)
    rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes[whole], extra])
    order = np.argsort(rows, kind="stable") if len(short) else slice(None)
    return rows[order], hashes[order]


def _sign(key: str, text: str, length: int):
    """A function of Arrow batches: the trie nodes of each text with words."""
    draws = np.random.default_rng(7).integers(1, 1 << 63, TREES * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in batches:
            for begin, end, data, borders in W.pieces(batch.column(text)):
                rows, hashes = _shingles(W.find_words(data, borders, W.PLAIN))
                held, first = np.unique(rows, return_index=True)
                if not len(held):
                    continue
                nodes = np.zeros((len(held), TREES), np.uint64)
                for i, draw in enumerate(draws):
                    least = np.minimum.reduceat((hashes ^ (hashes >> np.uint64(29))) * draw, first)
                    nodes[:, i // length] = W.mix(nodes[:, i // length] + least)
                nodes += np.arange(TREES, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(begin, end - begin).take(pa.array(held)), W.lists(pa.array(nodes.ravel().view(np.int64)), np.full(len(held), TREES))],
                    ["id", "nodes"],
                )

    return sign


def _compare(similarity: float):
    """A function of one block pair: links of each text and the smallest text it hangs together with."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, side, own = (table.column(c).to_numpy() for c in ("id", "side", "own"))
        n, found = len(ids), []
        start = 0
        for chunk in table.column("text").chunks:
            for begin, end, data, borders in W.pieces(chunk):
                rows, hashes = _shingles(W.find_words(data, borders, W.PLAIN))
                found.append((rows + start + begin, hashes))
            start += len(chunk)
        rows, hashes = (np.concatenate(x) for x in zip(*found))
        values, column = np.unique(hashes, return_inverse=True)
        cells = np.unique(column * n + rows)
        column, rows = cells // n, cells % n
        sizes = np.bincount(rows, minlength=n)
        shared = np.bincount(column, minlength=len(values)) > 1
        kept = shared[column]
        column, rows = (np.cumsum(shared) - 1)[column[kept]], rows[kept]
        both = np.zeros((n, n), np.float32)
        for low in range(0, int(shared.sum()), _COLUMNS):
            part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
            held = np.zeros((n, _COLUMNS), np.float32)
            held[rows[part], column[part] - low] = 1
            both += held @ held.T
        linked = both >= similarity * (sizes[:, None] + sizes - both) - 1e-4
        linked &= own | (side[:, None] != side)
        np.fill_diagonal(linked, False)
        root = np.arange(n)
        while True:
            least = np.minimum(root, np.where(linked, root, n).min(1, initial=n))
            least = least[least]
            if (least == root).all():
                break
            root = least
        return pa.table({"id": ids, "root": ids[root], "links": linked.sum(1).astype(np.int64)})

    return compare


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Group documents whose sets of five-word shingles have this Jaccard similarity.

    Returns one row per document: ``key`` (an integer column), ``class_id``
    (smallest document it hangs together with by links), ``n_links`` (other
    different texts it is linked with) and ``n_copies`` (documents with this
    very text).  Words are parted by white space.  A text of fewer than five
    words is one shingle; null, empty and blank texts have none and are each a
    class of their own.  Other columns are ignored.
    """
    length = prefix_length(similarity, recall)
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    marks = materialize(texts.select("id", F.when(F.length(F.trim(F.translate("text", "\t\n\x0b\x0c\r", "     "))) > 0, F.unhex(F.md5("text"))).alias("mark")))
    groups = marks.where("mark IS NOT NULL").groupBy("mark").agg(F.min("id").alias("first"), F.count("*").alias("n_copies"))
    copies = materialize(marks.join(groups, "mark", "left").select("id", F.coalesce("first", "id").alias("first"), F.coalesce("n_copies", F.lit(1)).cast("bigint").alias("n_copies")))

    signed = texts.mapInArrow(_sign("id", "text", length), "id bigint, nodes array<bigint>")
    firsts = copies.where("id = first").select("id")
    nodes = materialize(signed.join(firsts, "id").select("id", F.explode("nodes").alias("node")))
    hubs = nodes.groupBy("node").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    together = components(nodes.join(hubs, "node").select(F.col("id").alias("u"), F.col("hub").alias("v")))

    members = together.select(F.col("u").alias("id"), F.col("v").alias("part")).union(together.select(F.col("v").alias("id"), F.col("v").alias("part")).distinct())
    sizes = together.groupBy(F.col("v").alias("part")).agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).cast("int").alias("blocks"))
    placed = members.join(sizes, "part").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("low"), F.greatest("block", o).alias("high"))))
    blocks = texts.join(placed, "id").select("id", "text", "part", "block", pair.alias("pair")).select(
        "id", "text", "part", "pair", (F.col("block") == F.col("pair.low")).alias("side"), (F.col("pair.low") == F.col("pair.high")).alias("own")
    )
    compared = materialize(blocks.groupBy("part", "pair").applyInArrow(_compare(similarity), "id bigint, root bigint, links bigint"))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("id").alias("u"), F.col("root").alias("v")))
    return (
        copies.join(links.select(F.col("id").alias("first"), "links"), "first", "left")
        .join(classes.select(F.col("u").alias("first"), "v"), "first", "left")
        .select(F.col("id").alias(key), F.coalesce("v", "first").alias("class_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), "n_copies")
    )
