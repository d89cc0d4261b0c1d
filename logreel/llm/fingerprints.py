"""Merkle fingerprints of documents.

A text is a tree: sections of paragraphs, paragraphs of pieces of a few words.
Every node's digest covers its children, so equal roots mean equal texts, and
unequal texts differ only along the branches that were edited.  Pieces and
sections end where the text itself says so, which keeps all others unchanged
when words are put in or taken out.

A fingerprint is the root's digest, a colon, and the tree: short digests of the
pieces, with ``.`` after each paragraph and ``/`` after each section.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT = 6


def _pieces(data: bytes) -> list[tuple[bytes, bool]]:
    """Pieces of a text in order, and whether each ends a paragraph."""
    codes = np.frombuffer(data, np.uint8)
    value = np.zeros(len(codes), np.uint8)
    value[3:] = codes[2:-1] * 5 + codes[1:-2] * 3 + codes[:-3]
    ends = np.flatnonzero((codes == 10) | ((codes == 32) & (value % 4 == 0))) + 1
    borders = [0, *ends.tolist()]
    if borders[-1] < len(data):
        borders.append(len(data))
    return [(data[a:b], data[b - 1] == 10) for a, b in zip(borders, borders[1:])]


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text; null counts as empty."""
    digest = lambda x: hashlib.blake2b(x, digest_size=16).digest()
    out, sections, paragraphs, pieces = [], [], [], []
    parts = _pieces((text or "").encode())
    for i, (piece, ends) in enumerate(parts):
        leaf = digest(piece)
        pieces.append(leaf)
        out.append(leaf.hex()[:SHORT])
        last = i + 1 == len(parts)
        if ends or last:
            paragraphs.append(digest(b"".join(pieces)))
            pieces = []
            out.append(".")
            if last or paragraphs[-1][0] % 4 == 0:
                sections.append(digest(b"".join(paragraphs)))
                paragraphs = []
                out.append("/")
    return hashlib.sha256(b"".join(sections)).hexdigest() + ":" + "".join(out)


def likeness(a: str, b: str) -> float:
    """Share of pieces that two fingerprints have in common, from 0 to 1."""
    root_a, tree_a = a.split(":")
    root_b, tree_b = b.split(":")
    if root_a == root_b:
        return 1.0
    pieces = [re.findall(f"[0-9a-f]{{{SHORT}}}", t) for t in (tree_a, tree_b)]
    total = sum(map(len, pieces))
    common = sum((Counter(pieces[0]) & Counter(pieces[1])).values())
    return min(2 * common / total, 1.0) if total else 0.0


def edited_branches(a: str, b: str) -> list[tuple[int, int]]:
    """Sections and paragraphs of ``a`` (numbers from 0) that ``b`` does not have."""
    if a.split(":")[0] == b.split(":")[0]:
        return []
    sections = lambda f: f.split(":")[1].split("/")[:-1]
    others = sections(b)
    known = Counter(p for s in others for p in s.split(".")[:-1])
    return [(i, j) for i, s in enumerate(sections(a)) if s not in others for j, p in enumerate(s.split(".")[:-1]) if not known[p]]


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def _compare(batches):
    """Fingerprint sorted texts; each is compared with the row after it."""
    before = None
    for batch in batches:
        for bucket, guest, key, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "guest", "key", "text"))):
            text = text or ""
            mark = fingerprint(text)
            if before and before[0] == bucket and not before[1]:
                _, _, last, own, own_mark = before
                changed = edited(own, text)
                changed_mark = fingerprint(changed)
                yield last, len(own), hashlib.sha256(changed.encode()).hexdigest(), own_mark, changed_mark, likeness(own_mark, changed_mark), likeness(own_mark, mark)
            before = (bucket, guest, key, text, mark)


_SCHEMA = pa.schema([("key", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare_batches(batches):
    rows = []
    for row in _compare(batches):
        rows.append(row)
        if len(rows) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", draws: int = 16) -> DataFrame:
    """Fingerprint every text, an edited form of it and the next text in descending order of ``key``.

    The edited form ends with the start of the next text; after the last
    document comes the first.  Texts are sorted in one range per shuffle
    partition.  Each range begins with a sampled document, which is also sent
    to the range before it, so every document meets its successor and each
    text is shuffled once.  Null texts count as empty.  ``key`` is an integer
    column without repeats.  Other columns are ignored.
    """
    spark = docs.sparkSession
    keys = docs.select(F.col(key).cast("bigint").alias("key"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r.key for r in keys.orderBy(F.xxhash64("key"), "key").limit(draws * ranges).collect())
    highest = keys.agg(F.max("key")).first()[0]
    heads = sorted({*sample[draws - 1 :: draws], *([] if highest is None else [highest])})

    @F.pandas_udf("array<int>")
    def buckets(key):
        own = np.searchsorted(heads, key)
        is_head = np.array(heads)[np.minimum(own, len(heads) - 1)] == key
        return key.__class__([[int(b), int((b + 1) % len(heads))] if h else [int(b)] for b, h in zip(own, is_head)])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    dealt = rows.select("key", "text", F.posexplode(buckets("key")).alias("guest", "bucket"))
    ordered = dealt.repartitionById(max(1, len(heads)), F.col("bucket")).sortWithinPartitions("bucket", "guest", F.desc("key"))
    return ordered.mapInArrow(_compare_batches, "key bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("key", key)
