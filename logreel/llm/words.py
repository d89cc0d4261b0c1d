"""Hashed words of whole Arrow batches of texts.

Word operators need the words of every text, but only as values to compare.
These helpers find and hash all words of a batch with a few array operations,
on UTF-8 bytes: every separator is an ASCII character, so bytes and code
points give the same words.  A batch is cut into pieces at text borders, which
bounds the memory of a task by ``PIECE_BYTES`` or its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def byte_values(separators: bytes, lower: bool = False) -> np.ndarray:
    """For each byte its value in a word, or 0 for a separator; ``lower`` folds A-Z."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    codes += np.uint64(1)
    codes[list(separators)] = 0
    return codes


WHITE_SPACE = bytes([32, *range(9, 14)])
#: Words parted by white space, as they are.
PLAIN = byte_values(WHITE_SPACE)
#: Runs of ASCII letters in lower case, digits and all characters beyond ASCII.
FOLDED = byte_values(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> _SHIFT)) * _MIX
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> _SHIFT)


@dataclass
class Words:
    """Words of ``rows`` consecutive texts: row of the piece, first byte and hash of each."""

    rows: int
    row: np.ndarray
    at: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    values: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def firsts(self) -> np.ndarray:
        """Index of each row's first word; one more entry closes the last row."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into (first row, end row, bytes, row borders); nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(borders, borders[begin] + limit, "right")) - 1)
        yield begin, end, whole[borders[begin] : borders[end]], borders[begin : end + 1] - borders[begin]
        begin = end


def find_words(data: np.ndarray, borders: np.ndarray, table: np.ndarray) -> Words:
    """All words of a piece of texts, in order."""
    values, rows = table[data], len(borders) - 1
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = borders[:-1][borders[:-1] < len(data)]
    first[heads] = inside[heads]
    at = np.flatnonzero(first)
    if not len(at):
        return Words(rows, at, at, np.zeros(0, np.uint64), data, values)
    gaps = np.diff(np.append(at, len(data)))
    powers = np.full(int(gaps.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    inner = np.arange(at[0], len(data)) - np.repeat(at, gaps)
    hashes = np.add.reduceat(values[at[0] :] * powers[inner], at - at[0])
    return Words(rows, np.searchsorted(borders, at, "right") - 1, at, mix(hashes), data, values)


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = max(0, len(words.hash) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * _BASE + words.hash[j : j + n]
    return mix(out), words.row[:n] == words.row[size - 1 : size - 1 + n]


def chosen_grams(words: Words, size: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of ``span`` words of one text: its first word, the word where its smallest ``size``-gram starts, and that gram's hash.

    Equal runs choose the same gram (the last of equals), so two texts that
    share ``span`` words share a chosen gram at the same place in them.
    """
    hashes, _ = grams(words, size)
    n = len(words.hash) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, where = hashes[:n].copy(), np.zeros(n, np.int64)
    for j in range(1, span - size + 1):
        other = hashes[j : j + n]
        lower = other <= least
        least[lower] = other[lower]
        where[lower] = j
    start = np.flatnonzero(words.row[:n] == words.row[span - 1 :])
    return start, start + where[start], least[start]


def winnow(words: Words, size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Word and hash of each gram that some run of ``span`` words chooses."""
    _, chosen, hashes = chosen_grams(words, size, span)
    chosen, first = np.unique(chosen, return_index=True)
    return chosen, hashes[first]


def around(words: Words, at: np.ndarray, before: int, after: int, missing: int) -> np.ndarray:
    """Hashes of the words from ``before`` words ahead of ``at`` to ``after`` behind it.

    One row for each entry of ``at``; places outside its text hold ``missing``.
    """
    places = at[:, None] + np.arange(-before, after)
    held = np.clip(places, 0, max(0, len(words.hash) - 1))
    out = words.hash[held]
    out[(places != held) | (words.row[held] != words.row[at][:, None])] = missing
    return out


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose rows take ``counts`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def blobs(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as bytes."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.shape[1] * matrix.itemsize
    borders = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(borders), pa.py_buffer(matrix)])


def matrix(column: pa.Array, kind=np.uint64) -> np.ndarray:
    """The reverse of ``blobs``: rows of equal length as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[borders[0] : borders[-1]].view(kind).reshape(len(column), -1)
