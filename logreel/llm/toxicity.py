"""Classifier chain for toxicity categories.

One linear model per category, in a fixed order.  Each model also sees the
probabilities that the earlier ones give.  For training, those probabilities
come from models that did not see the row (out-of-fold predictions), so a later
model learns how far an earlier one can be trusted on new text.

Features are whole words and word beginnings that the labels tell apart, plus
a few shares of character kinds.  They are found for whole texts.  The models
are fitted on at most ``max_labelled`` labelled documents; which ones is
decided by a hash of the key, so the same table gives the same models.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logreel.llm import words as W

MAX_LABELLED = 12_000
FEATURES = 384
FOLDS = 4
BEGINNINGS = (4, 6)
_UPPER = np.zeros(256)
_UPPER[65:91] = 1
_OTHER = (W.FOLDED == 0).astype(np.float64)
_OTHER[list(W.WHITE_SPACE)] = 0


@dataclass
class Chain:
    """Fitted models: chosen text features and, per category, weights over features, shares, earlier categories and 1."""

    categories: list[str]
    features: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        out = np.zeros((len(inputs), 0))
        for w in self.weights:
            out = np.hstack([out, _sigmoid(np.hstack([inputs, out, np.ones((len(inputs), 1))]) @ w)[:, None]])
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _text_features(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and every word beginning."""
    rows, hashes = [found.row], [found.hash]
    if len(found.at):
        start, inside, h = found.at, np.ones(len(found.at), bool), np.zeros(len(found.at), np.uint64)
        for j in range(max(BEGINNINGS)):
            place = np.minimum(start + j, len(found.values) - 1)
            value = found.values[place]
            inside = inside & (value != 0) & (start + j < len(found.values))
            h = h * np.uint64(0x100000001B3) + value
            if j + 1 in BEGINNINGS:
                rows.append(found.row[inside])
                hashes.append(W.mix(h[inside] + np.uint64(j)))
    return np.concatenate(rows), np.concatenate(hashes)


def _shares(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Per text: share of upper-case letters, share of symbols, and whether it is short."""
    size = np.diff(borders)
    out = np.zeros((len(size), 3))
    for i, kind in enumerate((_UPPER, _OTHER)):
        total = np.concatenate([[0], np.cumsum(kind[data])])
        out[:, i] = (total[borders[1:]] - total[borders[:-1]]) / np.maximum(size, 1)
    out[:, 2] = 1 / np.sqrt(1 + size)
    return out * [4, 4, 4]


def _inputs(data: np.ndarray, borders: np.ndarray, features: np.ndarray) -> np.ndarray:
    found = W.find_words(data, borders, W.FOLDED)
    rows, hashes = _text_features(found)
    place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    held = features[place] == hashes
    out = np.zeros((len(borders) - 1, len(features)))
    out[rows[held], place[held]] = 1
    return np.hstack([out, _shares(data, borders)])


def _fit_one(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6).astype(np.float32)[:, None]).T @ x + np.diag(penalty), x.T @ (y - p).astype(np.float32) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_chain(inputs: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """Fit the models in order; ``folds`` numbers each row's fold."""
    weights, seen = [], inputs
    for y in labels.T.astype(float):
        weights.append(_fit_one(seen, y))
        unseen = np.zeros(len(y))
        for fold in np.unique(folds):
            held = folds == fold
            rest = ~held if (~held).any() else held
            unseen[held] = _sigmoid(np.hstack([seen[held], np.ones((held.sum(), 1))]) @ _fit_one(seen[rest], y[rest]))
        seen = np.hstack([seen, unseen[:, None]])
    return weights


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], key: str = "doc_id", text: str = "text", max_labelled: int = MAX_LABELLED) -> Chain:
    """Fit a chain on labelled documents; ``categories`` gives each category's label as a condition on ``labels``.

    Rows where a label is null are left out.  With no labelled document the
    chain has no text feature and gives every text a probability of one half.
    """
    names = list(categories)
    rows = labels.select(F.col(key).alias("_key"), *[c.cast("boolean").alias(f"_{i}") for i, c in enumerate(categories.values())]).dropna()
    sample = rows.orderBy(F.xxhash64("_key"), "_key").limit(max_labelled)
    labelled = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key").withColumn("_fold", F.pmod(F.xxhash64("_key", F.lit(3)), F.lit(FOLDS)).cast("int"))
    flags = [f"_{i}" for i in range(len(names))]

    def count(batches):
        for batch in batches:
            y = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in flags]).astype(np.int64)
            for begin, end, data, borders in W.pieces(batch.column("_text")):
                found, row = _distinct(*_text_features(W.find_words(data, borders, W.FOLDED)))
                if len(found):
                    values, at = np.unique(found, return_inverse=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(np.bincount(at)), *[pa.array(np.bincount(at, y[begin:end, i][row], len(values)).astype(np.int64)) for i in range(len(flags))]], ["f", "n", *flags])

    totals = labelled.agg(F.count("*").alias("n"), *[F.sum(F.col(f).cast("bigint")).alias(f) for f in flags]).first()
    if not totals["n"]:
        return Chain(names, np.zeros(1, np.uint64), [np.zeros(5 + i) for i in range(len(names))])
    counted = labelled.mapInArrow(count, "f bigint, n bigint, " + ", ".join(f"{f} bigint" for f in flags)).groupBy("f").agg(F.sum("n").alias("n"), *[F.sum(f).alias(f) for f in flags]).where("n >= 3")
    chosen: set[int] = set()
    for f in flags:
        base = totals[f] / totals["n"]
        term = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (F.col("n") * share))).otherwise(0.0)
        gain = term(F.col(f), max(base, 1e-9)) + term(F.col("n") - F.col(f), max(1 - base, 1e-9))
        chosen |= {r[0] for r in counted.orderBy(gain.desc(), "f").limit(FEATURES // len(flags)).select("f").collect()}
    features = np.sort(np.array(sorted(chosen) or [0], np.int64).view(np.uint64))

    def describe(batches):
        for batch in batches:
            for begin, end, data, borders in W.pieces(batch.column("_text")):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([W.blobs(_inputs(data, borders, features).astype(np.float16)), part.column("_fold"), *[part.column(f) for f in flags]], ["x", "fold", *flags])

    table = labelled.mapInArrow(describe, "x binary, fold int, " + ", ".join(f"{f} boolean" for f in flags)).toArrow()
    inputs = W.matrix(table.column("x"), np.float16).astype(np.float32)
    y = np.column_stack([table.column(f).to_numpy() for f in flags])
    return Chain(names, features, fit_chain(inputs, y, table.column("fold").to_numpy()))


def _distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per row."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], rows[new]


def score(docs: DataFrame, chain: Chain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of each category for every document: ``key`` and ``p_<category>``.

    Null and empty texts have no features and get the probabilities of such a
    text.  Other columns are ignored.
    """
    names = [f"p_{c}" for c in chain.categories]
    kind = dict(docs.dtypes)[key]

    def rate(batches):
        for batch in batches:
            for begin, end, data, borders in W.pieces(batch.column(text)):
                p = chain.probabilities(_inputs(data, borders, chain.features))
                yield pa.RecordBatch.from_arrays([batch.column(key).slice(begin, end - begin), *map(pa.array, p.T.copy())], ["_key", *names])

    return docs.select(key, text).mapInArrow(rate, f"_key {kind}, " + ", ".join(f"{n} double" for n in names)).withColumnRenamed("_key", key)


def without(docs: DataFrame, chain: Chain, category: str, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose probability of ``category`` is below ``threshold``."""
    at = chain.categories.index(category)

    def keep(batches):
        for batch in batches:
            for begin, end, data, borders in W.pieces(batch.column(text)):
                p = chain.probabilities(_inputs(data, borders, chain.features))[:, at]
                yield batch.slice(begin, end - begin).filter(pa.array(p < threshold))

    return docs.mapInArrow(keep, docs.schema)
