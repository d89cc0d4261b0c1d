"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ORDER bytes, counted over all
labelled texts.  A byte costs what its longest known context gives it; where
that context has never met the byte, an escape is paid and the next shorter one
is asked, down to equal chances for all bytes.  Shorter contexts do not leave out
the bytes that longer ones have ruled out.  The counts are frozen after
training, so a byte's cost only depends on the bytes before it, and costs of all
known sequences are worked out once.  The language in which a text has the
shortest code wins.

A tree keeps the sequences that are frequent in its language; what is cut off
adds to the chance of an escape.  The trees together never hold more than CELLS
numbers, whatever the size of the corpus or the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.llm import words as W
from logreel.plans.bounded import materialize

ORDER = 4
CELLS = 1 << 24
#: Prediction for texts without a letter, and where no language is known.
UNKNOWN = "und"
#: Sequences that a task counts before it hands on its counts.
HELD = 1 << 21
SLICE = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Level:
    """Code lengths in bits, per language, of known sequences of one length and of escapes from their contexts."""

    sequences: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class Model:
    """Languages by name, and a level for each context length from 0 to the longest that is frequent enough."""

    languages: list[str]
    levels: list[Level]

    def cost(self, sequences: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits for the last byte of each sequence of ``order`` + 1 bytes, one column per language."""
        if order < 0:
            return np.full((len(sequences), len(self.languages)), 8, np.float32)
        shorter = np.uint64((1 << (8 * order)) - 1)
        if order >= len(self.levels):
            return self.cost(sequences & shorter, order - 1)
        level = self.levels[order]
        place, known = _find(level.sequences, sequences)
        out = level.costs[place]
        rest = np.flatnonzero(~known)
        if len(rest):
            new = sequences[rest]
            place, known = _find(level.contexts, new >> np.uint64(8))
            out[rest] = level.escapes[place] * known[:, None] + self.cost(new & shorter, order - 1)
        return out


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def _sequences(data: np.ndarray, borders: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of some texts, its row and the number that the last ORDER + 1 bytes form; line ends precede a text."""
    data = _LOWER[data]
    for begin in range(0, len(data), SLICE):
        at = np.arange(begin, min(begin + SLICE, len(data)))
        row = np.searchsorted(borders, at, "right") - 1
        inner = at - borders[row]
        out = np.zeros(len(at), np.uint64)
        for back in range(ORDER, -1, -1):
            byte = np.where(inner >= back, data[at - np.minimum(inner, back)], np.uint8(10))
            out = (out << np.uint64(8)) | byte
        yield row, out


def _count(batches):
    """How often each sequence occurs per language, summed up within the task."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def merged(parts):
        values, at = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
        return values, np.bincount(at, np.concatenate([n for _, n in parts]), len(values)).astype(np.int64)

    def flush():
        for language, parts in held.items():
            values, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(values)), pa.array(values.view(np.int64)), pa.array(n)], ["lang", "sequence", "n"])

    for batch in batches:
        languages = np.array(batch.column("_lang").to_pylist(), dtype=object)
        for begin, end, data, borders in W.pieces(batch.column("_text")):
            names, of_row = np.unique(languages[begin:end].astype(str), return_inverse=True)
            for row, sequences in _sequences(data, borders):
                language = of_row[row]
                for i, name in enumerate(names):
                    values, n = np.unique(sequences[language == i], return_counts=True)
                    held.setdefault(str(name), []).append((values, n))
                    size += len(values)
        if size > HELD:
            held = {k: [merged(v)] for k, v in held.items()}
            size = sum(len(v[0][0]) for v in held.values())
            if size > HELD // 2:
                yield from flush()
                held, size = {}, 0
    yield from flush()


def _columns(table: pa.Table, name: str, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted values of a column, and ``n`` for each of them and each language."""
    values, at = np.unique(table.column(name).to_numpy().astype(np.int64).view(np.uint64), return_inverse=True)
    out = np.zeros((len(values), len(languages)))
    place = np.searchsorted(languages, np.array(table.column("lang").to_pylist(), dtype=str))
    out[at, place] = table.column("n").to_numpy()
    return values, out


def train(docs: DataFrame, text: str = "text", label: str = "lang") -> Model:
    """Context trees from all of ``docs`` that have a label and a text; other rows and columns are ignored."""
    rows = docs.select(F.col(label).cast("string").alias("_lang"), F.col(text).alias("_text")).where("_lang IS NOT NULL AND _text <> ''")
    counted = rows.mapInArrow(_count, "lang string, sequence bigint, n bigint").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    ends = F.posexplode(F.array(*[F.col("sequence").bitwiseAND((1 << (8 * (order + 1))) - 1) for order in range(ORDER + 1)]))
    known = materialize(counted.select("lang", "n", ends.alias("level", "sequence")).groupBy("lang", "level", "sequence").agg(F.sum("n").alias("n")))
    total = {r["lang"]: r["n"] for r in known.where("level = 0").groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(total)
    if not languages:
        return Model([], [])
    share = max(1, CELLS // (2 * (ORDER + 1) * len(languages) ** 2))
    frequent = F.col("n") * share >= F.create_map(*[F.lit(x) for pair in total.items() for x in pair])[F.col("lang")]
    sequences = known.where(frequent).toArrow()
    contexts = known.groupBy("lang", "level", F.shiftright("sequence", 8).alias("context")).agg(F.sum("n").alias("n")).where(frequent).toArrow()
    model = Model(languages, [])
    for order in range(ORDER + 1):
        of_level = lambda table: table.filter(pa.array(table.column("level").to_numpy() == order))
        keys, n = _columns(of_level(sequences), "sequence", languages)
        if not len(keys):
            break
        outer, sums = _columns(of_level(contexts), "context", languages)
        place = np.searchsorted(outer, keys >> np.uint64(8))
        kept, followers = np.zeros_like(sums), np.zeros_like(sums)
        np.add.at(kept, place, n)
        np.add.at(followers, place, n > 0)
        weight = np.maximum(sums + followers, 1)
        escapes = np.where(sums > 0, -np.log2(np.maximum(sums - kept + followers, 1e-3) / weight), 0)
        shorter = model.cost(keys & np.uint64((1 << (8 * order)) - 1), order - 1)
        costs = np.where(n > 0, -np.log2(np.maximum(n, 1) / weight[place]), escapes[place] + shorter)
        model.levels.append(Level(keys, costs.astype(np.float32), outer, escapes.astype(np.float32)))
    return model


def predict(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every text: ``key``, ``lang_pred`` and ``score``.

    The score is the language's probability if all were equally likely before.
    Texts that are null or have no letter are UNKNOWN with score 0, and so are all
    texts if the model knows no language.  Of equally short codes the first
    language by name wins.  Other columns are ignored.
    """
    kind = dict(docs.dtypes)[key]

    def rate(batches):
        for batch in batches:
            lettered = batch.column("_lettered").to_numpy(zero_copy_only=False)
            for begin, end, data, borders in W.pieces(batch.column("_text")):
                bits = np.zeros((end - begin, len(model.languages)))
                for row, sequences in _sequences(data, borders):
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    bits[row[first]] += np.add.reduceat(model.cost(sequences), first, axis=0, dtype=np.float64)
                best = bits.argmin(1)
                score = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
                held = lettered[begin:end]
                names = np.where(held, np.array(model.languages, dtype=object)[best], UNKNOWN)
                yield pa.RecordBatch.from_arrays([batch.column("_key").slice(begin, end - begin), pa.array(names, pa.string()), pa.array(np.where(held, score, 0.0))], ["_key", "lang_pred", "score"])

    if not model.languages:
        return docs.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_lettered"))
    return rows.mapInArrow(rate, f"_key {kind}, lang_pred string, score double").withColumnRenamed("_key", key)
