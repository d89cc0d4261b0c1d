"""Language identification: code lengths against a plain version, and held-out accuracy, on made-up languages."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from logreel.llm import language_id
from logreel.llm import words as W

SCHEMA = "doc_id bigint, text string, lang string, score double, sequence int"


def _sentence(rng: random.Random, lang: str) -> str:
    """Words of a made-up language: each has syllables of its own."""
    syllables = {"aa": ["ka", "ro", "min", "te"], "bb": ["sch", "ung", "er", "ka"], "cc": ["é", "ло", "ro", "на"]}[lang]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 30)))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [(i, _sentence(rng, lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    return rows, spark.createDataFrame([(*r, 0.5, 1) for r in rows] + [(900, None, "aa", 0.1, 1), (901, "", "dd", 0.1, 1), (902, "text", None, 0.1, 1)], SCHEMA).repartition(4)


def _plain_cost(rows, text: str) -> dict[str, float]:
    """Code length of a text in each language, context by context."""
    out = {}
    for lang in {r[2] for r in rows}:
        followers = defaultdict(Counter)
        for _, own, other in rows:
            if other == lang:
                data = b"\n" * language_id.ORDER + own.encode().lower()
                for i in range(language_id.ORDER, len(data)):
                    for k in range(language_id.ORDER + 1):
                        followers[data[i - k : i]][data[i]] += 1
        data, bits = b"\n" * language_id.ORDER + text.encode().lower(), 0.0
        for i in range(language_id.ORDER, len(data)):
            for k in range(language_id.ORDER, -1, -1):
                seen = followers.get(data[i - k : i])
                if not seen:
                    continue
                weight = seen.total() + len(seen)
                if seen[data[i]]:
                    bits -= math.log2(seen[data[i]] / weight)
                    break
                bits -= math.log2(len(seen) / weight)
            else:
                bits += 8
        out[lang] = bits
    return out


def test_code_lengths_match_a_plain_version(labelled):
    rows, docs = labelled
    model = language_id.train(docs)
    assert model.languages == ["aa", "bb", "cc"]
    for text in ["karo minte", "SCHUNG xyz", "é лоро!", "k", rows[5][1]]:
        data = np.frombuffer(text.encode(), np.uint8)
        bits = sum(model.cost(s).sum(0) for _, s in language_id._sequences(data, np.array([0, len(data)])))
        want = _plain_cost(rows, text)
        assert bits == pytest.approx([want[x] for x in model.languages], rel=1e-4)


def test_unseen_texts_get_their_language(spark, labelled):
    rng = random.Random(8)
    new = [(i, _sentence(rng, lang), lang, 0.0, 0) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    got = language_id.predict(spark.createDataFrame(new, SCHEMA), language_id.train(labelled[1])).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {r[0]: r[2] for r in new}
    assert all(0.9 < r.score <= 1 for r in got)


def test_a_bounded_tree_still_tells_languages_apart(spark, labelled, monkeypatch):
    monkeypatch.setattr(language_id, "CELLS", 2700)
    model = language_id.train(labelled[1])
    assert all(len(level.sequences) <= 90 for level in model.levels)
    got = language_id.predict(labelled[1].where("lang IS NOT NULL AND text <> ''"), model).join(labelled[1], "doc_id")
    assert got.where("lang_pred <> lang").count() <= 4


def test_counts_are_the_same_when_a_task_hands_on_often(labelled, monkeypatch):
    whole = language_id.train(labelled[1])
    monkeypatch.setattr(language_id, "SLICE", 50)
    parts = language_id.train(labelled[1])
    for a, b in zip(whole.levels, parts.levels):
        assert np.array_equal(a.sequences, b.sequences) and np.allclose(a.costs, b.costs)


def test_odd_texts(spark, labelled):
    odd = [(1, None), (2, ""), (3, "12 + 3!\n"), (4, "minte" * 200_000), (5, "中"), (5, "中")]
    docs = spark.createDataFrame([(i, t, None, 0.0, 0) for i, t in odd], SCHEMA)
    model = language_id.train(labelled[1])
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and got[4] == ("aa", 1.0) and got[5][0] != "und"
    assert language_id.predict(docs.limit(0), model).collect() == []
    unknown = language_id.predict(docs, language_id.train(docs)).collect()
    assert len(unknown) == 6 and {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}
