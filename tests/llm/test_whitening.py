"""Whitening against numpy on exact integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from logreel.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<double>, at int, x int, component int"


def _frame(spark, vectors):
    return spark.createDataFrame([(i * 2, v, 1, 2, 3) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_match_numpy(spark):
    rng = random.Random(1)
    good = [[rng.gauss(0, 3 - i * 0.4) + (a := rng.gauss(0, 1)) * 0 + i for i in range(6)] for _ in range(700)]
    good += good[:1] * 40
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [1.0] * 5 + [math.inf]]
    got = whiten(_frame(spark, good + odd), components=4).collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in good])
    n, total = len(x), x.sum(0)
    centred = x - total / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for k in range(4):
        want = centred @ v[:, -1 - k] / math.sqrt(e[-1 - k])
        own = np.zeros(n)
        for r in got:
            if r.component == k + 1:
                own[r.vec_id // 2] = r.whitened
                assert r.deviation == ((n * x[r.vec_id // 2] - total) ** 2).sum()
                assert r.explained == pytest.approx(e[-1 - k] / e.sum(), rel=1e-9)
        assert np.abs(own * np.sign(own @ want) - want).max() < 1e-8


def test_directions_without_variance_have_no_rows(spark):
    flat = [[float(i), 2.0 * i, 5.0] for i in range(20)]
    assert {r.component for r in whiten(_frame(spark, flat)).collect()} == {1}
    assert whiten(_frame(spark, [[1.0, 2.0]] * 5)).collect() == []


def test_huge_entries_and_empty_tables(spark):
    got = whiten(_frame(spark, [[1e300, 0.0], [-1e300, 1.0], [0.0, 2.0]])).collect()
    assert {r.vec_id: r.deviation for r in got} == {0: None, 2: None, 4: (3 * 2048 - 3072) ** 2}
    assert whiten(_frame(spark, [])).collect() == []
    assert whiten(_frame(spark, [None])).collect() == []
