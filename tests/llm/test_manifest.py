"""Merkle proofs against a tree built in plain Python, on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logreel.llm import manifest

SCHEMA = "doc_id bigint, lang string, text string, tree int, at int, node string, digest string, size int"
COLUMNS = ["doc_id", "lang", "text"]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _proofs(rows):
    """Per row: leaf, subroot, root and the joined siblings on both sides of each level."""
    steps = defaultdict(list)

    def root_of(nodes):
        while len(nodes) > 1:
            runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
            for run in runs:
                for i, (_, below) in enumerate(run):
                    for x in below:
                        steps[x].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
            nodes = [(_sha("".join(d for d, _ in run)), [x for _, below in run for x in below]) for run in runs]
        return nodes[0]

    groups = defaultdict(list)
    for x, row in sorted(enumerate(rows), key=lambda r: (r[1][0], _leaf(r[1]))):
        groups[row[1]].append((_leaf(row), [x]))
    tops = [root_of(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    root = root_of(tops)[0]
    return sorted((rows[x][0], _leaf(rows[x]), sub, root, tuple(steps[x])) for sub, below in tops for x in below)


def _table(sizes: dict[str | None, int]):
    rng = random.Random(3)
    ids = rng.sample(range(-50, 10_000), sum(sizes.values()))
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    return [(i, lang, rng.choice([None, "", "é text", "word " * rng.randint(1, 9)])) for i, lang in zip(ids, langs)]


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 8}, {"en": 9, "": 1}, {None: 70, "en": 600, "zz": 1, "é": 8}, {f"l{i}": 1 + i % 3 for i in range(75)}],
    ids=["one row", "one run", "lone leaf", "deep", "many groups"],
)
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = _table(sizes)
    rows += rows[:1] * 2 if len(rows) > 8 else []
    docs = spark.createDataFrame([(*r, 1, 2, "n", "d", 3) for r in rows], SCHEMA).repartition(3)
    got = manifest.prove(docs, COLUMNS, keep=["at"]).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.folded == r.root and r["at"] == 2 for r in got)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == _proofs(rows)


def test_wide_trees_join_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BROADCAST_NODES", 0)
    rows = _table({"en": 700, "fr": 20})
    got = manifest.prove(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"), COLUMNS).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == _proofs(rows)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(_table({"en": 30}), "doc_id bigint, lang string, text string")
    changed = docs.withColumn("received", manifest.row_digest([F.col("doc_id"), F.col("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("!"))]))
    proved = manifest.prove(changed, COLUMNS, keep=["received"])
    assert proved.where(manifest.fold(F.col("received"), F.col("proof")) == F.col("root")).count() == 0


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []
