"""Merkle manifest of a table, with a proof for every row.

Each row's digest is a leaf.  Eight neighbouring nodes form the next one, first
inside each group of rows (a language, say) up to the group's root, then over
the groups' roots up to the table's root.  A proof is the list of a leaf's
siblings on its way to the root: whoever holds the root can check one row
without the table.

Proofs come from pointer jumping.  Every inner node first knows its parent and
the siblings beside it.  Then each node repeatedly takes over what the node it
points to knows, which doubles the distance it has covered, so a tree of any
height needs few joins.  Leaves are pointed to by nothing and join once, last.

A node is named by its level and the number of the first row below it.  A
group's root stands on one level whatever the group's size.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logreel.llm.numbering import number_rows
from logreel.plans.bounded import join_small, materialize

RUN = 8
#: Nodes hold up to a few kilobytes of siblings each; so many are broadcast at most.
BROADCAST_NODES = 20_000
_STEP = "struct<left: string, right: string>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of some columns: each as its length in bytes, a colon and its text, or ``-`` if null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from left to right and from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _beside(children: Column, i: Column) -> Column:
    """The digests to the left and to the right of child ``i``."""
    digests = F.transform(children, lambda c: c["digest"])
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
        F.array_join(F.slice(digests, i + 2, F.lit(RUN)), "").alias("right"),
    )


def _levels(nodes: DataFrame, level: int, top: int) -> tuple[DataFrame | None, DataFrame]:
    """Build all trees over ``nodes`` (``tree``, ``at``, ``place``, ``size``, ``digest``) that stand on ``level``.

    Returns the parents (``level``, ``at``, ``digest``, ``children``) and the
    trees' roots; a root with children stands on level ``top``.
    """
    parents, roots = None, nodes.where("size = 1")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        grouped = nodes.where("size > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("place"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"))
        joined = grouped.agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("children")).withColumn("digest", F.sha2(F.array_join(F.transform("children", lambda c: c["digest"]), ""), 256))
        made = materialize(joined.select("tree", "place", "size", F.lit(level).alias("below"), F.when(F.col("size") == 1, top).otherwise(level + 1).alias("level"), F.col("children")[0]["at"].alias("at"), "digest", "children"))
        parents = made if parents is None else parents.unionByName(made)
        nodes = made.drop("children", "level", "below")
        roots = roots.unionByName(nodes.where("size = 1"))
        most, level = -(-most // RUN), level + 1
    return parents, roots


def _height(most: int) -> int:
    """Levels above the leaves in a tree of ``most`` leaves."""
    levels = 0
    while most > 1:
        most, levels = -(-most // RUN), levels + 1
    return levels


def _jump(parents: DataFrame, height: int) -> DataFrame:
    """The way of every inner node to the root: ``node``, ``way``, and ``children`` where they are leaves."""
    name = lambda level, at: F.struct(F.col(level).alias("level"), F.col(at).alias("at"))
    links = parents.select(name("level", "at").alias("up"), "below", "children", F.posexplode("children").alias("i", "child"))
    up = links.where("below > 0").select(F.struct(F.col("below").alias("level"), F.col("child.at").alias("at")).alias("node"), "up", F.array(_beside(F.col("children"), F.col("i"))).alias("way"))
    own = parents.select(name("level", "at").alias("node"), F.when(F.col("below") == 0, F.col("children")).alias("children"))
    hops = materialize(own.join(up, "node", "full").select("node", "up", F.coalesce("way", F.array().cast(f"array<{_STEP}>")).alias("way"), "children"))
    covered = 1
    while covered < height:
        further = hops.where(F.col("node.level") > covered).select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("way").alias("_way"))
        waiting = join_small(hops.where("up IS NOT NULL"), further, "up", max_rows=BROADCAST_NODES, materialized=True)
        moved = waiting.select("node", F.col("_up").alias("up"), F.concat("way", "_way").alias("way"), "children")
        hops = materialize(moved.unionByName(hops.where("up IS NULL")))
        covered *= 2
    return hops.drop("up")


def prove(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """A proof for every row of ``docs``, over its ``columns``.

    Returns ``key``, the columns in ``keep``, ``leaf`` (the row's digest),
    ``subroot`` (its group's), ``root`` (the table's) and ``proof``: for each
    level the joined digests to the left and to the right.  Groups are ordered
    by name, null first, and rows in them by ``key``.  Rows that repeat a key
    are leaves of their own, in the order of their digests.  Null values are
    part of a digest like any other.  A table of one row has an empty proof; an
    empty table gives no row.  Columns not named are ignored.
    """
    keep = keep or []
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)], tree.alias("tree"), row_digest([F.col(c) for c in columns]).alias("digest"))
    leaves = number_rows(rows, ["tree", "_key", "digest"], "tree")
    groups_level = max(1, _height(leaves.agg(F.max("size")).first()[0] or 0))
    inner, subroots = _levels(leaves.select("tree", "at", "place", "size", "digest"), 0, groups_level)
    subroots = materialize(subroots.select("tree", "at", "digest"))
    n_groups = subroots.count()
    height = groups_level + _height(n_groups)
    ranked = number_rows(subroots.withColumnRenamed("at", "first"), ["tree"]).select(F.lit("").alias("tree"), F.col("first").alias("at"), F.col("at").alias("place"), F.lit(n_groups).cast("bigint").alias("size"), "digest")
    outer, roots = _levels(ranked, groups_level, height)
    top = roots.select("digest").first()
    parents = [p for p in (inner, outer) if p is not None]
    named = leaves.select(
        F.col("_key").alias(key), *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], "tree", "place", "size", F.col("digest").alias("leaf"),
        F.struct(
            F.when(F.col("size") <= RUN, groups_level).otherwise(1).alias("level"),
            F.when(F.col("size") == 1, F.col("at")).otherwise(F.col("at") - F.col("place") % RUN).alias("at"),
        ).alias("node"),
    )
    empty = F.array().cast(f"array<{_STEP}>")
    if not parents:
        proved = named.withColumn("proof", empty)
    else:
        hops = _jump(functools.reduce(DataFrame.unionByName, parents), height)
        i = (F.col("place") % RUN).cast("int")
        first = F.when(F.col("size") > 1, F.array(_beside(F.col("children"), i))).otherwise(empty)
        proved = named.join(hops, "node", "left").withColumn("proof", F.concat(first, F.coalesce("way", empty)))
    whole = join_small(proved, subroots.select("tree", F.col("digest").alias("subroot")), "tree", materialized=True)
    return whole.select(key, *keep, "leaf", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "proof")
