"""Connected components of links between documents, entirely in Spark.

Each round links every node to the smallest node it knows of, first from its
larger and then from its smaller neighbours, until nothing changes.  Chains
shrink by half or more in a round, and no node's neighbours are ever gathered
in one place: a round only takes minima and joins them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logreel.plans.bounded import materialize


def _star(edges: DataFrame) -> DataFrame:
    """One step: neighbours of ``u`` above it, then those below it, move to the least of them."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    down = large.groupBy("u").agg(F.min("v").alias("m"))
    return large.join(down, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (``u``, ``v``) that is not the smallest of its component to it.

    Returns ``u`` (node) and ``v`` (smallest node of its component); nodes
    without an edge, and the smallest ones, have no row.
    """
    ordered = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen, current = None, materialize(ordered)
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return current
        seen, current = state, materialize(_star(current))
