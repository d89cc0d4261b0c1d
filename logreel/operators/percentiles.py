"""Exact percentiles of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values are counted in ranges of this width before one range is looked into.
WIDTH = 1000


def percentiles(rows: DataFrame, groups: list[str], value: str, percents: list[int], width: int = WIDTH) -> DataFrame:
    """Per group and percent, the smallest value that at least that many percent of the group's values don't exceed.

    ``value`` is a whole number; NULLs are left out.  Returns ``groups, percent,
    value`` for groups that have a value; a NULL group is a group of its own.

    No task sorts a whole group.  Equal values are counted first, then the
    counts of value ranges tell which range holds each percentile, and only the
    values of that range are put in order.
    """
    part = F.floor(F.col(value) / F.lit(width)).cast("bigint")
    counts = rows.where(F.col(value).isNotNull()).groupBy(*groups, part.alias("_part"), F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*groups)
    parts = counts.groupBy(*groups, "_part").agg(F.sum("_n").alias("_n")).select(
        *groups, "_part", "_n", (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before"), F.sum("_n").over(whole).alias("_all")
    )
    # The rank of a percentile is its share of all values, rounded up.
    ranks = F.array(*[F.struct(F.lit(p).alias("percent"), F.expr(f"(_all * {p} + 99) div 100 - _before").alias("_rank")) for p in percents])
    wanted = parts.select(*groups, "_part", F.inline(F.filter(ranks, lambda r: (r["_rank"] > 0) & (r["_rank"] <= F.col("_n")))))
    same = [F.col(f"c.{g}").eqNullSafe(F.col(f"w.{g}")) for g in groups]
    inside = counts.alias("c").join(wanted.alias("w"), [*same, F.col("c._part") == F.col("w._part")]).select(*[f"c.{g}" for g in groups], "percent", "_rank", "_value", "_n")
    upto = F.sum("_n").over(Window.partitionBy(*groups, "percent").orderBy("_value"))
    return inside.withColumn("_upto", upto).where("_upto >= _rank").groupBy(*groups, "percent").agg(F.min("_value").alias("value"))
