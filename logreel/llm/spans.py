"""Positions of pattern matches in texts, as SQL expressions.

Spark's functions return what a pattern matches but not where.  The text
between matches gives the positions: a match starts after all gaps and matches
before it.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, needs: Column | None = None) -> Column:
    """Leftmost non-overlapping matches: ``start``, ``end`` and ``value`` of each.

    ``needs`` is a cheap condition that any text with a match fulfils.  Null
    texts have no matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("out"))

    spans = F.when(F.size(found) > 0, F.aggregate(pairs, begin, step)["out"])
    return F.coalesce(F.when(needs, spans) if needs is not None else spans, F.array().cast(SPAN))


def tagged(spans: Column, kind: str, order: int) -> Column:
    """Spans with their kind and its place in the list of kinds."""
    return F.transform(spans, lambda s: F.struct(F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def ordered(spans: Column, first: str, second: str) -> Column:
    """Tagged spans sorted by ``start`` and ``order``, whichever comes first."""
    return F.array_sort(F.transform(spans, lambda s: F.struct(s[first].alias(first), s[second].alias(second), s["end"].alias("end"), s["kind"].alias("kind"))))


def clear_of(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
