"""Row-level helpers that shape how Catalyst places work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` holds, evaluated on top of ``df``.

    A plain ``where`` over decoded columns is pushed below the projection
    that decodes them, and the parse is then repeated inside the predicate
    for every field it reads.  Emitting each row through a one-element array
    (``inline``) keeps the test where it is, so the payload is parsed once
    per row for both the test and the output.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
