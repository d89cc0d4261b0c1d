"""Helpers for comparing Spark results with DuckDB statements of them."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["start_log", "cell_log", "cell_store", "group_offsets", "replay_windows"]


def data_dir(name: str) -> str:
    """A table folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> collections.Counter:
    """Rows of a Spark frame with timestamps as epoch microseconds."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> collections.Counter:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    sel = ", ".join(
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(names, types)
    )
    rows = con.sql(f"SELECT {sel} FROM ({sql})").fetchall()
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(a: collections.Counter, b: collections.Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\noracle-only {sum((b - a).values())}: {only_b}"
