"""Running a file of SQL statements as one job.

A script holds statements that declare sources and sinks and statements that
insert into sinks.  Blank lines and comment lines (starting with ``#`` or
``--``) are skipped; a statement ends with a semicolon at the end of a line.
Declarations run as Spark SQL in order.  Each ``INSERT INTO <sink>
SELECT ...`` becomes one output: its query runs in Spark SQL and is bound to
the sink's columns by position.  In batch mode every insert is written by
the caller's writer; in streaming mode every insert becomes its own
streaming query with its own checkpoint (see :mod:`logreel.streaming.jobs`).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_INSERT = re.compile(r"^\s*INSERT\s+INTO\s+(?:TABLE\s+)?([A-Za-z_][A-Za-z0-9_.]*)\s+(.*)$", re.IGNORECASE | re.DOTALL)


@dataclass(frozen=True)
class Insert:
    sink: str
    query: str


def split_statements(text: str) -> list[str]:
    """Statements of a script; an unterminated tail is ignored."""
    statements, current = [], []
    for line in text.splitlines():
        stripped = line.strip()
        if not stripped or stripped.startswith("#") or stripped.startswith("--"):
            continue
        current.append(line)
        if stripped.endswith(";"):
            statements.append("\n".join(current).rstrip().rstrip(";").strip())
            current = []
    return statements


def plan_script(text: str) -> tuple[list[str], list[Insert]]:
    """Separate declarations from inserts."""
    declarations, inserts = [], []
    for stmt in split_statements(text):
        m = _INSERT.match(stmt)
        if m:
            inserts.append(Insert(m.group(1), m.group(2).strip()))
        else:
            declarations.append(stmt)
    return declarations, inserts


def run_script(
    spark: SparkSession,
    text: str,
    bind: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Run declarations, then return each insert's rows keyed by sink name.

    ``bind(sink, rows)`` maps a query's rows onto the sink; by default they
    are bound by position to the columns of the sink table the script
    declared.  Several inserts into one sink are unioned.
    """
    if bind is None:
        from logreel.plans.etl import insert_by_position

        def bind(sink: str, rows: DataFrame) -> DataFrame:
            return insert_by_position(rows, spark.table(sink).schema)

    declarations, inserts = plan_script(text)
    for stmt in declarations:
        spark.sql(stmt)
    out: dict[str, DataFrame] = {}
    for ins in inserts:
        rows = bind(ins.sink, spark.sql(ins.query))
        out[ins.sink] = out[ins.sink].unionByName(rows) if ins.sink in out else rows
    return out
