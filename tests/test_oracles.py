"""Every query against an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from compare import data_dir, diff, duck, duck_rows, spark_rows
from logreel import queries as Q
from logreel.oracles import ORACLE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_oracle(spark, name, folder):
    path = data_dir(folder)
    got = spark_rows(getattr(Q, name)(spark, path))
    want = duck_rows(duck(path), ORACLE_SQL[name])
    assert got == want, diff(got, want)
