"""Checks on physical plans: built-in expressions only, pushdown and pruning, no funnel."""

from __future__ import annotations

import re

import pytest

from compare import data_dir
from logreel import queries as Q

ALL = sorted(n for n in dir(Q) if not n.startswith("_") and callable(getattr(Q, n))
             and getattr(getattr(Q, n), "__module__", "") == Q.__name__ and n not in {"export_lines"})


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL)
def test_no_python_evaluation_and_no_funnel(spark, name):
    plan = plan_of(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only small aggregates (bucket counts, totals) may be gathered in one task.
            below = "\n".join(lines[i + 1:i + 3])
            assert "HashAggregate" in below or "Window" in below or "LocalTableScan" in below, below


def test_time_filters_and_topic_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = plan_of(Q.replay_time_range(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("EqualTo(topic,app_start)" in s and "LessThanOrEqual(timestamp" in s and "GreaterThanOrEqual(offset" in s for s in scans), scans


def test_decoding_reads_only_needed_columns(spark):
    plan = plan_of(Q.etl_json_to_jdbc(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("key:" not in s and "timestamp:" not in s for s in schemas), schemas


@pytest.mark.parametrize("name", ["decode_events_lenient", "decode_events_strict", "etl_json_to_jdbc"])
def test_decoding_code_is_small_enough_to_be_compiled(spark, name):
    """The JVM only compiles methods of up to 8,000 bytes; larger ones stay interpreted."""
    frame = getattr(Q, name)(spark, data_dir("sf0.001"))
    frame.createOrReplaceTempView("decoding")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = spark.sql("EXPLAIN CODEGEN SELECT * FROM decoding").first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


def test_seek_positions_need_no_sort(spark):
    assert "SortAggregate" not in plan_of(Q.offsets_for_timestamp(spark, data_dir("sf0.001")))
