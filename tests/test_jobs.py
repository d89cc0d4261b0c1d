"""Batch jobs write what the queries return, and rerunning them changes nothing."""

from __future__ import annotations

import json
import os

from compare import data_dir, spark_rows
from logreel import queries as Q
from logreel.plans import jobs
from logreel.sinks.writers import read_archive
from logreel.sources.archive import read_log


def test_rewritten_archive_holds_each_record_once(spark, scratch_dir):
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "archive")
    log = read_log(spark, os.path.join(folder, "start_log.parquet"))
    jobs.rewrite_archive(log, out)
    jobs.rewrite_archive(log, out)
    back = read_archive(spark, out)
    assert spark_rows(back) == spark_rows(Q.dedupe_archive_records(spark, folder))
    assert {p.split("=")[0] for p in os.listdir(out) if "=" in p} == {"topic"}


def test_sql_statements_return_the_rows_of_each_sink(spark):
    folder = data_dir("sf0.001")
    sizes = {}
    for r in Q.run_sql_statements(spark, folder).where("sink = 'feed_sizes'").collect():
        row = json.loads(r.row)
        sizes[row["partition"]] = row["messages"]
    feed = spark.read.parquet(os.path.join(folder, "cell_log.parquet")).where("topic = 'row_feed' AND length(value) > 0")
    want = feed.select("partition", "offset").distinct().groupBy("partition").count().collect()
    assert sizes == {r["partition"]: r["count"] for r in want}


def test_compaction_is_the_current_versions(spark, scratch_dir):
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "base")
    jobs.compact_cells(spark.read.parquet(os.path.join(folder, "cell_store.parquet")), out)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(Q.compact_cell_versions(spark, folder))
