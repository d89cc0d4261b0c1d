"""Continuous jobs fed in micro-batches, compared with the batch jobs."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from logreel import queries as Q
from logreel.functions.json_decode import EPOCH_EVENTS
from logreel.schemas import LOG_COLUMNS
from logreel.sources.archive import read_log
from logreel.streaming import cells as SC
from logreel.streaming import jobs as SJ
from logreel.streaming import sources as SS
from logreel.streaming.windows import CountWindowState, windows_for_batch


def write_chunks(log, folder, bounds, start=0):
    """Split a log into files by ranges of offset (across all partitions), in log order."""
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), start=start):
        part = log.where((F.col("offset") >= lo) & (F.col("offset") < hi)).select(*LOG_COLUMNS)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{i:03d}"))
        src = [f for f in os.listdir(os.path.join(folder, f"_tmp{i:03d}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"_tmp{i:03d}", src), os.path.join(folder, f"chunk{i:03d}.parquet"))


def offset_bounds(log, pieces):
    hi = log.agg(F.max("offset")).collect()[0][0] + 1
    step = hi // pieces + 1
    return [min(i * step, hi) for i in range(pieces + 1)]


def test_event_load_stream_matches_batch_across_restart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = read_log(spark, os.path.join(folder, "start_log.parquet"), ["app_start"])
    feed, out, ckpt = (os.path.join(scratch_dir, d) for d in ("feed", "out", "ckpt"))
    os.makedirs(feed)
    bounds = offset_bounds(log, 6)
    write_chunks(log, feed, bounds[:4])

    def run():
        stream = SS.without_copies(SS.stream_archive(spark, feed, files_per_batch=1))
        q = SJ.start_event_load(
            stream, EPOCH_EVENTS,
            lambda rows, bid: rows.write.mode("overwrite").parquet(os.path.join(out, "rows", f"batch={bid}")),
            lambda rows, bid: rows.write.mode("overwrite").parquet(os.path.join(out, "rejects", f"batch={bid}")),
            ckpt, trigger={"availableNow": True},
        )
        q.awaitTermination()

    run()
    write_chunks(log, feed, bounds[3:], start=3)
    run()  # restart: continues after the committed files
    got = spark_rows(spark.read.parquet(os.path.join(out, "rows")).select("mid_id", "user_id", "event_time_test"))
    want = spark_rows(Q.etl_json_to_jdbc(spark, folder))
    assert got == want


def test_count_window_remainder_carries_across_batches_and_restart(spark, scratch_dir):
    state_dir = os.path.join(scratch_dir, "state")

    def batch(lo, hi):
        return spark.createDataFrame([(0, o) for o in range(lo, hi)], "partition int, offset long")

    emitted = []
    for bid, (lo, hi) in enumerate([(0, 60), (60, 120)]):
        out = windows_for_batch(batch(lo, hi), CountWindowState(state_dir), bid)
        emitted.append(sorted({r.window_id for r in out.collect()}))
    # A new state object stands for a restarted job reading the stored state.
    out = windows_for_batch(batch(120, 250), CountWindowState(state_dir), 2)
    emitted.append(sorted({r.window_id for r in out.collect()}))
    assert emitted == [[], [0], [1]]
    rows = out.collect()
    assert sorted(r.offset for r in rows) == list(range(100, 200))
    # A retried batch gives the same windows.
    again = windows_for_batch(batch(120, 250), CountWindowState(state_dir), 2)
    assert sorted((r.offset, r.window_id, r.ordinal) for r in again.collect()) == sorted((r.offset, r.window_id, r.ordinal) for r in rows)
    held, next_id = CountWindowState(state_dir).previous(spark, 3, batch(0, 1).schema)
    assert held.count() == 50 and next_id == 2


def test_wide_column_stream_matches_batch_load(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = read_log(spark, os.path.join(folder, "cell_log.parquet"), ["row_feed"])
    feed, out, ckpt = (os.path.join(scratch_dir, d) for d in ("feed", "out", "ckpt"))
    os.makedirs(feed)
    write_chunks(log, feed, offset_bounds(log, 5))
    stream = SS.without_copies(SS.stream_archive(spark, feed, files_per_batch=1))
    SC.start_wide_column_load(stream, out, ckpt, trigger={"availableNow": True}).awaitTermination()
    store = spark.read.parquet(os.path.join(folder, "cell_store.parquet"))
    got = spark_rows(SC.current_cells(spark, out, store))
    want = spark_rows(Q.load_wide_column(spark, folder))
    assert got == want
    rejects = spark_rows(spark.read.parquet(os.path.join(out, "quarantine")).drop("batch"))
    assert rejects == spark_rows(Q.quarantine_bad_messages(spark, folder))


def test_follow_from_saved_positions(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = read_log(spark, os.path.join(folder, "start_log.parquet"), ["app_start"])
    feed, out, ckpt = (os.path.join(scratch_dir, d) for d in ("feed", "out", "ckpt"))
    os.makedirs(feed)
    write_chunks(log, feed, offset_bounds(log, 1))
    snapshot = SS.stream_archive  # the stream source; positions come from a batch snapshot
    positions = SS.saved_positions(spark, ckpt, lambda: SS.positions_at_time(log, Q.LOOKBACK_NOW - Q.LOOKBACK))
    stream = SS.from_positions(SS.without_copies(snapshot(spark, feed)), positions)
    q = SJ.start_passthrough(
        stream, lambda rows, bid: rows.write.mode("overwrite").parquet(os.path.join(out, f"batch={bid}")), ckpt,
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    got = spark_rows(spark.read.parquet(out).select(*LOG_COLUMNS))
    assert got == spark_rows(Q.lookback_follow(spark, folder))
    # A restart reads the saved positions back instead of resolving them again.
    again = SS.saved_positions(spark, ckpt, lambda: (_ for _ in ()).throw(AssertionError("resolved again")))
    assert spark_rows(again) == spark_rows(positions)


def _events(spark, folder, name, start, count):
    """Write made-up app-start records to one archive file of a followed folder."""
    rows = spark.range(start, start + count).select(
        F.lit("app_start").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.col("id").cast("string").alias("key"),
        F.format_string('{"mid_id":"m%d","user_id":"%d","os":"10","app_time":"%d000"}', "id", "id", "id").alias("value"),
    )
    rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_a_script_reads_a_typed_stream_across_a_restart(spark, scratch_dir):
    from logreel.functions.json_decode import EPOCH_EVENTS
    from logreel.plans.etl import register_typed_table
    from logreel.streaming.jobs import start_script

    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    script = """
CREATE OR REPLACE TEMPORARY VIEW users AS SELECT '' AS device, 0 AS user WHERE FALSE;
CREATE OR REPLACE TEMPORARY VIEW systems AS SELECT '' AS device, '' AS os WHERE FALSE;
INSERT INTO users SELECT mid_id, user_id * 1.0 FROM typed_stream;
INSERT INTO TABLE systems SELECT mid_id, os FROM typed_stream;
"""
    writers = {s: (lambda rows, i, s=s: rows.write.mode("overwrite").parquet(os.path.join(out, s, f"batch={i}"))) for s in ("users", "systems")}
    for name, start in (("a", 0), ("b", 5)):
        _events(spark, source, f"part={name}", start, 7)
        stream = spark.readStream.schema(SS.LOG_SCHEMA).option("recursiveFileLookup", True).parquet(source)
        register_typed_table(stream, "typed_stream", EPOCH_EVENTS)
        for query in start_script(spark, script, writers, os.path.join(scratch_dir, "checkpoints"), {"availableNow": True}):
            query.awaitTermination()
    assert sorted(r.user for r in spark.read.parquet(os.path.join(out, "users")).collect()) == list(range(12))
    assert spark.read.parquet(os.path.join(out, "systems")).where("os = '10'").count() == 12


def test_the_console_gets_every_payload(spark, scratch_dir, capsys):
    from logreel.streaming.jobs import start_console_tail

    _events(spark, scratch_dir, "in", 0, 1500)
    start_console_tail(SS.stream_archive(spark, os.path.join(scratch_dir, "in")).select("value"), os.path.join(scratch_dir, "c"), {"availableNow": True}).awaitTermination()
    assert capsys.readouterr().out.count("mid_id") == 1500


def test_a_published_log_keeps_its_topics_and_continues_its_offsets(spark, scratch_dir):
    from logreel.sinks.writers import publish_to_log
    from logreel.streaming.jobs import start_publish

    source, log = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "log")
    for start in (0, 10):
        _events(spark, source, f"part={start}", start, 10)
        stream = spark.readStream.schema(SS.LOG_SCHEMA).option("recursiveFileLookup", True).parquet(source)
        messages = stream.select(F.lit("copy").alias("topic"), F.lit(3).alias("partition"), "timestamp", "key", "value", F.col("partition").alias("from"), F.col("offset").alias("place"))
        start_publish(messages, log, ["from", "place"], os.path.join(scratch_dir, "c"), {"availableNow": True}).awaitTermination()
    other = spark.range(4).select(F.lit("other").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("k").alias("key"), F.lit("v").alias("value"))
    for _ in range(2):
        publish_to_log(other, log, batch_id=99)
    rows = spark.read.option("mergeSchema", True).parquet(log)
    assert [(r.offset, r.key) for r in rows.where("topic = 'copy' AND timestamp IS NOT NULL").orderBy("offset").collect()] == [(i, str(i)) for i in range(20)]
    assert rows.where("topic = 'other'").count() == 4


def test_unreadable_state_stops_the_job(spark, scratch_dir):
    # A deliberately corrupt file, made for the test.
    state = os.path.join(scratch_dir, "state")
    os.makedirs(os.path.join(state, "meta", "batch=0"))
    with open(os.path.join(state, "meta", "batch=0", "part-0.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        CountWindowState(state).previous(spark, 1, SS.LOG_SCHEMA)
