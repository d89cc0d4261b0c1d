"""Jobs that follow a log until stopped, compared with batch results across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from logreel import queries as Q
from logreel.functions.json_decode import EPOCH_EVENTS, ISO_EVENTS, STRICT_ISO_EVENTS, accepted, decode_events
from logreel.operators import cells as C
from logreel.operators import groups as G
from logreel.operators.windows import assign_windows
from logreel.plans.jobs import compact_loads
from logreel.schemas import LOG_COLUMNS
from logreel.sinks.writers import read_base
from logreel.sources.archive import read_log
from logreel.streaming import groups as SG
from logreel.streaming import jobs as SJ
from logreel.streaming import sources as SS
from logreel.streaming.devices import current_profiles, current_sessions, start_profiles, start_sessions

NOW = {"availableNow": True}


def feed(log, folder, low, high, name):
    """Add the records of a range of offsets to a followed folder as one file."""
    log.where((F.col("offset") >= low) & (F.col("offset") < high)).select(*LOG_COLUMNS).coalesce(1).write.parquet(os.path.join(folder, f"part={name}"))


def follow(spark, folder):
    return spark.readStream.schema(SS.LOG_SCHEMA).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(folder)


def halves(log):
    """The middle and the end of a log's offsets."""
    end = log.agg(F.max("offset")).first()[0] + 1
    return end // 2, end


def test_group_load_resumes_from_its_commits(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = read_log(spark, os.path.join(folder, "start_log.parquet"), [Q.ISO_TOPIC])
    history = spark.read.parquet(os.path.join(folder, "group_offsets.parquet"))
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    middle, end = halves(log)

    def run(checkpoint):
        SG.start_group_load(follow(spark, source), log, history, Q.STRICT_GROUP, Q.ISO_TOPIC, STRICT_ISO_EVENTS, out, os.path.join(scratch_dir, checkpoint), NOW).awaitTermination()

    feed(log, source, 0, middle // 2, "a")
    run("first")
    feed(log, source, middle // 2, middle, "b")
    run("first")  # a restart with its checkpoint
    # Rows of a batch that stopped before its commit, made up for the test.
    SG.loaded(spark, out).limit(3).write.parquet(os.path.join(out, "rows", "run=start-lost", "batch=0"))
    feed(log, source, middle, end, "c")
    run("second")  # the checkpoint is lost: the load goes on from its own commits
    assert spark_rows(SG.loaded(spark, out)) == spark_rows(Q.etl_strict_to_jdbc(spark, folder))
    own = SG.group_commits(spark, out, history).where((F.col("group_id") == Q.STRICT_GROUP) & (F.col("topic") == Q.ISO_TOPIC))
    assert spark_rows(G.latest_commits(own).select("partition", "committed_offset")) == spark_rows(log.groupBy("partition").agg(F.max("offset") + 1))
    assert SG.loaded(spark, out, "quarantine").count() > 0


def test_range_replay_follows_across_a_restart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = read_log(spark, os.path.join(folder, "start_log.parquet"), [Q.START_TOPIC])
    source, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "out", "c"))
    middle, end = halves(log)
    for name, low, high in (("a", 0, middle), ("b", middle - 20, end)):
        feed(log, source, low, high, name)
        SJ.start_range_replay(follow(spark, source), log, Q.RANGE_START, Q.RANGE_END, lambda rows, i: rows.write.mode("overwrite").parquet(os.path.join(out, f"batch={i}")), checkpoint, NOW).awaitTermination()
    assert spark_rows(spark.read.parquet(out).select(*LOG_COLUMNS)) == spark_rows(Q.replay_range_follow(spark, folder))


def _time_in_ms(events):
    return events.withColumn("app_time", F.unix_millis("app_time"))


def test_converted_events_go_on_behind_the_existing_log(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = read_log(spark, os.path.join(folder, "start_log.parquet"))
    old, new = log.where(F.col("topic") == Q.START_TOPIC), log.where(F.col("topic") == Q.ISO_TOPIC)
    source, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "out", "c"))
    middle, end = halves(new)
    for name, low, high in (("a", 0, middle), ("b", middle, end)):
        feed(new, source, low, high, name)
        SJ.start_conversion(follow(spark, source), old, ISO_EVENTS, Q.START_TOPIC, out, checkpoint, NOW).awaitTermination()
    written = spark.read.schema(SS.LOG_SCHEMA).parquet(os.path.join(out, "log")).select(*LOG_COLUMNS)
    assert spark_rows(written) == spark_rows(Q.append_v2_events_to_app_start(spark, folder))
    ends = {r["partition"]: r["last"] for r in old.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    places = {}
    for r in written.select("partition", "offset").collect():
        places.setdefault(r["partition"], []).append(r["offset"])
    assert all(sorted(own) == list(range(ends.get(p, -1) + 1, ends.get(p, -1) + 1 + len(own))) for p, own in places.items())
    names = ["partition", "timestamp", "key", *EPOCH_EVENTS.names]
    keep = ["partition", "offset", "timestamp", "key"]
    again = accepted(decode_events(written, EPOCH_EVENTS, keep=keep))
    source_events = accepted(decode_events(new.distinct(), ISO_EVENTS, keep=keep))
    assert spark_rows(again.select(*names)) == spark_rows(_time_in_ms(source_events).select(*names))


def test_a_new_base_replaces_the_old_one_and_takes_the_same_load_again(spark, scratch_dir):
    folder = data_dir("odd")
    feed_log = read_log(spark, os.path.join(folder, "cell_log.parquet"), [Q.FEED_TOPIC]).where(F.length("value") > 0).select("topic", "partition", "offset", "value").distinct()
    writes = C.explode_cells(assign_windows(C.with_fields(feed_log)), ["window_id", "ordinal"])
    table = os.path.join(scratch_dir, "table")
    assert read_base(spark, table) is None
    compact_loads(spark.read.parquet(os.path.join(folder, "cell_store.parquet")), writes, table)
    first = spark_rows(read_base(spark, table))
    assert first == spark_rows(Q.cell_store_compaction_with_loads(spark, folder)) and max(first.values()) == 1
    compact_loads(read_base(spark, table), writes, table)
    assert spark_rows(read_base(spark, table)) == first


def test_sessions_follow_late_starts_across_a_restart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = read_log(spark, os.path.join(folder, "start_log.parquet"))
    source, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "out", "c"))
    middle, end = halves(log)
    # Later offsets arrive first, so the second half brings many late starts.
    for name, low, high in (("a", middle, end), ("b", 0, middle + 30)):
        feed(log, source, low, high, name)
        start_sessions(follow(spark, source), lambda batch: Q._app_starts(batch, ["mid_id"], ["timestamp"]), out, checkpoint, trigger=NOW).awaitTermination()
    assert spark_rows(current_sessions(spark, out)) == spark_rows(Q.device_sessions(spark, folder))


def test_profiles_ignore_late_records_and_repeats_across_a_restart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = read_log(spark, os.path.join(folder, "start_log.parquet"))
    source, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "out", "c"))
    middle, end = halves(log)
    # Later offsets arrive first, and some records twice.
    for name, low, high in (("a", middle, end), ("b", 0, middle + 30)):
        feed(log, source, low, high, name)
        start_profiles(follow(spark, source), Q.known_fields, out, checkpoint, NOW).awaitTermination()
    assert spark_rows(current_profiles(spark, out)) == spark_rows(Q.device_profiles(spark, folder))


def test_streams_keep_their_state_on_disk(spark, scratch_dir):
    source, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "c"))
    log = read_log(spark, os.path.join(data_dir("sf0.001"), "start_log.parquet"), [Q.START_TOPIC])
    feed(log, source, 0, 50, "a")
    before = spark.conf.get(SS.STATE_STORE, None)
    job = SJ.start_passthrough(SS.without_copies(follow(spark, source)), lambda rows, i: rows.write.format("noop").mode("overwrite").save(), checkpoint, NOW)
    job.awaitTermination()
    state = [s for p in job.recentProgress for s in p["stateOperators"]]
    assert state and all(any(name.startswith("rocksdb") for name in s["customMetrics"]) for s in state)
    assert spark.conf.get(SS.STATE_STORE, None) == before
