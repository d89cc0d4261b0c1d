"""Hand-built inputs for the rules the operators must keep, odd rows included."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logreel.functions import json_decode as J
from logreel.functions.params import local_to_instant
from logreel.functions.time import register_ms_to_time
from logreel.operators import cells as C
from logreel.operators import requests as R
from logreel.operators import seek as S
from logreel.operators.windows import arrival_buckets, assign_windows, window_batches, with_arrival
from logreel.schemas import LOG_SCHEMA
from logreel.sources.archive import distinct_records


def ms(n):
    return datetime.fromtimestamp(n / 1000, tz=timezone.utc)


def log_frame(spark, rows):
    return spark.createDataFrame(
        [Row(topic=t, partition=p, offset=o, timestamp=ms(ts), key=k, value=v) for t, p, o, ts, k, v in rows],
        LOG_SCHEMA,
    )


@pytest.fixture()
def replay_log(spark):
    rows = [
        ("t", 0, 0, 1000, None, "a"), ("t", 0, 1, 2000, "k", "b"), ("t", 0, 2, 1500, "k", "c"),
        ("t", 0, 3, 4000, "k", "d"), ("t", 0, 4, 3000, "k", "e"),
        ("t", 1, 0, 500, "k", None), ("t", 1, 1, 900, "k", ""),
        ("t", 2, 5, 2500, "k", "f"), ("t", 2, 9, 2500, "k", "g"),
        ("t", 2, 9, 2500, "k", "g"),  # an archive copy
    ]
    return log_frame(spark, rows)


def offsets_of(df):
    return sorted((r["partition"], r["offset"]) for r in df.collect())


def test_seek_positions_and_null_partition(replay_log):
    got = {(r.partition): r.offset for r in S.offsets_for_timestamp(replay_log, 2000).collect()}
    assert got == {0: 1, 1: None, 2: 5}


def test_seek_is_not_a_filter(replay_log):
    got = offsets_of(distinct_records(S.read_from_timestamp(replay_log, 2000)))
    assert got == [(0, 1), (0, 2), (0, 3), (0, 4), (2, 5), (2, 9)]


def test_end_is_an_inclusive_filter_not_a_stop(replay_log):
    got = offsets_of(distinct_records(S.replay_range(replay_log, 2000, 3000)))
    assert got == [(0, 1), (0, 2), (0, 4), (2, 5), (2, 9)]


def test_no_end_means_unbounded(replay_log):
    assert S.filter_end_time(replay_log, 0) is replay_log
    assert S.filter_end_time(replay_log, None) is replay_log


def decode_one(spark, payloads, layout):
    rows = [("t", 0, i, 0, None, p) for i, p in enumerate(payloads)]
    decoded = J.decode_events(log_frame(spark, rows).select("offset", "value"), layout, keep=["offset"])
    return {r.offset: r for r in decoded.collect()}


SMALL = J.EventLayout((("mid_id", "text"), ("user_id", "int")))
SMALL_STRICT = J.EventLayout((("mid_id", "text"), ("user_id", "int")), require_all_keys=True)


def test_json_rules_lenient_and_strict(spark):
    payloads = [
        '{"mid_id":"a","user_id":"12"}',
        '{"mid_id":"a","user_id":12,"extra":1}',
        '{"mid_id":"","user_id":null}',
        '{"mid_id":"a"}',
        '{"mid_id":"a","user_id":"2147483648"}',
        "{bad",
        "[1]",
        "",
        None,
        ' \n{"mid_id":"\\u00e9","user_id":"-7"}\t',
        '{"mid_id":{"x":1},"user_id":"1"}',
        '{"mid_id":"a","user_id":"1.0"}',
        '{"Mid_Id":"a","user_id":"3"}',
        '{"mid_id":"a","user_id":"1"} junk',
        '{"mid_id":12.5,"user_id":" 4"}',
    ]
    lenient = decode_one(spark, payloads, SMALL)
    strict = decode_one(spark, payloads, SMALL_STRICT)
    assert (lenient[0].mid_id, lenient[0].user_id, lenient[0].reject_reason) == ("a", 12, None)
    assert (lenient[1].user_id, lenient[1].reject_reason) == (12, None)
    assert (lenient[2].mid_id, lenient[2].user_id, lenient[2].reject_reason) == ("", None, None)
    assert (lenient[3].user_id, lenient[3].reject_reason) == (None, None)
    assert strict[3].reject_reason == J.MISSING_FIELD
    assert strict[2].reject_reason is None  # JSON null counts as present
    assert lenient[4].reject_reason == J.BAD_VALUE
    for i in (5, 6, 7, 8, 13):
        assert lenient[i].reject_reason == J.MALFORMED and strict[i].reject_reason == J.MALFORMED
    assert (lenient[9].mid_id, lenient[9].user_id, lenient[9].reject_reason) == ("é", -7, None)
    assert lenient[10].reject_reason == J.BAD_VALUE  # object in a text field
    assert lenient[11].reject_reason == J.BAD_VALUE  # not decimal digits
    assert (lenient[12].mid_id, lenient[12].reject_reason) == (None, None)  # keys match exactly
    assert strict[12].reject_reason == J.MISSING_FIELD
    assert lenient[14].reject_reason == J.BAD_VALUE  # padded number text


def test_rfc3339_rules(spark):
    layout = J.EventLayout((("app_time", "rfc3339"),))
    payloads = [
        '{"app_time":"2025-03-08T10:00:00+08:00"}',
        '{"app_time":"2025-03-08T02:00:00.5Z"}',
        '{"app_time":"2025-03-08 02:00:00"}',
        '{"app_time":"2025-03-08t02:00:00Z"}',
        '{"app_time":"now"}',
        '{"app_time":"2025-02-30T00:00:00Z"}',
        '{"app_time":null}',
    ]
    got = decode_one(spark, payloads, layout)
    assert got[0].app_time == datetime(2025, 3, 8, 2, 0)
    assert got[1].app_time == datetime(2025, 3, 8, 2, 0, 0, 500000)
    for i in (2, 3, 4, 5):
        assert got[i].reject_reason == J.BAD_VALUE
    assert got[6].app_time is None and got[6].reject_reason is None


def split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    return [r.fields for r in C.with_fields(df).orderBy("offset").collect()]


def test_split_keeps_inner_and_leading_empty_fields(spark):
    got = split(spark, ["a,b,1,,", "a,,d", ",,,", " ", ",b,c", 'a,b,"x,y"', "a,b\n,,"])
    assert got == [["a", "b", "1"], ["a", "", "d"], [], [" "], ["", "b", "c"], ["a", "b", '"x', 'y"'], ["a", "b\n"]]


def test_cells_last_write_per_cell_and_unescaped_keys(spark):
    msgs = ["a,b,1,2", "a,b,9", "a_b,c,1", "a,b_c,2", "a,b", "a", ",b,c"]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(msgs)], "offset long, partition int, value string")
    writes = C.explode_cells(C.with_fields(df), ["offset", "partition"])
    got = {(r.row_key, r.qualifier): r.value for r in C.latest_writes(writes, ["offset", "partition"]).collect()}
    assert got == {("a_b", "column0"): "9", ("a_b", "column1"): "2", ("a_b_c", "column0"): "2", ("_b", "column0"): "c"}
    reasons = {r.value: r.reason for r in C.with_fields(df).select("value", C.reject_reason(F.col("fields")).alias("reason")).collect()}
    assert reasons["a,b"] == C.NO_CELLS and reasons["a"] == C.NO_KEY and reasons["a,b,9"] is None


def test_upsert_keeps_unwritten_cells_and_overrides_versions(spark):
    store = spark.createDataFrame(
        [("r", "cf", "column0", "old", 5), ("r", "cf", "column0", "older", 1), ("r", "meta", "site", "s", 1), ("r", "cf", "column1", "x", 9)],
        "row_key string, family string, qualifier string, value string, version long",
    )
    writes = spark.createDataFrame([("r", "cf", "column0", "new", 0, 0)], "row_key string, family string, qualifier string, value string, offset long, partition int")
    got = {(r.family, r.qualifier): r.value for r in C.upsert(store, writes, ["offset", "partition"]).collect()}
    assert got == {("cf", "column0"): "new", ("meta", "site"): "s", ("cf", "column1"): "x"}


@pytest.mark.parametrize("n_rows", [0, 99, 100, 250, 1037])
def test_count_windows_match_brute_force(spark, n_rows):
    import random

    rng = random.Random(n_rows)
    rows = [(rng.randrange(6), rng.randrange(50_000)) for _ in range(n_rows)]
    rows = list({r: None for r in rows})  # distinct (partition, offset)
    df = spark.createDataFrame(rows, "partition int, offset long")
    got = sorted((r.offset, r.partition, r.window_id, r.ordinal) for r in assign_windows(df, bucket_width=64).collect())
    ordered = sorted((o, p) for p, o in rows)
    full = len(ordered) // 100 * 100
    want = sorted((o, p, k // 100, k % 100) for k, (o, p) in enumerate(ordered[:full]))
    assert got == want


def test_window_batches_hold_places_of_short_records(spark):
    values = ["a,b,1"] * 50 + ["a,b"] + ["c,d,2,3"] * 49
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "offset long, partition int, value string")
    batches = window_batches(assign_windows(C.with_fields(df))).collect()
    assert len(batches) == 1 and len(batches[0].writes) == 99
    assert [w.ordinal for w in batches[0].writes] == [i for i in range(100) if i != 50]


def test_wall_clock_bounds(spark):
    requests = spark.createDataFrame(
        [
            (1, "t", "2025-03-10 10:26:00", "2025-03-10 10:28:00", "Asia/Shanghai"),
            (2, "t", "2025-03-09 02:30:00", None, "America/New_York"),
            (3, "t", "2025-11-02 01:30:00", "0", "America/New_York"),
            (4, "t", "2025-03-04 21:28:38", None, "Mars/Olympus"),
            (5, "t", "2025-03-04T21:28:38", None, None),
            (6, "t", "2025-03-05 00:00:00", "2025-03-04 00:00:00", None),
            (7, "t", "2025-03-05 00:00:00 ", None, None),
            (8, "t", "2025-03-05 00:00:00", "2025/03/06 00:00", None),
            (9, "t", "2025-03-05 00:00:00", None, "EST"),
            (10, "t", "2025-03-05 00:00:00", None, "MST"),
            (11, "t", "2025-03-05 00:00:00", None, "HST"),
            (12, "t", "2025-03-05 00:00:00", None, "ROC"),
            (13, "t", "2025-03-05 00:00:00", None, "SystemV/EST5"),
        ],
        "request_id long, topic string, start_local string, end_local string, zone string",
    )
    got = {r.request_id: r for r in R.resolve_bounds(requests, R.zone_ids(spark)).collect()}
    assert got[1].status == "ok" and got[1].start_time == datetime(2025, 3, 10, 2, 26)
    assert got[2].status == R.BAD_START and got[2].start_time is None
    assert got[3].status == "ok" and got[3].start_time == datetime(2025, 11, 2, 5, 30) and got[3].end_time is None
    assert got[4].status == R.BAD_ZONE
    assert got[5].status == R.BAD_START
    assert got[6].status == R.EMPTY_RANGE
    assert got[7].status == R.BAD_START
    assert got[8].status == R.BAD_END
    assert [got[i].start_time for i in (9, 10, 11)] == [datetime(2025, 3, 5, h) for h in (5, 7, 10)]
    assert got[12].start_time == datetime(2025, 3, 4, 16) and got[13].status == R.BAD_ZONE
    assert local_to_instant("2025-03-10 10:26:00", "Asia/Shanghai") == datetime(2025, 3, 10, 2, 26, tzinfo=timezone.utc)
    with pytest.raises(ValueError):
        local_to_instant("2025-03-09 02:30:00", "America/New_York")


def test_script_splitting_and_binding(spark):
    from logreel.plans.statements import plan_script, run_script

    text = """
# a comment line
-- another comment
CREATE OR REPLACE TEMPORARY VIEW src AS SELECT 1 AS a, 'x' AS b;

CREATE OR REPLACE TEMPORARY VIEW sink AS
SELECT CAST(NULL AS BIGINT) AS n, CAST(NULL AS STRING) AS s WHERE FALSE;
INSERT INTO sink
SELECT a, b FROM src;
SELECT 'unterminated tail'
"""
    declarations, inserts = plan_script(text)
    assert len(declarations) == 2 and [i.sink for i in inserts] == ["sink"]
    rows = run_script(spark, text)["sink"]
    assert rows.columns == ["n", "s"] and rows.schema["n"].dataType.simpleString() == "bigint"
    assert [tuple(r) for r in rows.collect()] == [(1, "x")]


# The payloads below are deliberately odd or broken; they are made up for the test.
def test_payloads_must_be_exactly_one_json_object(spark):
    bad = ['{"mid_id":"a"},{"_end":"1"}] {}', '{"lat":1.5},{"_end":"1"}] {}', '{"lat":1.5} {}', '{"lat":01.5}', '{"lat":1.}', '{"lat":1.5', '{"mid_id":"a"} {"mid_id":"b"}', '{"mid_id":"a"}}', '{"mid_id":"a"},{"mid_id":"b"}', "{'mid_id':'a'}", '{"lat":NaN}', "[1]", "ping", "", None]
    good = [' {"mid_id":"a"}\n', "{}", '{"mid_id":"a","mid_id":"b"}']
    rows = [("t", 0, i, v) for i, v in enumerate(bad + good)]
    got = J.decode_events(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"), J.EPOCH_EVENTS).orderBy("offset").collect()
    assert [r.reject_reason for r in got] == ["malformed"] * len(bad) + [None] * len(good)


def test_numbers_are_read_as_written(spark):
    cases = [
        ('{"lat":0.0005}', "lat", 0.0005), ('{"lat":12345678.5}', "lat", 12345678.0), ('{"os":1.50}', "os", "1.50"), ('{"os":1e3}', "os", "1e3"), ('{"os":"1.50"}', "os", "1.50"),
        ('{"x":{"mid_id":7.50},"mid_id":1.5}', "mid_id", "1.5"), ('{"mid_id": 7.50 ,"x":[1.5,{"mid_id":2}]}', "mid_id", "7.50"), ('{"os":"say \\"a\\": 5.0, b"}', "os", 'say "a": 5.0, b'),
        ('{"os":"[1] \\u00e9","lat":1.5}', "os", "[1] é"), ('{"os":"{\\"a\\":1.0}"}', "os", '{"a":1.0}'), ('{"lat":5e-4}', "lat", 0.0005), ('{"os":true,"lng":1.50}', "os", "true"), ('{"os":1.5,"os":2.50}', "os", "2.50"),
        ('{"os":null,"lat":0.5}', "lat", 0.5), ('{"ext":{"a":[1]},"os":""}', "os", ""), ('{"os":[1]}', None, None), ('{"lat":[1.5]}', None, None), ('{"lat":"[1.5]"}', None, None), ('{"lat":1e999}', None, None), ('{"user_id":1.0}', None, None),
        ('{"user_id":"12\\n"}', None, None), ('{"lat":"5.0E-4"}', None, None), ('{"os":{"a":1},"lang":"x","lang":"y"}', None, None),
    ]
    rows = [("t", 0, i, c[0]) for i, c in enumerate(cases)]
    got = J.decode_events(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"), J.EPOCH_EVENTS).orderBy("offset").collect()
    for row, (_, name, want) in zip(got, cases):
        assert row.reject_reason == (None if name else "bad value"), row
        assert name is None or row[name] == (pytest.approx(want, rel=1e-6) if isinstance(want, float) else want)


def test_milliseconds_out_of_range_give_no_time(spark):
    fn = register_ms_to_time(spark)
    assert spark.sql(f"SELECT {fn}(9223372036854775807L) IS NULL, {fn}(0L) IS NULL").first() == (True, False)


def test_inserts_bind_by_position_whatever_the_names(spark):
    from logreel.plans.etl import insert_by_position
    from logreel.plans.statements import plan_script

    query = spark.sql("SELECT id * 1.5, id AS `a.b`, id AS `a.b` FROM range(2)")
    assert [tuple(r) for r in insert_by_position(query, spark.sql("SELECT 1.0D AS x, 'a' AS y, 1 AS z").schema).collect()] == [(0.0, "0", 0), (1.5, "1", 1)]
    assert plan_script("INSERT INTO TABLE k\nSELECT 1;")[1][0].sink == "k"


@pytest.mark.parametrize("width", [1, 2, 100])
def test_late_records_arrive_after_earlier_offsets(spark, width):
    log = log_frame(spark, [
        ("t", 0, 0, 1000, None, "a"), ("t", 0, 1, 5000, None, "b"), ("t", 0, 2, 2000, None, "c"), ("t", 0, 7, 6000, None, "d"),
        ("t", 1, 0, 3000, None, "e"), ("t", 1, 1, 5000, None, "f"), ("t", 1, 2, 100, None, "g"),
    ])
    arrived = with_arrival(log, range_width=width)
    windows = assign_windows(arrived, 2, ["arrival", "partition", "offset"], arrival_buckets(arrived, width), emit_partial=True)
    got = sorted((r.window_id, r.ordinal, r.value) for r in windows.collect())
    assert got == [(0, 0, "a"), (0, 1, "e"), (1, 0, "b"), (1, 1, "c"), (2, 0, "f"), (2, 1, "g"), (3, 0, "d")]


def test_arrival_of_an_empty_log(spark):
    arrived = with_arrival(log_frame(spark, []))
    assert assign_windows(arrived, 2, ["arrival", "partition", "offset"], arrival_buckets(arrived)).count() == 0


def test_a_time_beyond_all_timestamps_gives_none(spark):
    from logreel.plans.etl import sink_rows

    rows = [("t", 0, 0, 0, None, '{"mid_id":"a","app_time":9223372036854775807}'), ("t", 0, 1, 0, None, '{"mid_id":"a","app_time":"1000"}')] * 2
    got = sink_rows(spark, log_frame(spark, rows), J.EPOCH_EVENTS, keep=["offset"]).orderBy("offset").collect()
    assert [tuple(r) for r in got] == [(0, "a", None, None), (1, "a", None, datetime(1970, 1, 1, 0, 0, 1))]


def test_requested_windows_are_decoded_once_for_all_requests(spark):
    from compare import data_dir, spark_rows
    from logreel import queries as Q
    from logreel.plans.etl import accepted, decode_events

    served = Q.replay_requested_windows(spark, data_dir("sf0.001"))
    plain = [accepted(decode_events(served.where(F.col("topic") == t), layout, keep=["request_id"])) for t, layout in ((Q.START_TOPIC, J.EPOCH_EVENTS), (Q.ISO_TOPIC, J.ISO_DECLARED_EVENTS))]
    want = plain[0].select("request_id", "mid_id", "user_id").unionByName(plain[1].select("request_id", "mid_id", "user_id"))
    assert spark_rows(Q.backfill_requested_windows(spark, data_dir("sf0.001")).drop("event_time_test")) == spark_rows(want)
