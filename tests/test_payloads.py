"""Payload fields, recovery of rejected records and cell changes on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest

from logreel.functions.json_decode import EPOCH_EVENTS, STRICT_ISO_EVENTS, accepted, decode_events
from logreel.operators import cells as C
from logreel.operators.payloads import field_profile
from logreel.plans.etl import recovered_rows
from logreel.schemas import EVENT_FIELD_NAMES, LOG_SCHEMA

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def log(spark, payloads, topic="t"):
    return spark.createDataFrame([(topic, 0, i, T0, None, p) for i, p in enumerate(payloads)], LOG_SCHEMA)


def test_profile_counts_own_keys_by_type(spark):
    payloads = [
        '{"a":"1","A":1,"b":-1.5e3,"n":null}', '{"a":true,"a":"last"}', '{"a" : {"inner":"x"}, "b":[1,"2"], "c\\u0041\\\\":"{"}',
        '{"a":": \\"b\\": 5, ","b":false}', '{"a":"1"} {}', "[1]", "", None, "{}", '{"b":01}', '{"a":"' + "long " * 20_000 + '\\n"}',
    ]
    records = log(spark, payloads)
    got = field_profile(records.unionByName(records), ["a"]).drop("topic", "first_seen", "last_seen").collect()
    # field, declared, records, strings, numbers, booleans, nulls, objects, arrays
    assert {tuple(r) for r in got} == {
        ("a", True, 5, 4, 0, 0, 0, 1, 0), ("A", False, 1, 0, 1, 0, 0, 0, 0), ("b", False, 3, 0, 1, 1, 0, 0, 1),
        ("n", False, 1, 0, 0, 0, 1, 0, 0), ("cA\\", False, 1, 1, 0, 0, 0, 0, 0),
    }


def test_text_that_looks_like_json_stays_text(spark):
    payloads = ['{"mid_id":":1.5,x","lat":1e1}', '{"mid_id":[1],"mid_id":":[","lat":"1.5"}', '{"os\\\\":2.5,"mid_id":2.50}', '{"mid_id":"s","lat":null}']
    rows = accepted(decode_events(log(spark, payloads), EPOCH_EVENTS)).select("offset", "mid_id", "lat").collect()
    assert {tuple(r) for r in rows} == {(0, ":1.5,x", 10.0), (1, ":[", 1.5), (2, "2.50", None), (3, "s", None)}


def test_recovery_names_faulty_fields_and_keeps_the_others(spark):
    payloads = [
        '{"mid_id":"a","user_id":"7","app_time":1000,"lng":"x"}', '{"mid_id":{"x":1},"user_id":7.5,"app_time":"0","lat":1e2}', '{"mid_id":7.50,"user_id":true,"lat":"1e2"}',
        '{"mid_id":"fine"}', '{"mid_id":"cut"', None, '{"user_id":99999999999,"mid_id":null}',
    ]
    records = log(spark, payloads)
    got = recovered_rows(records.unionByName(records), EPOCH_EVENTS).drop("topic", "partition").collect()
    second, epoch = datetime(1970, 1, 1, 0, 0, 1), datetime(1970, 1, 1)
    assert sorted((r[0], r[1], r[2], r[3], tuple(r[4])) for r in got) == [
        (0, "a", 7, second, ("lng",)), (1, None, None, epoch, ("mid_id", "user_id")), (2, "7.50", None, None, ("user_id", "lat")), (6, None, None, None, ("user_id",)),
    ]


def test_strict_recovery_names_absent_fields(spark):
    others = ",".join(f'"{n}":null' for n in EVENT_FIELD_NAMES if n not in ("mid_id", "gmail", "app_time"))
    payloads = [
        f'{{"mid_id":"a","app_time":"2025-03-03T08:00:00+08:00",{others}}}', f'{{"mid_id":"b","app_time":5,{others}}}',
        f'{{"mid_id":"c","gmail":"g","app_time":"soon",{others}}}', f'{{"mid_id":"d","gmail":null,"app_time":null,{others}}}',
    ]
    got = recovered_rows(log(spark, payloads), STRICT_ISO_EVENTS).select("mid_id", "event_time_test", "faults").collect()
    assert sorted((r[0], r[1], tuple(r[2])) for r in got) == [("a", T0.replace(tzinfo=None), ("gmail",)), ("b", None, ("gmail", "app_time")), ("c", None, ("app_time",))]


@pytest.mark.parametrize("span", [1, 3, 1000])
def test_changes_lead_from_the_stored_cells_to_the_loaded_ones(spark, span):
    rng = random.Random(8)
    cells = ["busy", "new", "rare", "untouched"]
    stored = [(c, "cf", "q", v, n) for c in cells if c != "new" for n, v in ((3, "old"), (9, "x"))]
    writes = [("busy", "cf", "q", rng.choice(["x", "X", ""]), w, o) for w in range(20) for o in range(3)]
    writes += [("new", "cf", "q", "", 5, 0), ("rare", "cf", "q", "y", 11, 0), ("rare", "cf", "q", "x", 11, 1), ("rare", "cf", "q", "z", 19, 7)]
    key = "row_key string, family string, qualifier string, value string"
    got = C.changes(spark.createDataFrame(stored, f"{key}, version long"), spark.createDataFrame(writes, f"{key}, window_id long, ordinal int"), span).collect()
    want, now = set(), {c: "x" for c in cells if c != "new"}
    for window in range(20):
        after = now | {c: v for c, _, _, v, w, _ in sorted(writes, key=lambda r: r[5]) if w == window}
        want |= {(window, c, "cf", "q", now.get(c), v) for c, v in after.items() if now.get(c) != v}
        now = after
    assert len(got) == len(want) and {tuple(r) for r in got} == want
