"""Device reports and group lag on small rows with results written by hand or by brute force."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from itertools import groupby

import pytest

from logreel.operators import devices as D
from logreel.operators import groups as G
from logreel.operators.percentiles import percentiles

T0 = datetime(2025, 3, 3, 23, 30, tzinfo=timezone.utc)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def test_activity_counts_devices_once_and_nulls_as_items(spark):
    rows = [("a", "1", at(0)), ("a", "1", at(1)), ("a", None, at(2)), ("A", "1", at(3)), (None, "2", at(4)), ("a", "1", at(40))]
    got = D.daily_activity(spark.createDataFrame(rows, "mid_id string, version string, timestamp timestamp"), ["version"]).collect()
    first, second = date(2025, 3, 3), date(2025, 3, 4)
    assert {tuple(r) for r in got} == {
        (first, "all", None, 5, 2), (first, "version", "1", 3, 2), (first, "version", None, 1, 1), (first, "version", "2", 1, 0),
        (second, "all", None, 1, 1), (second, "version", "1", 1, 1),
    }


def test_retention_counts_each_day_once(spark):
    day = 24 * 60
    rows = [("a", at(0)), ("a", at(1)), ("a", at(2 * day)), ("b", at(1)), ("c", at(day)), ("c", at(2 * day)), (None, at(0))]
    got = D.retention(spark.createDataFrame(rows, "mid_id string, timestamp timestamp")).collect()
    first, second = date(2025, 3, 3), date(2025, 3, 4)
    assert {tuple(r) for r in got} == {(first, 0, 2, 2), (first, 2, 2, 1), (second, 0, 1, 1), (second, 1, 1, 1)}


@pytest.mark.parametrize("span", ["minute", "hour", "year"])
def test_periods_join_across_spans(spark, span):
    rng = random.Random(5)
    rows = [(d, rng.choice(["1", "1", "1", "1.0", "2", None]), at(rng.randrange(0, 300, 3) if d != "quiet" else 700 * i), i) for i in range(150) for d in ("busy", "quiet", None)]
    got = D.periods(spark.createDataFrame(rows, "mid_id string, version string, timestamp timestamp, offset long"), "version", ["offset"], span).collect()
    want = set()
    for device in ("busy", "quiet"):
        own = sorted((t, i, v) for d, v, t, i in rows if d == device and v is not None)
        runs = [next(run) for _, run in groupby(own, key=lambda r: r[2])]
        for n, ((begin, _, version), after) in enumerate(zip(runs, [*runs[1:], (None,)]), start=1):
            want.add((device, n, version, begin.replace(tzinfo=None), after[0] and after[0].replace(tzinfo=None)))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("width", [2, 1000])
def test_lag_at_each_commit(spark, monkeypatch, width):
    monkeypatch.setattr(G.records_below, "__defaults__", (width,))
    log = [("t", 0, o, at(m)) for o, m in [(5, 0), (6, 10), (8, 5), (9, 20), (9, 20), (12, 200)]] + [("u", 1, 0, at(0))]
    commits = [
        (4, -1, None), (10, 6, None), (10, 6, "again"), (12, 9, None), (199, 100, None), (-5, 5, None), (500, 8, None), (500, 13, None),
    ]
    history = [("g", "t", 0, at(m), o, note) for m, o, note in commits] + [("g", "gone", 0, at(0), 0, None)]
    got = G.lag_history(
        spark.createDataFrame(history, "group_id string, topic string, partition int, commit_time timestamp, committed_offset long, metadata string"),
        spark.createDataFrame(log, "topic string, partition int, offset long, timestamp timestamp"),
    )
    minutes = lambda t: round((t - T0.replace(tzinfo=None)).total_seconds() / 60)
    # After 4 minutes offset 6 is the first that came later; 8 came at 5 but lies behind it.
    assert {(minutes(r.commit_time), r.committed_offset, r.end_offset, r.lag) for r in got.collect()} == {
        (4, -1, 6, 1), (10, 6, 9, 2), (12, 9, 9, 0), (199, 100, 12, 0), (-5, 5, 5, 0), (500, 8, 13, 3), (500, 13, 13, 0),
    }
    assert got.count() == 7


@pytest.mark.parametrize("width", [1, 7, 100_000])
def test_percentiles_are_values_that_occur(spark, width):
    rng = random.Random(3)
    sizes = {"one": 1, "two": 2, "hundred": 100, None: 101, "same": 50}
    rows = [(g, 5 if g == "same" else rng.randrange(-40, 60)) for g, n in sizes.items() for _ in range(n)] + [("one", None), ("none", None)]
    got = percentiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", [1, 50, 95, 99, 100], width).collect()
    want = set()
    for group in sizes:
        own = sorted(v for g, v in rows if g == group and v is not None)
        for p in (1, 50, 95, 99, 100):
            want.add((group, p, next(v for v in own if sum(x <= v for x in own) * 100 >= p * len(own))))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_delays_set_wrong_clocks_apart(spark):
    day = D.MOST_DELAY_MS
    rows = [(at(0), "4G", d) for d in (10, 20, 30, 40, -1, day, day + 1, None)] + [(at(0), None, -5), (at(40), "4G", 0)]
    got = D.delivery_delays(spark.createDataFrame(rows, "timestamp timestamp, network string, delay_ms long")).collect()
    first, second = date(2025, 3, 3), date(2025, 3, 4)
    assert {tuple(r) for r in got} == {(first, "4G", 8, 3, 30, day, day), (first, None, 1, 1, None, None, None), (second, "4G", 1, 0, 0, 0, 0)}


def test_profiles_keep_the_last_known_value_of_each_field(spark):
    rows = [
        ("a", at(0), 1, "x", "4G", None), ("a", at(5), 2, None, "", (1.0, 2.0)), ("a", at(5), 1, "y", "5G", None), ("a", at(3), 9, "late", None, (7.0, 7.0)),
        ("A", at(1), 3, None, None, None), (None, at(1), 4, "z", "4G", None),
    ]
    log = spark.createDataFrame(rows, "mid_id string, timestamp timestamp, offset long, os string, network string, place struct<lng: float, lat: float>")
    parts = [D.last_known(log.where(c), ["os", "network", "place"], ["offset"]) for c in ("offset > 1", "offset < 4", "offset = 2")]
    got = D.profiles(D.combine_known(parts[0].unionByName(parts[1]).unionByName(parts[2]))).collect()
    naive = lambda m: at(m).replace(tzinfo=None)
    assert {tuple(r) for r in got} == {("a", naive(0), naive(5), "y", "", 1.0, 2.0), ("A", naive(1), naive(1), None, None, None, None)}
