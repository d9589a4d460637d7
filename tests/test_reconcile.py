"""Outage levels, reported gaps and deletable days on small recordings, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.fixtures import t
from tidemark.operators import gaps as gp
from tidemark.operators.sweep import levels
from tidemark.plans import outages, reconcile

START = dt.datetime(2022, 10, 1, 23)


def _at(second: int) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


def test_levels_across_days(spark):
    rng = random.Random(2)
    changes = [(rng.randrange(-200_000, 400_000), rng.choice([-1, 0, 1]), rng.choice([-2, 0, 2])) for _ in range(300)]
    changes += [(86_400, 1, 0), (86_400, -1, 0), (90_000, 3, 1)]
    found = levels(spark.createDataFrame(changes, "at long, a long, b long"), ["a", "b"]).orderBy("first").collect()
    want, cuts = [], sorted({c[0] for c in changes})
    for first, following in zip(cuts, cuts[1:]):
        level = tuple(sum(c[i] for c in changes if c[0] <= first) for i in (1, 2))
        if want and want[-1][2:] == level:
            want[-1] = want[-1][0], following - 1, *level
        else:
            want.append((first, following - 1, *level))
    assert [tuple(r) for r in found] == want[want[0][2:] == (0, 0) :]


def test_silent_recorders_second_by_second(spark):
    """Made-up recorders, some silent across midnight."""
    rng, seconds = random.Random(4), {}
    for folder in "abcd":
        at, seen = rng.randrange(500), set()
        while at < 9000:
            seen |= {*range(at, at + rng.randrange(1, 300))}
            at = max(seen) + rng.choice([2, 60, 61, 700, 2000])
        seconds[folder] = sorted(seen)
    rows = spark.createDataFrame([(f, _at(s)) for f, all_ in seconds.items() for s in all_], "folder string, Time timestamp_ntz")
    silent = {f: {x for p, s in zip(all_, all_[1:]) if s - p > 60 for x in range(p + 1, s)} for f, all_ in seconds.items()}
    want = {}
    for second in range(12_000):
        n = sum(second in s for s in silent.values())
        if n:
            want[_at(second)] = n, sum(all_[0] <= second <= all_[-1] for all_ in seconds.values())
    found, ends = {}, []
    for r in outages.silent_recorders(gp.second_buckets(rows, ["folder"])).orderBy("first_second").collect():
        if ends and ends[-1][0] + dt.timedelta(seconds=1) == r.first_second:
            assert ends[-1][1:] != (r.n_silent, r.n_recorders)
        ends.append((r.last_second, r.n_silent, r.n_recorders))
        for i in range(int((r.last_second - r.first_second).total_seconds()) + 1):
            found[r.first_second + dt.timedelta(seconds=i)] = r.n_silent, r.n_recorders
    assert found == want


def test_reported_gaps(spark):
    """A gap over several hours, bounds in hours without samples, reversed and missing bounds, a file without times."""
    seen = [0, 1, 5, 7200, 7201, 30_000]
    samples = spark.createDataFrame([("a", _at(s)) for s in seen] + [("untimed", None)], "file string, Time timestamp_ntz")
    cases = {
        (0, 5): ("filled", 1), (5, 7200): ("confirmed", 0), (5, 7000): ("shifted", 0), (4000, 20_000): ("filled", 2), (7201, 30_000): ("confirmed", 0),
        (0, 1): ("confirmed", 0), (5, 1): ("shifted", 0), (5, 5): ("shifted", 0), (10_000, 12_000): ("shifted", 0), (-9000, 90_000): ("filled", 6),
    }
    rows = [("a", _at(p), _at(s)) for p, s in cases] + [("a", _at(0), None), ("b", None, _at(1)), ("A", _at(0), _at(1)), ("untimed", _at(0), _at(1))]
    table = spark.createDataFrame([*rows, rows[0]], "file string, init_gap timestamp_ntz, end_gap timestamp_ntz")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reconcile.judge_gaps(table, samples).collect()}
    want = dict(zip(rows, [*cases.values(), ("incomplete", None), ("incomplete", None), ("no_file", None), ("shifted", 0)]))
    assert found == want and reconcile.judge_gaps(table, samples).count() == len(rows)


def test_days_held(spark):
    nan, inf = float("nan"), float("inf")
    samples = spark.createDataFrame(
        [
            ("d1", t("00:00:00.1"), 1.0, inf), ("d2", t("00:00:00.9"), 3.0, None), ("d2", t("00:00:01"), nan, 5.0), ("d3", t("00:00:02"), inf, None),
            ("d3", t("00:00:02"), -inf, nan), ("d4", None, 1.0, 1.0), ("d4", dt.datetime(1970, 1, 1), 1.0, 1.0), ("d5", t("00:00:03"), 4.0, None),
            ("d6", t("00:00:04"), 4.0, None), ("d7", t("00:00:05"), 1e9, None),
        ],
        "date string, Time timestamp_ntz, a double, b double",
    )
    stored = [(t("00:00:00"), 2.0, "a"), (t("00:00:00"), 2.0000001, "a"), (t("00:00:00"), inf, "b"), (t("00:00:03"), 4.0, "a"), (t("00:00:03"), 4.1, "a")]
    stored += [(t("00:00:04"), nan, "a"), (t("00:00:05"), 1e9 + 100, "a")]
    found = reconcile.days_held(samples, spark.createDataFrame(stored, "Time timestamp_ntz, Value double, Signal string"), ("a", "b"))
    assert {tuple(r) for r in found.collect()} == {
        ("d1", 2, 2, True), ("d2", 2, 1, False), ("d3", 0, 0, True), ("d4", 0, 0, True), ("d5", 1, 0, False), ("d6", 1, 0, False), ("d7", 1, 1, True),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(outages.outage_timeline(spark, folder), duck(outages.OUTAGE_TIMELINE_SQL, folder))
    assert_same(reconcile.reconcile_gap_reports(spark, folder), duck(reconcile.RECONCILE_GAP_REPORTS_SQL, folder))
