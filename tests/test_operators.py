"""Operators on small hand-built inputs, including hour-bucket edges and odd rows, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.fixtures import t
from tidemark.functions import timecols as tc
from tidemark.operators import downsample as ds
from tidemark.operators import gaps as gp


def _brute_steps(times):
    secs = sorted({math.floor((x - dt.datetime(1970, 1, 1)).total_seconds()) for x in times if x is not None})
    return list(zip(secs, secs[1:]))


def test_gaps_cross_hour_buckets_and_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for f in ("a", "b"):
        x = dt.datetime(2022, 10, 1, 22, 58, 0)
        for _ in range(400):
            x += dt.timedelta(seconds=rng.choice([0.1, 0.4, 1.0, 1.7, 3.0, 61.0, 3700.0]))
            rows.append((f, x))
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "file string, Time timestamp_ntz")
    for threshold in (0.5, 1, 2, 60, 3600):
        got = {(r["file"], r["init"], r["end"]) for r in gp.gaps(gp.second_buckets(df, ["file"]), ["file"], threshold).collect()}
        want = set()
        for f in ("a", "b"):
            want |= {(f, p, s) for p, s in _brute_steps([x for g, x in rows if g == f]) if s - p > threshold}
        assert got == want, threshold
    steps = {(r["file"], r["sec"], r["prev"]) for r in gp.steps(gp.second_buckets(df, ["file"]), ["file"]).collect()}
    want_steps = set()
    for f in ("a", "b"):
        pairs = _brute_steps([x for g, x in rows if g == f])
        want_steps |= {(f, s, p) for p, s in pairs} | {(f, pairs[0][0], None)}
    assert steps == want_steps


def test_documented_gaps(spark):
    # The three documented gaps, from files built to produce them.
    files = {
        "file_01": ["00:28:49", "00:28:50", "00:28:54", "00:28:55"],
        "file_02": ["00:32:53", "00:32:54", "00:47:39", "00:47:40"],
        "file_03": ["00:50:54", "00:50:55", "00:50:57", "00:50:58"],
    }
    df = spark.createDataFrame([(f, t(x)) for f, xs in files.items() for x in xs], "file string, Time timestamp_ntz")
    counts = {thr: gp.find_gaps(df, thr, tc.ntz(dt.datetime(2000, 1, 1))).count() for thr in (0.5, 1, 2, 4)}
    assert counts == {0.5: 9, 1: 3, 2: 2, 4: 1}
    one = {(r["file"], r["init_gap"], r["end_gap"], r["date"]) for r in gp.find_gaps(df, 1).collect()}
    assert one == {
        ("file_01", t("00:28:50"), t("00:28:54"), "20221001"),
        ("file_02", t("00:32:54"), t("00:47:39"), "20221001"),
        ("file_03", t("00:50:55"), t("00:50:57"), "20221001"),
    }


def test_gap_edge_cases(spark):
    rows = [
        ("floor_up", t("00:00:00.9")), ("floor_up", t("00:00:02.0")),
        ("floor_down", t("00:00:00.0")), ("floor_down", t("00:00:01.9")),
        ("messy", t("00:00:05")), ("messy", None), ("messy", t("00:00:00.1")), ("messy", t("00:00:00.7")),
        ("messy", t("00:00:05")),
        ("single", t("00:00:00")),
        ("midnight", t("23:59:58")), ("midnight", t("00:00:03", "2022-10-02")),
    ]
    df = spark.createDataFrame(rows, "file string, Time timestamp_ntz")
    got = {(r["file"], r["init_gap"], r["end_gap"]) for r in gp.find_gaps(df, 1.5).collect()}
    assert got == {
        ("floor_up", t("00:00:00"), t("00:00:02")),
        ("messy", t("00:00:00"), t("00:00:05")),
        ("midnight", t("23:59:58"), t("00:00:03", "2022-10-02")),
    }
    hourly = gp.find_gaps(df.where("file = 'midnight'"), 1.5, split_by="hour").first()
    assert (hourly["date"], hourly["hour"]) == ("20221001", "23")


def test_admission_keeps_whole_files(spark):
    rows = [("old", t("00:00:00")), ("old", t("00:00:10")), ("new", t("00:00:00")), ("new", t("01:00:00"))]
    df = spark.createDataFrame(rows, "file string, Time timestamp_ntz")
    got = {(r["file"], r["init_gap"]) for r in gp.find_gaps(df, 1, tc.ntz(t("00:30:00"))).collect()}
    assert got == {("new", t("00:00:00"))}


def test_documented_wide_sample_means(spark):
    rows = [
        (dt.datetime(2022, 1, 1, 0, 0, 0, 0), 9.5, 7.7, 8.2, 7.7),
        (dt.datetime(2022, 1, 1, 0, 0, 0, 100000), 9.4, 7.8, 8.1, 7.1),
        (dt.datetime(2022, 1, 1, 0, 0, 0, 200000), 9.3, 7.7, 8.1, 7.8),
    ]
    df = spark.createDataFrame(rows, "Time timestamp_ntz, var1 double, var2 double, var3 double, var4 double")
    got = {r["Signal"]: r["Value"] for r in ds.downsample(df, ["var1", "var2", "var3", "var4"], dt.datetime(2022, 1, 1)).collect()}
    assert got == pytest.approx({"var1": 9.4, "var2": 7.733333333, "var3": 8.133333333, "var4": 7.533333333})
    assert ds.downsample(df, ["var1"], dt.datetime(2022, 10, 1)).count() == 0


def test_downsampling_edge_cases(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (dt.datetime(2022, 9, 30, 23, 59, 59, 900000), 100.0, 100.0),
        (t("00:00:00.000"), 1.0, None),
        (t("00:00:00.500"), nan, None),
        (t("00:00:00.999"), 3.0, nan),
        (t("00:00:01.000"), None, 5.0),
        (t("00:00:03.000"), inf, 2.0),
        (t("00:00:03.000"), -inf, 4.0),
        (None, 9.0, 9.0),
        (t("00:00:00", "2022-10-02"), 7.0, 8.0),
    ]
    df = spark.createDataFrame(rows, "Time timestamp_ntz, a double, b double")
    got = {(r["Time"], r["Signal"]): (r["Value"], r["Date"]) for r in ds.downsample(df, ["a", "b"], dt.datetime(2022, 10, 1)).collect()}
    assert got == {
        (t("00:00:00"), "a"): (2.0, "20221001"),
        (t("00:00:01"), "b"): (5.0, "20221001"),
        (t("00:00:03"), "b"): (3.0, "20221001"),
        (t("00:00:00", "2022-10-02"), "a"): (7.0, "20221002"),
        (t("00:00:00", "2022-10-02"), "b"): (8.0, "20221002"),
    }


def test_missing_signal_column_fails(spark):
    df = spark.createDataFrame([(t("00:00:00"), 1.0)], "Time timestamp_ntz, var0 double")
    with pytest.raises(ValueError):
        ds.downsample(df, ["var0", "var1"], dt.datetime(2022, 10, 1))


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(t("02:30:00.5", "2024-03-10"), 1.0)], "Time timestamp_ntz, var0 double")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = ds.downsample(df, ["var0"], dt.datetime(2024, 1, 1)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["Time"], row["Date"]) == (t("02:30:00", "2024-03-10"), "20240310")


def _series(spark, points):
    return spark.createDataFrame([("s", int(k), float(v)) for k, v in points], "key string, sec long, Value double")


def test_parse_bounds_and_days(spark):
    df = spark.createDataFrame([("2022-10-01 00:00:01",), ("2022-10-01T23:59:59",), ("junk",), (None,)], "s string")
    got = [r[0] for r in df.select(tc.parse_bound(F.col("s"))).collect()]
    assert got == [t("00:00:01"), t("23:59:59"), None, None]
    days = spark.createDataFrame([("20221001",), ("20221331",), ("2022-10-01",), (" 20221001",)], "d string")
    assert [r[0] for r in days.select(tc.parse_day(F.col("d"))).collect()] == [t("00:00:00"), None, None, None]
