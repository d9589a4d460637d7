"""The recorder-tree source and the resuming jobs, end to end on a small tree written by the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import t
from tidemark.plans import jobs
from tidemark.sources import long_table, reports

FOLDER = "DATA/date=20221001/site-nord/Prüfstand 4+x/unit_03"


def _write(root: str, rel: str, times, unit: str = "us", extra: dict | None = None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    cols = {"Time": pa.array(times, pa.timestamp(unit))}
    for k, v in (extra or {}).items():
        cols[k] = pa.array(v, pa.float64())
    pq.write_table(pa.table(cols), path)


def _tree(scratch: str) -> str:
    root = os.path.join(scratch, "DATA")
    day = os.path.join(scratch, "DATA/date=20221001")
    _write(scratch, "DATA/date=20221001/file_01.parquet", [t(x) for x in ("00:28:49", "00:28:50", "00:28:54", "00:28:55")])
    _write(scratch, "DATA/date=20221001/file_02.parquet",
           [t(x) for x in ("00:32:53.9999995", "00:32:54", "00:47:39", "00:47:40")], unit="ns")
    _write(scratch, f"{FOLDER}/file 03.parquet", [t(x) for x in ("00:50:54", "00:50:55", "00:50:57", "00:50:58")], unit="ms")
    _write(scratch, "DATA/date=20221001/empty.parquet", [])
    # A made-up corrupted file: text under a Parquet name.
    with open(os.path.join(day, "bad.parquet"), "w") as fh:
        fh.write("this is not parquet")
    for name in ("_SUCCESS", ".rec_gone.parquet.crc", "notes.txt"):
        with open(os.path.join(day, name), "w") as fh:
            fh.write("made-up marker")
    return root


def _damage(path: str) -> None:
    """Made-up damage to the data behind a good footer."""
    with open(path, "r+b") as fh:
        fh.seek(4)
        fh.write(b"\xff" * 40)


def test_every_file_gets_an_outcome(spark, scratch_dir):
    root = _tree(scratch_dir)
    pq.write_table(pa.table({"other": [1.0]}), os.path.join(root, "date=20221001", "no_time.parquet"))
    _damage(os.path.join(root, "date=20221001", "file_01.parquet"))
    summary = jobs.run_gap_detection(spark, root, os.path.join(scratch_dir, "GAPS"), 1, start=t("00:47:40"), skip_bad_files=True)
    assert {r["file"].rsplit("/", 1)[1]: (r["outcome"], r["n_gaps"]) for r in summary.files.collect()} == {
        "file_01.parquet": ("skipped", None), "file_02.parquet": ("searched", 1), "file 03.parquet": ("searched", 1),
        "empty.parquet": ("no_new_data", None), "bad.parquet": ("skipped", None), "no_time.parquet": ("skipped", None),
    }
    assert {f for f, _, _ in _stored(spark, os.path.join(scratch_dir, "GAPS"))} == {"DATA/date=20221001/file_02.parquet", f"{FOLDER}/file 03.parquet"}


def _stored(spark, target, split_by="day"):
    stored = reports.read_reports(spark, target, split_by)
    return set() if stored is None else {(r["file"], r["init_gap"], r["end_gap"]) for r in stored.collect()}


def test_new_gaps_join_stored_records_without_being_grouped(spark):
    schema, second = "file string, init_gap timestamp_ntz, end_gap timestamp_ntz, date string", "2022-10-02"
    new = [(file, t("00:00:01"), t("00:00:05"), "20221001") for file in ("a", "e", None)]
    unparsable = ("old", None, t("00:00:09"), "20221001")
    misfiled, beside = (("b", t("00:00:01", second), t("00:00:05", second), day) for day in ("20221001", "20221002"))
    untouched = ("d", t("00:00:01", "2022-10-03"), t("00:00:05", "2022-10-03"), "20221003")
    kept = ("c", *beside[1:])
    found = spark.createDataFrame(new, schema)
    history = spark.createDataFrame([new[0], new[2], new[2], unparsable, unparsable, misfiled, kept, untouched], schema)
    content = jobs._placed(found, history, found.select("date").distinct(), ["file"], ["date"])
    assert sorted(map(tuple, content.collect()), key=str) == sorted([*new, unparsable, beside, kept], key=str)
    assert content._jdf.queryExecution().optimizedPlan().nodeName() == "Union"


def test_hourly_reports_and_json_arrays(spark, scratch_dir):
    rows = spark.createDataFrame([("midnight", t("23:59:58")), ("midnight", t("00:00:03", "2022-10-02"))],
                                 "file string, Time timestamp_ntz")
    target = os.path.join(scratch_dir, "HOURLY")
    jobs.update_gap_reports(spark, rows, target, min_gap_seconds=1.5, split_by="hour")
    assert os.path.isdir(os.path.join(target, "date=20221001", "hour=23"))
    arrays = os.path.join(scratch_dir, "ARRAYS")
    jobs.update_gap_reports(spark, rows, arrays, 1.5, layout="array")
    with open(os.path.join(arrays, "date=20221001", "20221001_000000.json"), encoding="utf-8") as fh:
        assert json.load(fh) == [{"file": "midnight", "init_gap": "2022-10-01 23:59:58", "end_gap": "2022-10-02 00:00:03"}]
    back = reports.read_reports(spark, arrays, layout="array").collect()
    assert [(r["file"], r["init_gap"], r["date"]) for r in back] == [("midnight", t("23:59:58"), "20221001")]


def _f2(spark, extra=()):
    nan, inf = float("nan"), float("inf")
    rows = [
        (dt.datetime(2022, 9, 30, 23, 59, 59, 900000), 100.0, 100.0),
        (t("00:00:00.000"), 1.0, None), (t("00:00:00.500"), nan, None), (t("00:00:00.999"), 3.0, nan),
        (t("00:00:01.000"), None, 5.0), (t("00:00:03.000"), inf, 2.0), (t("00:00:03.000"), -inf, 4.0),
        (None, 9.0, 9.0), (t("00:00:00", "2022-10-02"), 7.0, 8.0), *extra,
    ]
    return spark.createDataFrame(rows, "Time timestamp_ntz, a double, b double")


def _long(spark, target):
    return {(r["Time"], r["Signal"]): r["Value"] for r in long_table.read_long(spark, target).collect()}


def test_downsample_job_reruns(spark, scratch_dir):
    target = os.path.join(scratch_dir, "Out_Data")
    jobs.update_long_table(spark, _f2(spark), target, ["a", "b"])
    before = _long(spark, target)
    assert len(before) == 5
    jobs.update_long_table(spark, _f2(spark, [(t("00:00:00.5", "2022-10-02"), 9.0, None)]), target, ["a", "b"])
    after = _long(spark, target)
    assert after.pop((t("00:00:00", "2022-10-02"), "a")) == 8.0
    before.pop((t("00:00:00", "2022-10-02"), "a"))
    assert after == before
    other = os.path.join(scratch_dir, "Out_A")
    jobs.update_long_table(spark, _f2(spark), other, ["a"])
    jobs.update_long_table(spark, _f2(spark), other, ["a", "b"])
    assert len(_long(spark, other)) == 5


def test_new_means_are_counted_in_one_read(spark, scratch_dir, monkeypatch):
    target, reads, frame = os.path.join(scratch_dir, "Out_Data"), [], type(spark.range(1))
    for name in ("collect", "count"):
        monkeypatch.setattr(frame, name, lambda df, action=getattr(frame, name): reads.extend(df.inputFiles()[:1]) or action(df))
    summary = jobs.update_long_table(spark, _f2(spark), target, ["a", "b"])
    monkeypatch.undo()
    assert len(reads) == 1
    assert summary.rows_written == 5 and summary.partitions == [(day, signal) for day in ("20221001", "20221002") for signal in "ab"]
    before = _long(spark, target)
    summary = jobs.update_long_table(spark, _f2(spark).where("Time is null"), target, ["a", "b"])
    assert (summary.rows_written, summary.partitions, _long(spark, target)) == (0, [], before)


def test_quarantine_split_round_trips(spark, scratch_dir):
    from tests.conftest import data_dir
    from tidemark.plans import quality

    samples = spark.read.parquet(os.path.join(data_dir("odd"), "signal_samples.parquet"))
    target = os.path.join(scratch_dir, "split")
    quality.split_quarantine(samples, target)
    clean, held = (spark.read.parquet(f"{target}/part={part}") for part in ("clean", "quarantined"))
    back = clean.unionByName(held)
    assert back.drop("reason").exceptAll(samples).count() == 0 and samples.exceptAll(back.drop("reason")).count() == 0
    assert clean.where("reason IS NOT NULL").count() == held.where("reason IS NULL").count() == 0 < held.count()


def test_quarantine_without_bad_rows_is_an_empty_table(spark, scratch_dir):
    from tidemark.plans import quality

    target = os.path.join(scratch_dir, "split")
    quality.split_quarantine(spark.createDataFrame([("a", t("00:00:00.100"))], "file string, Time timestamp_ntz"), target)
    held = spark.read.parquet(f"{target}/part=quarantined")
    assert held.columns == ["file", "Time", "reason"] and held.count() == 0
    assert spark.read.parquet(f"{target}/part=clean").count() == 1


def test_replayed_gap_runs_find_the_seconds_once(spark, scratch_dir, monkeypatch):
    samples = spark.createDataFrame(
        [(file, t(f"00:00:0{second}.100")) for file in "ab" for second in (0, 1, 5)], "file string, Time timestamp_ntz"
    )
    day = dt.datetime(2022, 10, 10)
    listing = spark.createDataFrame([("a", day), ("b", day + dt.timedelta(days=1))], "path string, modified_at timestamp_ntz")
    one_by_one, at_once = (os.path.join(scratch_dir, name) for name in ("one_by_one", "at_once"))
    jobs.replay_arrivals(samples, listing, lambda visible: jobs.update_gap_reports(spark, visible, one_by_one))
    calls, find = [], jobs.gp.second_buckets
    monkeypatch.setattr(jobs.gp, "second_buckets", lambda *args: calls.append(args) or find(*args))
    assert len(jobs.replay_gap_reports(spark, samples, listing, at_once)) == 2
    assert len(calls) == 1
    found, want = (sorted(map(tuple, jobs.reports.read_reports(spark, target).collect())) for target in (at_once, one_by_one))
    assert found == want and {row[0] for row in found} == {"a", "b"}


def test_unreadable_history_fails_and_empty_history_is_none(spark, scratch_dir):
    target = os.path.join(scratch_dir, "Out_Data")
    os.makedirs(target)
    assert long_table.read_long(spark, target) is None
    part = os.path.join(target, "Date=20221001", "Signal=a")
    os.makedirs(part)
    # A made-up corrupted history file.
    with open(os.path.join(part, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        jobs.update_long_table(spark, _f2(spark), target, ["a", "b"])


def test_downsampling_from_a_tree_with_mixed_time_units(spark, scratch_dir):
    root = os.path.join(scratch_dir, "DATA")
    times = [t("00:00:00.100"), t("00:00:00.900"), t("00:00:01.500"), t("23:59:59.999")]
    _write(scratch_dir, "DATA/date=20221001/u/us.parquet", times, "us", {"var0": [1.0, 3.0, 5.0, 7.0]})
    _write(scratch_dir, "DATA/date=20221001/u/ns.parquet", times, "ns", {"var0": [2.0, float("nan"), None, 9.0]})
    _write(scratch_dir, "DATA/date=20221001/v/ms.parquet", [t("00:00:00.250")], "ms", {"var1": [4.0]})
    target = os.path.join(scratch_dir, "Out_Data")
    summary = jobs.run_downsampling(spark, root, target, ["var0", "var1"])
    got = {(r["Time"], r["Signal"]): r["Value"] for r in long_table.read_long(spark, target).collect()}
    assert got == {
        (t("00:00:00"), "var0"): 2.0,
        (t("00:00:01"), "var0"): 5.0,
        (t("23:59:59"), "var0"): 8.0,
        (t("00:00:00"), "var1"): 4.0,
    }
    assert summary.rows_written == 4
    gaps = jobs.run_gap_detection(spark, root, os.path.join(scratch_dir, "GAPS"), min_gap_seconds=1)
    assert gaps.rows_written == 2


def test_misspelt_signal_fails_the_tree_job(spark, scratch_dir):
    root = _tree(scratch_dir)
    with pytest.raises(ValueError):
        jobs.run_downsampling(spark, root, os.path.join(scratch_dir, "Out"), ["var0", "Var1"], skip_bad_files=True)


def test_json_array_files_round_trip_many_days(spark, scratch_dir):
    from tests.conftest import data_dir
    from tidemark.plans import gap_detection

    found = gap_detection.detect_gaps(spark, data_dir("sf0.01"))
    target = os.path.join(scratch_dir, "ARRAYS")
    named = reports.array_file(F.col("date"), F.col("init_gap"), "day")
    reports.write_json_arrays(found.withColumn("report_file", named), target)
    expected = {r["date"]: json.loads(r["report"]) for r in reports.as_json_arrays(found).collect()}
    assert sorted(p for p in os.listdir(target) if p.startswith("date=")) == sorted(f"date={d}" for d in expected)
    for day, objects in expected.items():
        with open(os.path.join(target, f"date={day}", f"{day}_000000.json"), encoding="utf-8") as fh:
            assert json.load(fh) == objects
