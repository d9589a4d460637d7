"""A run that stops while it replaces stored partitions, and output paths of settings."""

from __future__ import annotations

import datetime as dt
import json
import shutil

import pytest

from tidemark.plans import jobs, settings
from tidemark.sources import fs, long_table, reports


def _samples(spark, seconds):
    start = dt.datetime(2022, 10, 5, 12)
    rows = [("a", start + dt.timedelta(seconds=s), float(s)) for s in seconds]
    return spark.createDataFrame(rows, "file string, Time timestamp_ntz, var0 double")


def _stops_after_deleting(folder):
    def write(*_):
        shutil.rmtree(folder)
        raise KeyboardInterrupt

    return write


def test_stopped_gap_run_keeps_earlier_reports(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "reports")
    jobs.update_gap_reports(spark, _samples(spark, [0, 5, 6]), target, 1.5)
    with monkeypatch.context() as patch:
        patch.setattr(reports, "write_reports", _stops_after_deleting(f"{target}/date=20221005"))
        with pytest.raises(KeyboardInterrupt):
            jobs.update_gap_reports(spark, _samples(spark, [6, 20]), target, 1.5)
    assert reports.read_reports(spark, target) is None
    for _ in range(2):
        jobs.update_gap_reports(spark, _samples(spark, [20, 21]), target, 1.5)
        stored = reports.read_reports(spark, target).collect()
        assert sorted((r["init_gap"].second, r["end_gap"].second) for r in stored) == [(0, 5), (6, 20)]


def test_stopped_downsampling_is_finished_by_the_next_run(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "long")
    jobs.update_long_table(spark, _samples(spark, [0, 1]), target, ["var0"])
    with monkeypatch.context() as patch:
        patch.setattr(long_table, "write_long", _stops_after_deleting(f"{target}/Date=20221005"))
        with pytest.raises(KeyboardInterrupt):
            jobs.update_long_table(spark, _samples(spark, [0, 1, 2]), target, ["var0"])
    jobs.update_long_table(spark, _samples(spark, []), target, ["var0"])
    assert sorted(r["Value"] for r in long_table.read_long(spark, target).collect()) == [0.0, 1.0, 2.0]


def _arrays(folder):
    return {path.relative_to(folder).as_posix(): json.loads(path.read_text()) for path in folder.glob("date=*/*.json")}


def test_hourly_array_reports_resume_and_survive_a_stop(spark, tmp_path, monkeypatch):
    old = [
        {"file": "gone", "init_gap": "2022-10-05 12:00:01", "end_gap": "2022-10-05T12:00:09"},
        {"file": "gone", "init_gap": "2022-10-05 12:00:01", "end_gap": None},
    ]
    for name in ("date=20221005/20221005_120000.json", "date=20221004/20221005_120000.json"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(json.dumps(old, indent=4))
    rows, replace = _samples(spark, [0, 5, 3599, 3700, 7300, 7301]), fs.replace

    def stops_at_the_second_file(spark, source, target):
        if target.endswith("130000.json"):
            raise KeyboardInterrupt
        replace(spark, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "replace", stops_at_the_second_file)
        with pytest.raises(KeyboardInterrupt):
            jobs.update_gap_reports(spark, rows, str(tmp_path), 1.5, "hour", layout="array")
    assert len(_arrays(tmp_path)["date=20221005/20221005_120000.json"]) == 5
    for _ in range(2):
        summary = jobs.update_gap_reports(spark, rows, str(tmp_path), 1.5, "hour", layout="array")
        stored = _arrays(tmp_path)
        assert stored["date=20221004/20221005_120000.json"] == old
        found = {name: [(r["file"], r["init_gap"][-5:], r["end_gap"] and r["end_gap"][-5:]) for r in rows] for name, rows in stored.items()}
        assert found.pop("date=20221004/20221005_120000.json") and found == {
            "date=20221005/20221005_120000.json": [
                ("a", "00:00", "00:05"), ("gone", "00:01", None), ("gone", "00:01", "00:09"), ("a", "00:05", "59:59"), ("a", "59:59", "01:40"),
            ],
            "date=20221005/20221005_130000.json": [("a", "01:40", "01:40")],
        }
        assert summary.resume_from == dt.datetime(2022, 10, 5, 13, 1, 40)
    assert reports.read_reports(spark, str(tmp_path), "hour", "array").count() == 8


def test_output_paths_stay_below_their_root():
    assert settings.resolve_path("s3://bucket/out", "./GAPS/") == "s3://bucket/out/GAPS"
    assert settings.resolve_path("/data/out/", "a/../b") == "/data/out/b"
    for path in ("/elsewhere", "../up", "a/../../up", "s3://other/x"):
        with pytest.raises(ValueError):
            settings.resolve_path("/data/out", path)
