"""Settings validation against a plain-Python reading of the rules, and per-setting runs against
single-setting runs of the operators."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tidemark import SIGNALS
from tidemark.functions import paths
from tidemark.plans import settings as st
from tidemark.sources import long_table, reports

UNITS = {"s": 1, "sec": 1, "secs": 1, "second": 1, "seconds": 1, "min": 60, "mins": 60, "minute": 60,
         "minutes": 60, "h": 3600, "hour": 3600, "hours": 3600}


def _day(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d")
    except ValueError:
        return None


def _threshold(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*([A-Za-z]+)", text.strip(" "))
    if not m or m.group(2).lower() not in UNITS:
        return None
    value = float(m.group(1)) * UNITS[m.group(2).lower()]
    return value if value > 0 else None


def _rows(name, scale):
    return pq.read_table(os.path.join(data_dir(scale), f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gap_settings_validation(spark, scale):
    got = {r["setting_id"]: r.asDict() for r in st.validate_gap_settings(spark, data_dir(scale)).collect()}
    for r in _rows("gap_settings", scale):
        thr, split, start = _threshold(r["minimal_time_gap"]), r["split_data_stored_by"], _day(r["start_date"])
        split = split if split in ("day", "hour") else None
        reason = "threshold" if thr is None else "split" if split is None else "start" if start is None else None
        g = got[r["setting_id"]]
        assert (g["valid"], g["reason"], g["split"], g["start"]) == (reason is None, reason, split, start), r
        assert g["threshold_seconds"] == pytest.approx(thr) if thr is not None else g["threshold_seconds"] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_downsample_settings_validation(spark, scale):
    got = {r["setting_id"]: r.asDict() for r in st.validate_downsample_settings(spark, data_dir(scale)).collect()}
    for r in _rows("downsample_settings", scale):
        start = _day(r["start_reading_date"])
        listed = r["signals_to_include"]
        sig_ok = bool(listed) and all(s in SIGNALS for s in listed)
        reason = "start" if start is None else "time_column" if r["time_column"] != "Time" else (
            "signals" if not sig_ok else None)
        signals = list(dict.fromkeys(listed)) if sig_ok else None
        g = got[r["setting_id"]]
        assert (g["valid"], g["reason"], g["start"], g["signals"]) == (reason is None, reason, start, signals), r


def test_gap_settings_runs_and_writes(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = st.detect_gaps_from_settings(spark, folder, output_root=scratch_dir)
    checked = {r["setting_id"]: r for r in st.validate_gap_settings(spark, folder).collect()}
    counts = {r["setting_id"]: r["count"] for r in out.groupBy("setting_id").count().collect()}
    assert set(counts) <= {k for k, v in checked.items() if v["valid"]}
    # A larger threshold with the same start never adds gaps.
    by_start = {}
    for k, v in checked.items():
        if v["valid"]:
            by_start.setdefault(v["start"], []).append((v["threshold_seconds"], counts.get(k, 0)))
    for runs in by_start.values():
        runs.sort()
        assert all(a[1] >= b[1] for a, b in zip(runs, runs[1:]))
    # Hourly runs carry an hour; daily runs do not. The written reports read back as the run's rows.
    for sid, v in checked.items():
        if not v["valid"] or not counts.get(sid):
            continue
        run = out.where(f"setting_id = {sid}")
        assert run.where("hour IS NULL").count() == (run.count() if v["split"] == "day" else 0)
    setting = spark.read.parquet(os.path.join(folder, "gap_settings.parquet")).where("setting_id = 2").first()
    stored = reports.read_reports(spark, os.path.join(scratch_dir, setting["output_data"]), "day")
    written = out.where("setting_id = 2").drop("setting_id", "hour")
    assert stored.exceptAll(written).count() == 0 and written.exceptAll(stored).count() == 0


def test_downsample_settings_runs_and_writes(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = st.downsample_from_settings(spark, folder, output_root=scratch_dir)
    assert out.groupBy("setting_id", "Time", "Signal").count().where("count > 1").count() == 0
    ids = {r[0] for r in out.select("setting_id").distinct().collect()}
    valid = {r["setting_id"] for r in st.validate_downsample_settings(spark, folder).where("valid").collect()}
    assert ids <= valid
    # Setting 4 lists var1 twice; its rows are those of var1 and var3 from its start, written once.
    four = out.where("setting_id = 4")
    assert {r[0] for r in four.select("Signal").distinct().collect()} <= {"var1", "var3"}
    stored = long_table.read_long(spark, os.path.join(scratch_dir, "Out_Data_dups"))
    assert stored.exceptAll(four.drop("setting_id")).count() == 0


def test_rejected_settings_are_reported_before_runs(spark, caplog):
    import logging

    with caplog.at_level(logging.WARNING, logger="tidemark.plans.settings"):
        st.detect_gaps_from_settings(spark, data_dir("sf0.001"))
    reported = {int(m.split()[1]) for m in caplog.messages if "rejected" in m}
    invalid = {r["setting_id"] for r in st.validate_gap_settings(spark, data_dir("sf0.001")).where("NOT valid").collect()}
    assert reported == invalid and invalid


def _gap_sql(threshold: float, start: dt.datetime, split: str) -> str:
    hour = "strftime(init_gap, '%H')" if split == "hour" else "NULL"
    return f"""
WITH adm AS (SELECT DISTINCT file FROM signal_samples WHERE "Time" >= TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}'),
s AS (SELECT DISTINCT file, date_trunc('second', "Time") AS t FROM signal_samples
      WHERE "Time" IS NOT NULL AND file IN (SELECT file FROM adm)),
st AS (SELECT file, lag(t) OVER (PARTITION BY file ORDER BY t) AS init_gap, t AS end_gap FROM s)
SELECT file, init_gap, end_gap, strftime(init_gap, '%Y%m%d') AS date, {hour} AS hour FROM st
WHERE init_gap IS NOT NULL AND epoch(end_gap) - epoch(init_gap) > {threshold}
"""


def _means_sql(signals: list[str], start: dt.datetime) -> str:
    cols = ", ".join(signals)
    return f"""
WITH r AS (SELECT date_trunc('second', "Time") AS t, {cols} FROM signal_samples
           WHERE "Time" IS NOT NULL AND "Time" >= TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}'),
u AS (UNPIVOT r ON {cols} INTO NAME "Signal" VALUE v),
m AS (SELECT t, "Signal", avg(v) FILTER (WHERE NOT isnan(v)) AS "Value" FROM u GROUP BY t, "Signal")
SELECT t AS "Time", "Value", strftime(t, '%Y%m%d') AS "Date", "Signal" FROM m
WHERE "Value" IS NOT NULL AND NOT isnan("Value")
"""


def test_gap_settings_runs_match_sql_per_setting(spark):
    from tests.compare import assert_same, duck

    folder = data_dir("sf0.01")
    out = st.detect_gaps_from_settings(spark, folder)
    for r in _rows("gap_settings", "sf0.01"):
        thr, split, start = _threshold(r["minimal_time_gap"]), r["split_data_stored_by"], _day(r["start_date"])
        if thr is None or split not in ("day", "hour") or start is None:
            assert out.where(f"setting_id = {r['setting_id']}").count() == 0
            continue
        got = out.where(f"setting_id = {r['setting_id']}").drop("setting_id")
        assert_same(got, duck(_gap_sql(thr, start, split), folder))


def test_downsample_settings_runs_match_sql_per_setting(spark):
    from tests.compare import assert_same, duck

    folder = data_dir("sf0.01")
    out = st.downsample_from_settings(spark, folder)
    for r in _rows("downsample_settings", "sf0.01"):
        start, listed = _day(r["start_reading_date"]), r["signals_to_include"]
        ok = start is not None and r["time_column"] == "Time" and bool(listed) and all(s in SIGNALS for s in listed)
        got = out.where(f"setting_id = {r['setting_id']}").drop("setting_id")
        if not ok:
            assert got.count() == 0
            continue
        assert_same(got, duck(_means_sql(list(dict.fromkeys(listed)), start), folder))


def _recordings(spark, folder, files):
    for path, value in files.items():
        rows = spark.createDataFrame([(dt.datetime(2022, 10, 1, 12), value)], "Time timestamp_ntz, var0 double")
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        pq.write_table(rows.toArrow(), f"{folder}/{path}")


def _downsample_setting(spark, rows):
    columns = "setting_id long, input_data_path string, output_data_path string, start_reading_date string, time_column string, signals_to_include array<string>"
    return spark.createDataFrame([(i, source, target, "20221001", "Time", ["var0"]) for i, source, target in rows], columns)


def test_each_setting_reads_its_own_files(spark, scratch_dir):
    """Folder names that differ in case or depth, or that look like patterns."""
    folders = {"unit_1": 1.0, "Unit_1": 2.0, "x/unit_1": 4.0, "unit_[1]": 8.0, "unit_*": 16.0, "a {b,c}\\?": 32.0}
    _recordings(spark, scratch_dir, {f"DATA/date=2022100{day}/{name}/r.parquet": v * day for name, v in folders.items() for day in (1, 3)})
    rows = [(i, f"DATA/date=*/{paths.without_wildcards(name)}/*.parquet", f"out/{i}") for i, name in enumerate(folders)]
    done = st.run_downsample_trees(spark, _downsample_setting(spark, [*rows, (9, "DATA", "all")]), scratch_dir, scratch_dir)
    assert set(done) == {*range(len(folders)), 9} and all(s.rows_written == 1 for s in done.values())
    means = [long_table.read_long(spark, f"{scratch_dir}/out/{i}").first()["Value"] for i in range(len(folders))]
    assert means == [2 * v for v in folders.values()]
    assert long_table.read_long(spark, f"{scratch_dir}/all").first()["Value"] == pytest.approx(21)


def test_settings_with_one_output_path_are_refused(spark, scratch_dir):
    with pytest.raises(ValueError):
        st.run_downsample_trees(spark, _downsample_setting(spark, [(1, "a", "out"), (2, "b", "./out")]), scratch_dir, scratch_dir)
