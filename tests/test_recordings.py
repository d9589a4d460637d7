"""Consolidated recordings, repaired clocks and oscillations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.fixtures import SAMPLE_SCHEMA, sample_row, t
from tidemark.operators import clocks, oscillations
from tidemark.plans import recordings
from tidemark.sources import tables

A, B = "DATA/date=20221001/unit_1/a.parquet", "DATA/date=20221001/unit_1/b.parquet"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_recordings_match_sql(spark, scratch_dir, scale):
    folder = data_dir(scale)
    samples = tables.samples(spark, folder)
    recordings.write_recordings(samples, scratch_dir + "/once")
    stored = recordings.read_recordings(spark, scratch_dir + "/once")
    assert_same(stored, duck(recordings.CONSOLIDATE_RECORDINGS_SQL, folder))
    left_out = samples.where("Time is null or Time < '2000-01-01'").count()
    assert spark.read.parquet(scratch_dir + "/once/left_out").count() == left_out
    recordings.write_recordings(stored, scratch_dir + "/twice")
    assert_same(recordings.read_recordings(spark, scratch_dir + "/twice"), stored.toArrow())


def test_equal_samples_are_written_once_in_order(spark, scratch_dir):
    nan, late = {"var0": math.nan}, "2022-10-02"
    rows = [sample_row(file, t(f"00:{i % 60:02d}:00", late), {"var1": float(i)}) for i in range(600) for file in (A, B)]
    rows += [sample_row(file, t("23:59:59"), values) for file in (A, B) for values in (nan, {}, {"var0": 0.0}, {"var0": -0.0})]
    rows += [sample_row("DATA/date=20221001/top.parquet", t("12:00:00")), sample_row(A, None)]
    recordings.write_recordings(spark.createDataFrame(rows, SAMPLE_SCHEMA).repartition(5), scratch_dir + "/out")
    stored = recordings.read_recordings(spark, scratch_dir + "/out")
    assert {(r.folder, r.day): r["count"] for r in stored.groupBy("folder", "day").count().collect()} == {
        ("unit_1", "20221002"): 600, ("unit_1", "20221001"): 3, ("", "20221001"): 1
    }
    for file in spark.read.parquet(scratch_dir + "/out/recordings").inputFiles():
        times = pq.ParquetFile(file.removeprefix("file://")).read(["Time"])["Time"].to_pylist()
        assert times == sorted(times)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_repaired_clocks_match_sql(spark, scratch_dir, scale):
    folder = data_dir(scale)
    samples = tables.samples(spark, folder)
    recordings.write_repaired(samples, scratch_dir + "/out")
    assert_same(recordings.read_moved(spark, scratch_dir + "/out"), duck(recordings.REPAIR_UNSYNCED_CLOCKS_SQL, folder))
    assert spark.read.parquet(scratch_dir + "/out").count() == samples.count()


def test_unsynced_rows_end_one_step_before_the_first_synced(spark):
    """Steps of 1 s, 1 s, 3 s and, across the hour, 4 s: the smaller middle one counts."""
    early = [t("00:00:01.5", "1970-01-01"), t("00:00:02.000001", "1970-01-01")]
    synced = [t(f"09:59:{s}") for s in ("55", "56", "57", "57")] + [t("10:00:00"), t("10:00:04")]
    rows = [sample_row(A, time) for time in early + synced + [None]] + [sample_row(B, time) for time in early + synced[:1]]
    found = clocks.repair_times(spark.createDataFrame(rows, SAMPLE_SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {(r.file, r.Time): r.repaired_time for r in found if r.repaired_time} == {
        (A, early[0]): t("09:59:53.499999"), (A, early[1]): t("09:59:54")
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_oscillations_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(recordings.strongest_oscillations(spark, folder), duck(recordings.STRONGEST_OSCILLATIONS_SQL, folder), rel=1e-6)


def test_oscillation_of_uneven_samples(spark):
    """7 cycles a minute with amplitude 3, in shuffled, jittered samples; one signal is constant and one misses a second."""
    rng = np.random.default_rng(1)
    at = np.arange(600) / 10 + rng.uniform(0, 0.05, 600)
    rows = [
        sample_row(A, t(f"10:00:{s:09.6f}"), {"var0": 5 + 3 * math.sin(2 * math.pi * 7 * s / 60), "var1": 1.0, "var2": s if s >= 1 else math.inf})
        for s in rng.permutation(at).tolist()
    ]
    found = oscillations.strongest_oscillations(spark.createDataFrame(rows, SAMPLE_SCHEMA), ["var0", "var1", "var2", "var3"]).collect()
    assert [(r.Signal, r.minute, r.frequency) for r in found] == [("var0", t("10:00:00"), 7 / 60)]
    assert found[0].amplitude == pytest.approx(3, rel=0.01)


def test_amplitudes_are_those_of_the_definition():
    rng = np.random.default_rng(2)
    at, values = rng.integers(0, 60_000_000, 500), rng.normal(size=(500, 2))
    values[::9, 0] = np.nan
    found = oscillations.amplitudes(at, values, 200)
    for column in range(2):
        rows = np.isfinite(values[:, column])
        v, angle = values[rows, column] - values[rows, column].mean(), 2 * np.pi * at[rows] / 60e6
        for k in (1, 64, 65, 200):
            direct = 2 / len(v) * math.hypot((v * np.cos(k * angle)).sum(), (v * np.sin(k * angle)).sum())
            assert found[k - 1, column] == pytest.approx(direct)
