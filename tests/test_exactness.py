"""Settings text is matched to its last character; samples and resumed scans do not depend on how Spark reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions import timecols as tc
from tidemark.operators import downsample as ds
from tidemark.plans import quality
from tidemark.plans.settings import parse_threshold


def test_trailing_newlines_and_tabs_are_rejected(spark):
    texts = spark.createDataFrame([("20221001", "2 seconds"), ("20221001\n", "2\tseconds"), ("20221001", "2 seconds\n")], "day string, gap string")
    found = texts.select(tc.parse_day(F.col("day")).isNotNull(), parse_threshold(F.col("gap")).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False), (True, False)]


def test_sample_does_not_depend_on_the_split(spark):
    whole = quality.sample_rows_one_percent(spark, data_dir()).toPandas()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        parts = quality.sample_rows_one_percent(spark, data_dir()).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    keys = ["file", "Time", "var0"]
    assert len(whole) and whole.sort_values(keys).reset_index(drop=True).equals(parts.sort_values(keys).reset_index(drop=True))


def test_resumed_scan_starts_at_the_earliest_resume_point(spark):
    """A signal without a start of its own keeps the shared one."""
    samples = spark.read.parquet(f"{data_dir()}/signal_samples.parquet")
    start, later = dt.datetime(2022, 10, 1), dt.datetime(2022, 10, 3)
    resumed = ds.downsample(samples, ["var0", "var1"], start, starts={"var0": later, "var1": later})
    plan = resumed._jdf.queryExecution().executedPlan().toString()
    assert "2022-10-03" in plan and "2022-10-01" not in plan
    mixed = ds.downsample(samples, ["var0", "var1"], start, starts={"var0": later})
    least = {r[0]: r[1] for r in mixed.groupBy("Signal").agg(F.min("Time")).collect()}
    assert least["var0"] >= later > least["var1"] >= start
