"""Properties: order, partitioning, thresholds and reruns do not change what the jobs compute."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.fixtures import t
from tidemark.operators import downsample as ds
from tidemark.operators import gaps as gp
from tidemark.plans import jobs
from tidemark.sources import long_table, reports

BASE = t("23:00:00")
offsets = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=4 * 3600 * 10),
              st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, partitions):
    data = [(f, BASE + dt.timedelta(seconds=o / 10), v) for f, o, v in rows]
    return spark.createDataFrame(data, "file string, Time timestamp_ntz, var0 double").repartition(partitions)


@SETTINGS
@given(rows=offsets)
def test_gaps_ignore_order_and_partitioning_and_thresholds_only_remove(spark, rows):
    one = _frame(spark, rows, 1)
    many = _frame(spark, list(reversed(rows)), 5)
    found = {}
    for threshold in (0.5, 1, 5, 600):
        a = {tuple(r) for r in gp.find_gaps(one, threshold).collect()}
        b = {tuple(r) for r in gp.find_gaps(many, threshold).collect()}
        assert a == b
        found[threshold] = a
    assert found[600] <= found[5] <= found[1] <= found[0.5]


@SETTINGS
@given(rows=offsets)
def test_means_ignore_order_and_partitioning(spark, rows):
    def means(df):
        return {(r["Time"], r["Signal"]): r["Value"] for r in ds.downsample(df, ["var0"], BASE).collect()}

    a, b = means(_frame(spark, rows, 1)), means(_frame(spark, list(reversed(rows)), 4))
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k]))


@SETTINGS
@given(rows=offsets, cut=st.integers(min_value=1, max_value=3 * 3600))
def test_loading_in_time_order_equals_one_full_run(spark, rows, cut):
    df = _frame(spark, rows, 2)
    early = df.where(df.Time < BASE + dt.timedelta(seconds=cut))
    scratch = tempfile.mkdtemp(prefix="tidemark-prop-")
    stepwise, full = os.path.join(scratch, "stepwise"), os.path.join(scratch, "full")
    jobs.update_long_table(spark, early, stepwise, ["var0"], start=BASE)
    jobs.update_long_table(spark, df, stepwise, ["var0"], start=BASE)
    jobs.update_long_table(spark, df, full, ["var0"], start=BASE)
    assert _long_rows(spark, stepwise) == _long_rows(spark, full)
    gaps_a, gaps_b = os.path.join(scratch, "gaps_a"), os.path.join(scratch, "gaps_b")
    jobs.update_gap_reports(spark, df, gaps_a, 1)
    jobs.update_gap_reports(spark, df, gaps_b, 1)
    jobs.update_gap_reports(spark, df, gaps_b, 1)
    assert _report_rows(spark, gaps_a) == _report_rows(spark, gaps_b)


def _long_rows(spark, path):
    table = long_table.read_long(spark, path)
    return [] if table is None else sorted(tuple(r) for r in table.collect())


def _report_rows(spark, path):
    table = reports.read_reports(spark, path)
    return [] if table is None else sorted(tuple(r) for r in table.collect())
