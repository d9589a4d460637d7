"""Approximate, sampled and layout-bound reports, checked against exact brute-force results."""

from __future__ import annotations

import json
import math

import pytest

from tests.compare import duck
from tests.conftest import data_dir
from tidemark.plans import gap_detection as gd
from tidemark.plans import overlaps as ov
from tidemark.plans import quality as qu

SCALES = ["sf0.01", "odd"]


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    """``got`` is a value whose 1-based ascending rank lies within 1% of n of ceil(q * n)."""
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_seconds(spark, scale):
    folder = data_dir(scale)
    exact = {r["file"]: r["n"] for r in duck(
        'SELECT file, count(DISTINCT date_trunc(\'second\', "Time")) AS n FROM signal_samples '
        'WHERE "Time" IS NOT NULL GROUP BY file', folder).to_pylist()}
    got = {r["file"]: r["approx_seconds"] for r in gd.approx_distinct_seconds_per_file(spark, folder).collect()}
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.1 * n, (f, got[f], n)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_gap_quantiles(spark, scale):
    folder = data_dir(scale)
    lengths = [r["gap_seconds"] for r in duck(gd._SUMMARY_GAPS_SQL, folder).to_pylist()]
    row = gd.approx_gap_length_quantiles(spark, folder).first()
    assert row["n_gaps"] == len(lengths)
    for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert _rank_ok([float(x) for x in lengths], row[col], q), (col, row[col])


def test_sample_is_reproducible_sub_multiset(spark):
    folder = data_dir("sf0.01")
    a = qu.sample_rows_one_percent(spark, folder)
    b = qu.sample_rows_one_percent(spark, folder)
    total = spark.read.parquet(f"{folder}/signal_samples.parquet")
    n = total.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(total).count() == 0
    assert a.columns == total.columns


@pytest.mark.parametrize("scale", SCALES)
def test_json_arrays_hold_the_days_gaps(spark, scale):
    folder = data_dir(scale)
    expected: dict = {}
    for r in duck(gd.DETECT_GAPS_SQL, folder).to_pylist():
        expected.setdefault(r["date"], []).append(
            (r["init_gap"].strftime("%Y-%m-%d %H:%M:%S"), r["file"], r["end_gap"].strftime("%Y-%m-%d %H:%M:%S")))
    got = {r["date"]: r for r in gd.gap_report_json_array(spark, folder).collect()}
    assert set(got) == set(expected)
    for day, recs in expected.items():
        recs.sort()
        parsed = json.loads(got[day]["report"])
        assert got[day]["n_gaps"] == len(recs)
        assert [(o["init_gap"], o["file"], o["end_gap"]) for o in parsed] == recs


def _groups_brute_force(extents):
    parent = {f: f for f in extents}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    files = sorted(extents)
    for i, a in enumerate(files):
        for b in files[i + 1:]:
            fa, la, da = extents[a]
            fb, lb, db = extents[b]
            if da == db and fa <= lb and fb <= la:
                parent[find(a)] = find(b)
    groups: dict = {}
    for f in files:
        groups.setdefault(find(f), []).append(f)
    return {f: (min(g), len(g)) for g in groups.values() for f in g}


@pytest.mark.parametrize("scale", SCALES)
def test_overlap_groups(spark, scale):
    folder = data_dir(scale)
    extents = {r["file"]: (r["f"], r["l"], r["folder"]) for r in duck(ov._EXTENTS_SQL, folder).to_pylist()}
    expected = _groups_brute_force(extents)
    got = {r["file"]: (r["group_id"], r["group_size"]) for r in ov.overlap_groups(spark, folder).collect()}
    assert got == expected
