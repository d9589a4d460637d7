"""Reports against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidemark.plans import history as hi
from tidemark.plans import inventory as inv
from tidemark.plans import overlaps as ov
from tidemark.plans import quality as qu


MORE = {
    "duplicate_timestamps": (qu.duplicate_timestamps, qu.DUPLICATE_TIMESTAMPS_SQL),
    "exact_duplicate_rows": (qu.exact_duplicate_rows, qu.EXACT_DUPLICATE_ROWS_SQL),
    "signal_quality_per_file": (qu.signal_quality_per_file, qu.SIGNAL_QUALITY_PER_FILE_SQL),
    "rows_before_folder_date": (qu.rows_before_folder_date, qu.ROWS_BEFORE_FOLDER_DATE_SQL),
    "quarantine_sample_rows": (qu.quarantine_sample_rows, qu.QUARANTINE_SAMPLE_ROWS_SQL),
    "sampling_rate_per_file": (qu.sampling_rate_per_file, qu.SAMPLING_RATE_PER_FILE_SQL),
    "scan_file_tree": (inv.scan_file_tree, inv.SCAN_FILE_TREE_SQL),
    "check_signal_columns": (inv.check_signal_columns, inv.CHECK_SIGNAL_COLUMNS_SQL),
    "schema_variants": (inv.schema_variants, inv.SCHEMA_VARIANTS_SQL),
    "storage_manifest_per_day": (inv.storage_manifest_per_day, inv.STORAGE_MANIFEST_PER_DAY_SQL),
    "late_files": (inv.late_files, inv.LATE_FILES_SQL),
    "overlapping_files": (ov.overlapping_files, ov.OVERLAPPING_FILES_SQL),
    "read_gap_history": (hi.read_gap_history, hi.READ_GAP_HISTORY_SQL),
    "gap_reports_misfiled": (hi.gap_reports_misfiled, hi.GAP_REPORTS_MISFILED_SQL),
    "latest_gap_start": (hi.latest_gap_start, hi.LATEST_GAP_START_SQL),
    "latest_signal_time": (hi.latest_signal_time, hi.LATEST_SIGNAL_TIME_SQL),
    "hourly_from_stored_means": (hi.hourly_from_stored_means, hi.HOURLY_FROM_STORED_MEANS_SQL),
    "signal_history_conflicts": (hi.signal_history_conflicts, hi.SIGNAL_HISTORY_CONFLICTS_SQL),
    "reconcile_stored_means": (hi.reconcile_stored_means, hi.RECONCILE_STORED_MEANS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE))
def test_more_reports_match_sql(spark, name, scale):
    fn, sql = MORE[name]
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck(sql, folder))

RESUMING = {
    "union_distinct_gaps": (hi.union_distinct_gaps, hi.UNION_DISTINCT_GAPS_SQL),
    "admit_recent_files": (hi.admit_recent_files, hi.ADMIT_RECENT_FILES_SQL),
    "files_missed_by_resume": (hi.files_missed_by_resume, hi.FILES_MISSED_BY_RESUME_SQL),
    "count_recent_rows": (hi.count_recent_rows, hi.COUNT_RECENT_ROWS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RESUMING))
def test_resuming_reports_match_sql(spark, name, scale):
    fn, sql = RESUMING[name]
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck(sql, folder))
