"""The two batch jobs as they run against storage: gap detection into JSON reports and downsampling
into the long Parquet table, both resuming from their own earlier output.

Each job reads its history from the target, derives its resume point there (one
small aggregate reaches the driver), computes only what the resume point admits
and rewrites whole partitions with dynamic partition overwrite. Partitions it does
not produce are left alone, and rerunning a job over unchanged input changes
nothing. A run that was stopped while it replaced partitions is finished by the next.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timecols as tc
from tidemark.operators import downsample as ds
from tidemark.operators import gaps as gp
from tidemark.sources import long_table, named_files, pending, reports, tree
from tidemark.sources.staging import stage

GAP_START = dt.datetime(2000, 1, 1)
DOWNSAMPLE_START = dt.datetime(2022, 10, 1)


@dataclass
class RunSummary:
    """What a job run did: its resume point(s), new rows computed, the partitions or files they touched and bad files left out.

    ``files`` tells the outcome for each input file where the job read a recorder tree for gaps.
    """

    resume_from: object = None
    rows_written: int = 0
    partitions: list = field(default_factory=list)
    skipped_files: list[str] = field(default_factory=list)
    files: DataFrame | None = None


def update_gap_reports(
    spark: SparkSession,
    samples: DataFrame,
    target: str,
    min_gap_seconds: float = 0.5,
    split_by: str = "day",
    start: dt.datetime = GAP_START,
    resume: bool = True,
    keys: Sequence[str] = ("file",),
    time_col: str = "Time",
    layout: str = "lines",
) -> RunSummary:
    """Detect gaps and merge them into the JSON reports under ``target``.

    With ``resume`` and stored reports, the run starts from the later of ``start``
    and the latest stored gap start; otherwise from ``start``. A file is searched
    when it has a row at or after that point, and then all its rows count.

    Each bucket (day, or day and hour) that receives new gaps is rewritten as the
    distinct union of the new gaps and the records stored in it, every record
    placed by its own gap start; a record placed into a bucket the run did not
    touch joins that bucket's stored records. Other buckets stay as they were.
    Nothing is written when no gaps are found.

    With ``layout="array"`` every bucket is one file with a JSON array, as
    ``sources.reports`` describes, and stored records stay in the file that holds them.
    """
    return _merge_gaps(spark, gp.second_buckets(samples, keys, time_col), target, min_gap_seconds, split_by, start, resume, list(keys), layout)


def _merge_gaps(
    spark: SparkSession, seconds: DataFrame, target: str, min_gap_seconds: float, split_by: str, start: dt.datetime, resume: bool,
    keys: list[str], layout: str,
) -> RunSummary:
    """:func:`update_gap_reports` on the observed seconds of each series."""
    reports.check_layout(layout)
    pending.finish(spark, target, lambda rows: reports.write_reports(rows, target, "hour" if "hour" in rows.columns else "day"))
    named_files.finish(spark, target)
    history = reports.read_reports(spark, target, split_by, layout)
    point = start
    if resume and history is not None:
        latest = history.agg(F.max("init_gap")).first()[0]
        if latest is not None and latest > point:
            point = latest
    found = gp.find_gaps_in(seconds, min_gap_seconds, tc.ntz(point), keys, split_by)
    bucket_cols = reports.partition_columns(split_by)
    if layout == "array":
        bucket_cols = ["report_file"]
        found = found.withColumn("report_file", reports.array_file(F.col("date"), F.col("init_gap"), split_by))
    found = stage(found.select(*keys, "init_gap", "end_gap", *bucket_cols))
    n_new = found.count()
    if n_new == 0:
        return RunSummary(resume_from=point)
    touched = found.select(*bucket_cols).distinct()
    parts = sorted(tuple(r) for r in touched.collect())
    if layout == "array":
        if history is not None:
            found = found.unionByName(history.join(touched, bucket_cols, "left_semi").select(found.columns)).distinct()
        reports.write_json_arrays(found, target)
    else:
        with pending.prepared(found if history is None else _placed(found, history, touched, keys, bucket_cols), target) as content:
            reports.write_reports(content, target, split_by)
    return RunSummary(resume_from=point, rows_written=n_new, partitions=parts)


def _placed(found: DataFrame, history: DataFrame, touched: DataFrame, keys: list[str], bucket_cols: list[str]) -> DataFrame:
    """The whole content of all folders that new gaps, or stored records placed by their own start, fall into.

    New gaps never repeat, so they are only compared with the stored records, which are usually far fewer.
    """
    own = [tc.day_key(F.col("init_gap")), tc.hour_key(F.col("init_gap"))]
    columns = [*keys, "init_gap", "end_gap", *bucket_cols]
    stored_in_touched = history.join(touched, bucket_cols, "left_semi")
    # Records with an unparsable start stay in the bucket they were stored under.
    placed = stored_in_touched.select(
        *keys, "init_gap", "end_gap", *[F.coalesce(expr, F.col(name)).alias(name) for expr, name in zip(own, bucket_cols)]
    )
    landing = placed.select(*bucket_cols).distinct().join(touched, bucket_cols, "left_anti")
    kept = history.join(landing, bucket_cols, "left_semi")
    stored = placed.unionByName(kept.select(*columns)).distinct()
    known = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in columns]
    return found.select(*columns).alias("new").join(stored.alias("stored"), known, "left_anti").unionByName(stored)


def update_long_table(
    spark: SparkSession,
    samples: DataFrame,
    target: str,
    signals: Sequence[str],
    start: dt.datetime = DOWNSAMPLE_START,
    time_col: str = "Time",
    resume: bool = True,
) -> RunSummary:
    """Downsample ``signals`` and merge the per-second means into the long table under ``target``.

    With ``resume``, each signal restarts from the later of ``start`` and midnight
    of the latest day stored for it; a signal with nothing stored starts at
    ``start``. Without it every signal restarts at ``start`` (a backfill). Every
    ``(Date, Signal)`` partition that receives rows is replaced as a whole; all
    other stored partitions, repeats included, are kept.
    """
    ds.check_columns(samples, time_col, signals)
    pending.finish(spark, target, lambda rows: long_table.write_long(rows, target))
    starts: dict[str, dt.datetime] = {}
    if resume:
        history = long_table.read_long(spark, target)
        if history is not None:
            last_days = history.where(F.col("Signal").isin(list(signals))).groupBy("Signal").agg(F.max("Date")).collect()
            for signal, day in last_days:
                if day is not None:
                    starts[signal] = max(start, tc.folder_day(day))
    with pending.prepared(ds.downsample(samples, signals, start, time_col, starts=starts), target) as rows:
        counts = {(r["Date"], r["Signal"]): r["count"] for r in rows.groupBy("Date", "Signal").count().collect()}
        if counts:
            long_table.write_long(rows, target)
    return RunSummary(resume_from=starts, rows_written=sum(counts.values()), partitions=sorted(counts))


def arrival_days(samples: DataFrame, listing: DataFrame) -> list[dt.date]:
    """Calendar days on which listed files holding sample rows arrived, ascending (a short list)."""
    with_rows = listing.join(samples.select(F.col("file").alias("path")).distinct(), "path", "left_semi")
    days = with_rows.select(F.to_date("modified_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in days]


def visible_on(samples: DataFrame, listing: DataFrame, day: dt.date) -> DataFrame:
    """Rows of the files that had arrived by the end of ``day``."""
    end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
    arrived = listing.where(F.col("modified_at") < tc.ntz(end)).select(F.col("path").alias("file"))
    return samples.join(arrived, "file", "left_semi")


def replay_arrivals(
    samples: DataFrame,
    listing: DataFrame,
    run: Callable[[DataFrame], RunSummary],
) -> list[tuple[dt.date, RunSummary]]:
    """Replay one resumed run per arrival day, each seeing only the files arrived by then.

    ``run`` applies a job to the visible rows and its target; every run reads the
    state the previous run left in storage, as daily production runs would.
    """
    return [(day, run(visible_on(samples, listing, day))) for day in arrival_days(samples, listing)]


def replay_gap_reports(spark: SparkSession, samples: DataFrame, listing: DataFrame, target: str) -> list[tuple[dt.date, RunSummary]]:
    """:func:`replay_arrivals` of :func:`update_gap_reports`.

    The observed seconds of all files are found once. Every run then takes those of the files arrived by then,
    so that the samples are not read again for each day.
    """
    seconds = stage(gp.second_buckets(samples, ["file"]))

    def run(visible: DataFrame) -> RunSummary:
        return _merge_gaps(spark, visible, target, 0.5, "day", GAP_START, True, ["file"], "lines")

    return [(day, run(visible_on(seconds, listing, day))) for day in arrival_days(samples, listing)]


def run_gap_detection(
    spark: SparkSession,
    source: str,
    target: str,
    min_gap_seconds: float,
    split_by: str = "day",
    start: dt.datetime = GAP_START,
    resume: bool = True,
    skip_bad_files: bool = False,
    layout: str = "lines",
) -> RunSummary:
    """Gap detection from a recorder tree to JSON reports: reads only the time column and each row's file.

    The summary's ``files`` has ``file, outcome, n_gaps`` for every ``*.parquet`` file: ``searched`` with the number
    of its gaps, ``no_new_data`` when it has no row at or after the start of the run, and ``skipped`` when it is bad or
    has no time column.
    """
    scan = tree.open_tree(spark, source, ["Time"], skip_bad_files=skip_bad_files)
    seconds = stage(gp.second_buckets(scan.rows, ["file"]))
    summary = _merge_gaps(spark, seconds, target, min_gap_seconds, split_by, start, resume, ["file"], layout)
    outcomes = file_outcomes(scan.files, seconds, min_gap_seconds, summary.resume_from)
    return replace(summary, skipped_files=scan.skipped, files=outcomes)


def file_outcomes(files: DataFrame, seconds: DataFrame, min_gap_seconds: float, start: dt.datetime) -> DataFrame:
    """What a gap run from ``start`` did with each inspected file."""
    usable = F.col("status").isin("data", "empty") & F.array_contains("columns", "Time")
    outcome = (
        F.when(~usable, "skipped").when(F.col("last") >= tc.floor_seconds(tc.ntz(start)), "searched").otherwise("no_new_data")
    )
    found = files.where("status <> 'ignored'").join(gp.gap_summary(seconds, ["file"], min_gap_seconds), "file", "left")
    return found.select("file", outcome.alias("outcome"), F.when(outcome == "searched", F.col("n_gaps")).alias("n_gaps"))


def run_downsampling(
    spark: SparkSession,
    source: str,
    target: str,
    signals: Sequence[str],
    start: dt.datetime = DOWNSAMPLE_START,
    time_col: str = "Time",
    resume: bool = True,
    skip_bad_files: bool = False,
    pattern: str = "",
) -> RunSummary:
    """Downsampling from a recorder tree to the long table: reads only the time column and ``signals``.

    ``pattern``, a path with wildcards below ``source``, chooses some of the files.
    """
    scan = tree.open_tree(spark, source, [time_col, *signals], skip_bad_files=skip_bad_files, time_col=time_col, pattern=pattern)
    return replace(update_long_table(spark, scan.rows, target, signals, start, time_col, resume), skipped_files=scan.skipped)
