"""Run settings as users write them: validation, and one job run per valid setting.

Settings are configuration (a handful of rows), so the validated settings are
collected to the driver to drive one write per setting. Runs over one table of samples
share their data work: seconds (for gaps) or per-second means (for downsampling) are
computed once and staged, and each setting only filters them. Runs over recorder trees
read the files below their own input path and nothing else.
"""

from __future__ import annotations

import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import SIGNALS
from tidemark.functions import paths
from tidemark.functions import timecols as tc
from tidemark.operators import downsample as ds
from tidemark.operators import gaps as gp
from tidemark.plans import jobs
from tidemark.sources import long_table, reports, tables
from tidemark.sources.staging import stage

THRESHOLD_UNITS = {
    "s": 1, "sec": 1, "secs": 1, "second": 1, "seconds": 1,
    "min": 60, "mins": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
}
"""Accepted threshold units (case-insensitive) and their length in seconds."""
SPLITS = ("day", "hour")
TIME_COLUMN = "Time"

log = logging.getLogger(__name__)

_THRESHOLD = r"^([0-9]+(?:\.[0-9]+)?|\.[0-9]+) *([A-Za-z]+)\z"


def parse_threshold(text: Column) -> Column:
    """Seconds of a threshold like ``0.5 second``, ``2 seconds``, ``10 minutes`` or ``120 s``; null when invalid.

    Outer spaces are trimmed; the number must be positive.
    """
    trimmed = F.trim(text)
    number = F.regexp_extract(trimmed, _THRESHOLD, 1)
    unit = F.lower(F.regexp_extract(trimmed, _THRESHOLD, 2))
    factor = F.element_at(F.create_map(*[x for k, v in THRESHOLD_UNITS.items() for x in (F.lit(k), F.lit(float(v)))]), unit)
    seconds = F.when(trimmed.rlike(_THRESHOLD), number.cast("double") * factor)
    return F.when(seconds > 0, seconds)


def validate_gap_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gap setting with its parsed threshold, split and start, or the first failing check."""
    return check_gap_settings(tables.load(spark, tables_dir, "gap_settings"))


def check_gap_settings(settings: DataFrame) -> DataFrame:
    threshold = parse_threshold(F.col("minimal_time_gap"))
    split = F.when(F.col("split_data_stored_by").isin(*SPLITS), F.col("split_data_stored_by"))
    start = tc.parse_day(F.col("start_date"))
    reason = (
        F.when(threshold.isNull(), F.lit("threshold"))
        .when(split.isNull(), F.lit("split"))
        .when(start.isNull(), F.lit("start"))
    )
    return settings.select(
        "setting_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        threshold.alias("threshold_seconds"),
        split.alias("split"),
        start.alias("start"),
    )


def validate_downsample_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every downsampling setting with its start and cleaned signal list, or the first failing check."""
    return check_downsample_settings(tables.load(spark, tables_dir, "downsample_settings"))


def check_downsample_settings(settings: DataFrame) -> DataFrame:
    start = tc.parse_day(F.col("start_reading_date"))
    time_ok = F.coalesce(F.col("time_column") == F.lit(TIME_COLUMN), F.lit(False))
    listed = F.col("signals_to_include")
    known = F.array(*[F.lit(s) for s in SIGNALS])
    signals_ok = F.coalesce(
        (F.size(listed) > 0) & F.forall(listed, lambda s: F.coalesce(F.array_contains(known, s), F.lit(False))),
        F.lit(False),
    )
    reason = (
        F.when(start.isNull(), F.lit("start"))
        .when(~time_ok, F.lit("time_column"))
        .when(~signals_ok, F.lit("signals"))
    )
    return settings.select(
        "setting_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        start.alias("start"),
        F.when(signals_ok, F.array_distinct(listed)).alias("signals"),
    )


def resolve_path(root: str, path: str) -> str:
    """``path`` below ``root``, which may be a folder of any store; a path that leads out of it is an error."""
    inside = posixpath.normpath(path)
    if inside.startswith(("/", "..")) or ":" in inside:
        raise ValueError(f"path {path!r} is not below its root")
    return root if inside == "." else f"{root.rstrip('/')}/{inside}"


def run_gap_settings(
    spark: SparkSession, settings: DataFrame, samples: DataFrame, output_root: str | None = None
) -> DataFrame:
    """Gap detection once per valid setting, without history; all gaps tagged with their ``setting_id``.

    Invalid settings are rejected before any scan. With ``output_root``, each run's
    reports are written under ``<output_root>/<output_data>`` by day or hour, in
    ``setting_id`` order.
    """
    checked = check_gap_settings(settings).join(settings.select("setting_id", "output_data"), "setting_id")
    _report_rejected(checked)
    valid = checked.where("valid").orderBy("setting_id").collect()
    if not valid:
        return _empty_gaps(spark)
    buckets = stage(gp.second_buckets(samples.select("file", "Time"), ["file"]))
    bounds = gp.series_extent(buckets, ["file"])
    least = min(r["threshold_seconds"] for r in valid)
    steps = stage(gp.gaps(buckets, ["file"], least))
    runs = []
    for r in valid:
        admitted = bounds.where(F.col("last") >= tc.seconds_of(r["start"])).select("file")
        found = steps.where((F.col("end") - F.col("init")) > F.lit(r["threshold_seconds"])).join(
            admitted, "file", "left_semi"
        )
        records = gp.gap_records(found, ["file"], r["split"])
        if output_root is not None:
            reports.write_reports(records, resolve_path(output_root, r["output_data"]), r["split"])
        if r["split"] == "day":
            records = records.withColumn("hour", F.lit(None).cast("string"))
        runs.append(records.select(F.lit(r["setting_id"]).cast("long").alias("setting_id"), "*"))
    out = runs[0]
    for more in runs[1:]:
        out = out.unionByName(more)
    return out


def _empty_gaps(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "setting_id bigint, file string, init_gap timestamp_ntz, end_gap timestamp_ntz, date string, hour string"
    )


def detect_gaps_from_settings(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Gap detection once per valid ``gap_settings`` row, gaps tagged with the setting."""
    return run_gap_settings(
        spark, tables.load(spark, tables_dir, "gap_settings"), tables.samples(spark, tables_dir), output_root
    )


def run_downsample_settings(
    spark: SparkSession, settings: DataFrame, samples: DataFrame, output_root: str | None = None
) -> DataFrame:
    """Downsampling once per valid setting; every run's rows tagged with its ``setting_id``.

    Per-second means of all signals any valid setting names are computed once from
    the earliest start; each setting keeps its own signals and start. With
    ``output_root``, each run is written under ``<output_root>/<output_data_path>``
    in ``setting_id`` order, replacing the ``(Date, Signal)`` partitions it writes.
    """
    checked = check_downsample_settings(settings).join(
        settings.select("setting_id", "output_data_path"), "setting_id"
    )
    _report_rejected(checked)
    valid = checked.where("valid").orderBy("setting_id").collect()
    if not valid:
        return spark.createDataFrame(
            [], "setting_id bigint, Time timestamp_ntz, Value double, Date string, Signal string"
        )
    wanted = sorted({s for r in valid for s in r["signals"]})
    earliest = min(r["start"] for r in valid)
    means = stage(ds.downsample(samples, wanted, earliest))
    runs = []
    for r in valid:
        rows = means.where(F.col("Signal").isin(list(r["signals"])) & (F.col("Time") >= tc.ntz(r["start"])))
        if output_root is not None:
            long_table.write_long(rows, resolve_path(output_root, r["output_data_path"]))
        runs.append(rows.select(F.lit(r["setting_id"]).cast("long").alias("setting_id"), "Time", "Value", "Date", "Signal"))
    out = runs[0]
    for more in runs[1:]:
        out = out.unionByName(more)
    return out


def run_downsample_trees(
    spark: SparkSession, settings: DataFrame, input_root: str, output_root: str, at_once: int = 4, **options
) -> dict[int, jobs.RunSummary]:
    """Downsampling once per valid setting, over the recorder files of that setting alone.

    A setting's ``input_data_path`` is a folder below ``input_root`` or a pattern with wildcards, such as
    ``DATA/date=*/unit_03/*.parquet`` for one recorder on all days. Its means go to its ``output_data_path`` below
    ``output_root``, where the run also resumes. Signals of different recorders are thus never averaged
    together. ``at_once`` runs share the cluster; ``options`` go to ``jobs.run_downsampling``. Two settings must not
    share an output path.
    """
    checked = check_downsample_settings(settings).join(settings.select("setting_id", "input_data_path", "output_data_path"), "setting_id")
    _report_rejected(checked)
    valid = checked.where("valid").orderBy("setting_id").collect()
    targets = [resolve_path(output_root, r["output_data_path"]) for r in valid]
    if len(set(targets)) < len(targets):
        raise ValueError("settings share an output path")

    def run(setting, target: str) -> jobs.RunSummary:
        source, pattern = paths.split_pattern(resolve_path(input_root, setting["input_data_path"]))
        return jobs.run_downsampling(spark, source, target, setting["signals"], setting["start"], pattern=pattern, **options)

    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip([r["setting_id"] for r in valid], pool.map(run, valid, targets)))


def downsample_from_settings(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Downsampling once per valid ``downsample_settings`` row, rows tagged with the setting."""
    return run_downsample_settings(
        spark, tables.load(spark, tables_dir, "downsample_settings"), tables.samples(spark, tables_dir), output_root
    )


def rejected(checked: DataFrame) -> list[tuple[int, str]]:
    """``(setting_id, reason)`` of the settings a validation rejected."""
    rows = checked.where(~F.col("valid")).select("setting_id", "reason").orderBy("setting_id").collect()
    return [(r["setting_id"], r["reason"]) for r in rows]


def _report_rejected(checked: DataFrame) -> None:
    for setting_id, reason in rejected(checked):
        log.warning("setting %s rejected: %s check failed", setting_id, reason)
