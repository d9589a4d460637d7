"""Gap reports on storage: JSON records under ``date=<yyyyMMdd>`` (and ``hour=<HH>``) folders.

The default layout is JSON Lines, one record per line, which Spark writes and
reads in parallel. In the array layout, every day or hour is one file that holds a
JSON array, ``date=<yyyyMMdd>/<yyyyMMdd>_<HH>0000.json``, for readers that expect
whole JSON documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timecols as tc
from tidemark.functions.paths import scanned_path
from tidemark.sources import fs, named_files

RECORD_FIELDS = "file string, init_gap string, end_gap string"


def partition_columns(split_by: str) -> list[str]:
    if split_by == "day":
        return ["date"]
    if split_by == "hour":
        return ["date", "hour"]
    raise ValueError(f"split_by must be 'day' or 'hour', not {split_by!r}")


def parse(records: DataFrame) -> DataFrame:
    """Typed gap records: bounds parsed with ``T`` accepted for the space; unparsable text becomes null."""
    cols = [c for c in records.columns if c not in ("file", "init_gap", "end_gap")]
    return records.select(
        "file",
        tc.parse_bound(F.col("init_gap")).alias("init_gap"),
        tc.parse_bound(F.col("end_gap")).alias("end_gap"),
        *cols,
    )


def check_layout(layout: str) -> None:
    if layout not in ("lines", "array"):
        raise ValueError(f"layout must be 'lines' or 'array', not {layout!r}")


def read_reports(spark: SparkSession, root: str, split_by: str = "day", layout: str = "lines") -> DataFrame | None:
    """Read stored reports with a fixed schema, never inferred; ``None`` when ``root`` is missing or empty.

    Partition folders give ``date`` (and ``hour``) as strings. In the array layout there is
    no folder for the hour; there ``report_file`` names the file of each record, below
    ``root``. Unreadable files fail the read.
    """
    check_layout(layout)
    if not fs.has_data(spark, root):
        return None
    keys = ["date"] if layout == "array" else partition_columns(split_by)
    schema = RECORD_FIELDS + "".join(f", {k} string" for k in keys)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if layout == "lines":
        return parse(reader.json(root))
    stored = reader.option("multiLine", True).json(root)
    return parse(stored.select("*", F.substring_index(scanned_path(), "/", -2).alias("report_file")))


def array_file(date: Column, init_gap: Column, split_by: str) -> Column:
    """The file of the array layout for a gap stored under ``date``: ``date=<date>/<yyyyMMdd>_<HH>0000.json``.

    The name holds the day of the gap's start and, for hourly reports, its hour.
    """
    hour = tc.hour_key(init_gap) if split_by == "hour" else F.lit("00")
    return F.concat(F.lit("date="), date, F.lit("/"), tc.day_key(init_gap), F.lit("_"), hour, F.lit("0000.json"))


def _records(gaps: DataFrame, split_by: str) -> DataFrame:
    keys = partition_columns(split_by)
    return gaps.select(
        "file",
        tc.render(F.col("init_gap")).alias("init_gap"),
        tc.render(F.col("end_gap")).alias("end_gap"),
        *keys,
    )


def write_reports(gaps: DataFrame, root: str, split_by: str = "day") -> None:
    """Write gap records as JSON Lines, replacing exactly the day (or hour) folders present in ``gaps``.

    Dynamic partition overwrite leaves every other folder untouched. ``gaps`` must
    hold the whole content of each folder it touches. The rebalance hint clusters
    rows by folder but lets adaptive execution split a very large day over several
    tasks and files instead of writing it from one task.
    """
    keys = partition_columns(split_by)
    (
        _records(gaps, split_by)
        .hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .json(root)
    )


def as_json_arrays(gaps: DataFrame) -> DataFrame:
    """One row per day: ``date, n_gaps, report`` where ``report`` is the day's gaps as a JSON array.

    Records are ordered by gap start, then file; bounds are ``yyyy-MM-dd HH:mm:ss``.
    """
    rec = F.struct(
        F.col("init_gap").alias("k_init"),
        F.col("file").alias("k_file"),
        F.col("end_gap").alias("k_end"),
    )
    grouped = gaps.groupBy("date").agg(F.count(F.lit(1)).alias("n_gaps"), F.array_sort(F.collect_list(rec)).alias("recs"))
    objects = F.transform(
        "recs",
        lambda r: F.struct(
            r["k_file"].alias("file"),
            tc.render(r["k_init"]).alias("init_gap"),
            tc.render(r["k_end"]).alias("end_gap"),
        ),
    )
    return grouped.select("date", "n_gaps", F.to_json(objects).alias("report"))


def write_json_arrays(gaps: DataFrame, root: str) -> None:
    """Write the array layout: every ``report_file`` named in ``gaps`` gets exactly the records given for it.

    Records are ordered by gap start, then file. Other files stay as they are.
    """
    record = F.struct("file", tc.render(F.col("init_gap")).alias("init_gap"), tc.render(F.col("end_gap")).alias("end_gap"))
    records = gaps.select(F.col("report_file").alias("path"), "init_gap", "file", "end_gap", F.to_json(record, {"ignoreNullFields": "false"}).alias("record"))
    named_files.replace_json_arrays(records, root, ["init_gap", "file", "end_gap"])
