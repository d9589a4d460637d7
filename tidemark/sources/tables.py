"""The standard tables, read from a folder that holds them as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import SIGNALS

SAMPLE_COLUMNS = ("file", "Time", *SIGNALS, "date")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one standard table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide recorder samples: ``file, Time, var0..var9, date``; ``file`` is the series key."""
    return load(spark, tables_dir, "signal_samples")


def source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the input tree: ``path, size_bytes, modified_at, columns, time_type``."""
    return load(spark, tables_dir, "source_files")


def gap_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier gap records as stored text: ``file, init_gap, end_gap, date``."""
    return load(spark, tables_dir, "gap_reports")


def second_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long per-second table left by an earlier run: ``Time, Value, Date, Signal``."""
    return load(spark, tables_dir, "second_means")
