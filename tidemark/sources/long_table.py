"""The stored long table ``Time, Value, Date, Signal``, partitioned as ``Date=<yyyyMMdd>/Signal=<name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import fs

LONG_SCHEMA = "Time timestamp_ntz, Value double, Date string, Signal string"
"""Fixed schema: partition values stay strings (``Date=20221001`` would otherwise read as an int)."""


def read_long(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored long table, or ``None`` when ``root`` is missing or empty; unreadable files fail the read."""
    if not fs.has_data(spark, root):
        return None
    return spark.read.schema(LONG_SCHEMA).parquet(root).select("Time", "Value", "Date", "Signal")


def write_long(rows: DataFrame, root: str) -> None:
    """Write long rows, replacing exactly the ``(Date, Signal)`` partitions present in ``rows``.

    Rows are clustered by partition folder with a rebalance hint: a folder holds at
    most 86,400 rows, so it is normally one file, and adaptive execution merges small
    folders into shared tasks and splits any oversized one.
    """
    (
        rows.select("Time", "Value", "Date", "Signal")
        .hint("rebalance", "Date", "Signal")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Date", "Signal")
        .parquet(root)
    )
