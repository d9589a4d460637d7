"""Reports over the listing of the input tree: which files are data, their schemas, sizes and arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import SIGNALS
from tidemark.functions import paths
from tidemark.functions import timecols as tc
from tidemark.sources import tables

REQUIRED_COLUMNS = ("Time", *SIGNALS)
"""Columns every input file needs: the time column and the ten shipped signals."""
LATE_AFTER_HOURS = 24


def ignored(path: Column) -> Column:
    """Paths a scan skips: the name does not end in ``.parquet`` (exact case), or any segment is hidden.

    Hidden means starting with ``.`` or ``_``, as Spark's own file index treats
    ``_SUCCESS`` markers and ``.crc`` checksums.
    """
    hidden = F.exists(paths.segments(path), lambda seg: seg.startswith(".") | seg.startswith("_"))
    return ~paths.file_name(path).endswith(".parquet") | hidden


def rows_per_file(samples: DataFrame) -> DataFrame:
    return samples.groupBy("file").agg(F.count(F.lit(1)).alias("n_rows"))


def file_status(listing: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify every listed path as ``ignored``, ``unreadable``, ``empty`` or ``data``, with its sample rows."""
    counted = listing.join(rows_per_file(samples), listing["path"] == F.col("file"), "left")
    status = (
        F.when(ignored(F.col("path")), F.lit("ignored"))
        .when(F.col("columns").isNull(), F.lit("unreadable"))
        .when(F.col("n_rows").isNull(), F.lit("empty"))
        .otherwise(F.lit("data"))
    )
    return counted.select(
        "path", "size_bytes", "modified_at", "columns", "time_type",
        status.alias("status"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def scan_file_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file classified as data, empty, unreadable or ignored, with its sample rows."""
    listing = tables.source_files(spark, tables_dir)
    samples = tables.samples(spark, tables_dir).select("file")
    return file_status(listing, samples).select("path", "status", "n_rows")


_STATUS_SQL = """
WITH n AS (SELECT file, count(*) AS n FROM signal_samples GROUP BY file)
SELECT path, size_bytes, modified_at, columns, time_type,
  CASE WHEN NOT suffix(string_split(path, '/')[-1], '.parquet')
         OR len(list_filter(string_split(path, '/'), lambda x: starts_with(x, '.') OR starts_with(x, '_'))) > 0
       THEN 'ignored'
       WHEN columns IS NULL THEN 'unreadable'
       WHEN n.n IS NULL THEN 'empty' ELSE 'data' END AS status,
  coalesce(n.n, 0) AS n_rows
FROM source_files LEFT JOIN n ON n.file = source_files.path
"""

SCAN_FILE_TREE_SQL = f"SELECT path, status, n_rows FROM ({_STATUS_SQL})"


def check_signal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable input files whose schema lacks the time column or a shipped signal."""
    listing = tables.source_files(spark, tables_dir)
    readable = listing.where(~ignored(F.col("path")) & F.col("columns").isNotNull())
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return readable.select("path", F.explode(F.array_except(required, F.col("columns"))).alias("missing_column"))


CHECK_SIGNAL_COLUMNS_SQL = f"""
WITH r AS (SELECT path, columns FROM ({_STATUS_SQL}) WHERE status <> 'ignored' AND columns IS NOT NULL),
req AS (SELECT unnest(['Time', 'var0', 'var1', 'var2', 'var3', 'var4', 'var5', 'var6', 'var7', 'var8', 'var9']) AS c)
SELECT path, c AS missing_column FROM r, req WHERE NOT list_contains(columns, c)
"""


def schema_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct input schemas (column names in stored order) with the files and bytes each covers."""
    listing = tables.source_files(spark, tables_dir).where(F.col("columns").isNotNull())
    return listing.groupBy(F.array_join("columns", ",").alias("schema"), "time_type").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )


SCHEMA_VARIANTS_SQL = """
SELECT array_to_string(columns, ',') AS schema, time_type, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes
FROM source_files WHERE columns IS NOT NULL GROUP BY 1, 2
"""


def storage_manifest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input date folder: files listed, data files, bytes and sample rows."""
    listing = tables.source_files(spark, tables_dir)
    samples = tables.samples(spark, tables_dir)
    status = file_status(listing, samples.select("file")).withColumn("date", paths.folder_day(F.col("path")))
    per_day = status.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_if(F.col("status") == "data").alias("n_data"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    rows = samples.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_day.join(rows, "date", "left").select(
        "date", "n_listed", "n_data", F.col("total_bytes").cast("long"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


STORAGE_MANIFEST_PER_DAY_SQL = f"""
WITH s AS (SELECT *, regexp_extract(string_split(path, '/')[2], '^date=([0-9]{{8}})$', 1) AS d FROM ({_STATUS_SQL})),
p AS (SELECT d AS date, count(*) AS n_listed, count(*) FILTER (WHERE status = 'data') AS n_data,
             sum(size_bytes)::BIGINT AS total_bytes FROM s WHERE d <> '' GROUP BY d),
r AS (SELECT date, count(*) AS n FROM signal_samples GROUP BY date)
SELECT p.date, n_listed, n_data, total_bytes, coalesce(r.n, 0) AS n_rows FROM p LEFT JOIN r ON r.date = p.date
"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived more than a day after their last recorded sample."""
    listing = tables.source_files(spark, tables_dir).select("path", "modified_at")
    last = tables.samples(spark, tables_dir).groupBy("file").agg(F.max("Time").alias("last_time"))
    joined = last.join(listing, last["file"] == listing["path"]).where(F.col("last_time").isNotNull())
    delay = (tc.epoch_micros(F.col("modified_at")) - tc.epoch_micros(F.col("last_time"))) / F.lit(3.6e9)
    return joined.select("file", "last_time", "modified_at", delay.alias("delay_hours")).where(
        F.col("delay_hours") > LATE_AFTER_HOURS
    )


LATE_FILES_SQL = """
WITH l AS (SELECT file, max("Time") AS last_time FROM signal_samples GROUP BY file)
SELECT file, last_time, modified_at, (epoch_us(modified_at) - epoch_us(last_time)) / 3.6e9 AS delay_hours
FROM l JOIN source_files ON path = file
WHERE last_time IS NOT NULL AND modified_at > last_time + INTERVAL 24 HOUR
"""
