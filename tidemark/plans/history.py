"""Reports over the jobs' own earlier output: stored gap reports and the stored per-second table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import SIGNALS
from tidemark.functions import timecols as tc
from tidemark.operators import downsample as ds
from tidemark.plans import gap_detection
from tidemark.sources import reports, tables

EARLIEST_START = dt.datetime(2000, 1, 1)
"""The shipped gap ``start_date`` 20000101; a resume point is never earlier."""
RECONCILE_TOLERANCE = 1e-6


def gap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gap records with parsed bounds (``T`` accepted for the space, bad text as null)."""
    return reports.parse(tables.gap_reports(spark, tables_dir))


def read_gap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier gap reports as typed, duplicate-free records with the folder they were stored under."""
    return gap_history(spark, tables_dir).select("file", "init_gap", "end_gap", "date").distinct()


GAP_HISTORY_SQL = """
SELECT file,
  try_strptime(CASE WHEN regexp_full_match(replace(init_gap, 'T', ' '), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
               THEN replace(init_gap, 'T', ' ') END, '%Y-%m-%d %H:%M:%S') AS init_gap,
  try_strptime(CASE WHEN regexp_full_match(replace(end_gap, 'T', ' '), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
               THEN replace(end_gap, 'T', ' ') END, '%Y-%m-%d %H:%M:%S') AS end_gap,
  date
FROM gap_reports
"""

READ_GAP_HISTORY_SQL = f"SELECT DISTINCT * FROM ({GAP_HISTORY_SQL})"


def gap_reports_misfiled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier gap records stored under a day folder other than the day of their gap start."""
    hist = read_gap_history(spark, tables_dir).where(F.col("init_gap").isNotNull())
    expected = tc.day_key(F.col("init_gap"))
    return hist.withColumn("expected_date", expected).where(F.col("date") != F.col("expected_date"))


GAP_REPORTS_MISFILED_SQL = f"""
SELECT *, strftime(init_gap, '%Y%m%d') AS expected_date FROM ({READ_GAP_HISTORY_SQL})
WHERE init_gap IS NOT NULL AND date <> strftime(init_gap, '%Y%m%d')
"""


def latest_gap_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resume point of gap detection: latest stored gap start, with record and file counts."""
    hist = gap_history(spark, tables_dir)
    return hist.agg(
        F.max("init_gap").alias("latest_init_gap"),
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("file").alias("n_files"),
    )


LATEST_GAP_START_SQL = f"""
SELECT max(init_gap) AS latest_init_gap, count(*) AS n_records, count(DISTINCT file) AS n_files FROM ({GAP_HISTORY_SQL})
"""


def resume_point(history: DataFrame | None, start: dt.datetime = EARLIEST_START) -> Column:
    """The later of ``start`` and the greatest stored gap start, as an NTZ literal.

    Only this one value reaches the driver.
    """
    if history is None:
        return tc.ntz(start)
    latest = history.agg(F.max("init_gap")).first()[0]
    return tc.ntz(max(start, latest) if latest is not None else start)


def union_distinct_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier gap records and newly detected gaps merged into one duplicate-free set."""
    history = gap_history(spark, tables_dir).select("file", "init_gap", "end_gap")
    new = gap_detection.detect_gaps(spark, tables_dir).select("file", "init_gap", "end_gap")
    return history.unionByName(new).distinct()


def admit_recent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a resumed gap run must search: those with any row at or after the resume point."""
    start = resume_point(gap_history(spark, tables_dir))
    samples = tables.samples(spark, tables_dir).select("file", "Time")
    per_file = samples.groupBy("file").agg(
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Time") >= start).alias("n_recent"),
    )
    return per_file.where(F.col("n_recent") > 0).drop("n_recent")


def files_missed_by_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose rows all precede the resume point, flagged when no earlier report names them."""
    history = gap_history(spark, tables_dir)
    start = resume_point(history)
    last = tables.samples(spark, tables_dir).groupBy("file").agg(F.max("Time").alias("last_time"))
    missed = last.where(F.col("last_time").isNotNull() & (F.col("last_time") < start))
    named = history.select("file").distinct().withColumn("in_reports", F.lit(True))
    return missed.join(named, "file", "left").select(
        "file", "last_time", F.coalesce("in_reports", F.lit(False)).alias("in_reports")
    )


def latest_signal_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored signal: latest stored second and day, and the number of stored rows."""
    stored = tables.second_means(spark, tables_dir)
    return stored.groupBy("Signal").agg(
        F.max("Time").alias("last_time"), F.max("Date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")
    )


LATEST_SIGNAL_TIME_SQL = """
SELECT "Signal", max("Time") AS last_time, max("Date") AS last_date, count(*) AS n_rows FROM second_means GROUP BY 1
"""


def hourly_from_stored_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-second means rolled up to hourly means, a second stored twice counting once."""
    stored = tables.second_means(spark, tables_dir)
    per_second = stored.groupBy("Time", "Signal").agg(F.avg("Value").alias("v"))
    hour = tc.from_seconds(tc.floor_to(tc.floor_seconds(F.col("Time")), tc.HOUR))
    out = per_second.groupBy(hour.alias("hour"), "Signal").agg(
        F.count(F.lit(1)).alias("n_seconds"), F.avg("v").alias("Value")
    )
    return out.withColumn("Date", tc.day_key(F.col("hour")))


HOURLY_FROM_STORED_MEANS_SQL = """
WITH s AS (SELECT "Time", "Signal", avg("Value") AS v FROM second_means GROUP BY 1, 2)
SELECT date_trunc('hour', "Time") AS hour, "Signal", count(*) AS n_seconds, avg(v) AS "Value",
       strftime(date_trunc('hour', "Time"), '%Y%m%d') AS "Date"
FROM s GROUP BY 1, 2
"""


def signal_history_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds stored more than once for the same signal, with the spread of their values."""
    stored = tables.second_means(spark, tables_dir)
    out = stored.groupBy("Time", "Signal").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Value").alias("n_values"),
        F.min("Value").alias("min_value"),
        F.max("Value").alias("max_value"),
    )
    return out.where(F.col("n_rows") > 1)


SIGNAL_HISTORY_CONFLICTS_SQL = """
SELECT "Time", "Signal", count(*) AS n_rows, count(DISTINCT "Value") AS n_values, min("Value") AS min_value,
       max("Value") AS max_value
FROM second_means GROUP BY 1, 2 HAVING count(*) > 1
"""


def reconcile_stored_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-second means that disagree with a recomputation from the samples, or are stored twice."""
    stored = tables.second_means(spark, tables_dir)
    fresh = ds.downsample(tables.samples(spark, tables_dir), SIGNALS).select(
        "Time", "Signal", F.col("Value").alias("recomputed_value")
    )
    counted = stored.withColumn("n_stored", F.count(F.lit(1)).over(Window.partitionBy("Time", "Signal")))
    joined = counted.join(fresh, ["Time", "Signal"])
    # Equal infinities agree, although their difference is not a number.
    off = (F.col("Value") != F.col("recomputed_value")) & (
        F.abs(F.col("Value") - F.col("recomputed_value"))
        > F.lit(RECONCILE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs("recomputed_value"))
    )
    return joined.where((F.col("n_stored") > 1) | off).select(
        "Time", "Signal", F.col("Value").alias("stored_value"), "recomputed_value", "n_stored"
    )


RECONCILE_STORED_MEANS_SQL = """
WITH r AS (
  SELECT date_trunc('second', "Time") AS t, var0, var1, var2, var3, var4, var5, var6, var7, var8, var9
  FROM signal_samples WHERE "Time" IS NOT NULL),
u AS (UNPIVOT r ON var0, var1, var2, var3, var4, var5, var6, var7, var8, var9 INTO NAME "Signal" VALUE v),
m AS (SELECT t, "Signal", avg(v) FILTER (WHERE NOT isnan(v)) AS rv FROM u GROUP BY t, "Signal"),
f AS (SELECT * FROM m WHERE rv IS NOT NULL AND NOT isnan(rv)),
s AS (SELECT *, count(*) OVER (PARTITION BY "Time", "Signal") AS n_stored FROM second_means)
SELECT s."Time", s."Signal", s."Value" AS stored_value, f.rv AS recomputed_value, n_stored
FROM s JOIN f ON f.t = s."Time" AND f."Signal" = s."Signal"
WHERE n_stored > 1 OR (s."Value" <> f.rv AND abs(s."Value" - f.rv) > 1e-6 * greatest(1, abs(f.rv)))
"""


_RESUME_POINT_SQL = f"""SELECT greatest(TIMESTAMP '2000-01-01 00:00:00',
                                 coalesce(max(init_gap), TIMESTAMP '2000-01-01 00:00:00')) AS r
                        FROM ({GAP_HISTORY_SQL})"""

UNION_DISTINCT_GAPS_SQL = """
WITH s AS (SELECT DISTINCT file, date_trunc('second', "Time") AS t FROM signal_samples WHERE "Time" IS NOT NULL
           AND file IN (SELECT file FROM signal_samples WHERE "Time" >= TIMESTAMP '2000-01-01 00:00:00')),
st AS (SELECT file, lag(t) OVER (PARTITION BY file ORDER BY t) AS init_gap, t AS end_gap FROM s)
SELECT DISTINCT * FROM (
  SELECT file, init_gap, end_gap FROM st WHERE init_gap IS NOT NULL
  UNION ALL SELECT file, init_gap, end_gap FROM (""" + GAP_HISTORY_SQL + "))"

ADMIT_RECENT_FILES_SQL = f"""
WITH rp AS ({_RESUME_POINT_SQL})
SELECT file, min("Time") AS first_time, max("Time") AS last_time, count(*) AS n_rows
FROM signal_samples GROUP BY file
HAVING file IN (SELECT file FROM signal_samples, rp WHERE "Time" >= rp.r)
"""

FILES_MISSED_BY_RESUME_SQL = f"""
WITH rp AS ({_RESUME_POINT_SQL}),
l AS (SELECT file, max("Time") AS last_time FROM signal_samples GROUP BY file)
SELECT file, last_time, file IN (SELECT file FROM gap_reports) AS in_reports
FROM l, rp WHERE last_time IS NOT NULL AND last_time < rp.r
"""


COUNT_START = dt.datetime(2022, 10, 1)
"""Start time of the recent-row count, 2022-10-01 00:00:00."""


def count_recent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: all rows, rows at or after the start (compared before flooring) and whether a run must read it."""
    samples = tables.samples(spark, tables_dir).select("file", "Time")
    per_file = samples.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Time") >= tc.ntz(COUNT_START)).alias("n_recent"),
    )
    return per_file.withColumn("admitted", F.col("n_recent") > 0)


COUNT_RECENT_ROWS_SQL = """
SELECT file, count(*) AS n_rows, count(*) FILTER (WHERE "Time" >= TIMESTAMP '2022-10-01 00:00:00') AS n_recent,
       count(*) FILTER (WHERE "Time" >= TIMESTAMP '2022-10-01 00:00:00') > 0 AS admitted
FROM signal_samples GROUP BY file
"""
