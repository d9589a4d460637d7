"""Gap reports: detection as shipped, summaries, histograms, threshold sweeps and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import paths
from tidemark.functions import timecols as tc
from tidemark.operators import gaps as gp
from tidemark.sources import reports, tables

SHIPPED_MIN_GAP = 0.5
"""Shipped ``minimal_time_gap`` of 0.5 second; floored seconds make every step qualify."""
SHIPPED_START = dt.datetime(2000, 1, 1)
"""Shipped ``start_date`` 20000101."""
SUMMARY_MIN_GAP = 1.0
"""A gap in summaries is at least one missing second: a step strictly above 1 s."""
SWEEP_THRESHOLDS = (1, 2, 5, 60, 600, 3600)
"""Thresholds, in seconds, of the threshold sweep."""
LENGTH_BUCKETS = (("2-4", 2, 4), ("5-59", 5, 59), ("60-599", 60, 599), ("600-3599", 600, 3599), ("3600+", 3600, None))
"""Gap length histogram buckets: label, least and greatest length in seconds."""


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.samples(spark, tables_dir).select("file", "Time")


def detect_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped gap detection: 0.5 s strictly greater, start 2000-01-01, per file, split by day."""
    return gp.find_gaps(_samples(spark, tables_dir), SHIPPED_MIN_GAP, tc.ntz(SHIPPED_START))


DETECT_GAPS_SQL = """
WITH adm AS (SELECT DISTINCT file FROM signal_samples WHERE "Time" >= TIMESTAMP '2000-01-01 00:00:00'),
s AS (SELECT DISTINCT file, date_trunc('second', "Time") AS t FROM signal_samples
      WHERE "Time" IS NOT NULL AND file IN (SELECT file FROM adm)),
st AS (SELECT file, lag(t) OVER (PARTITION BY file ORDER BY t) AS init_gap, t AS end_gap FROM s)
SELECT file, init_gap, end_gap, strftime(init_gap, '%Y%m%d') AS date FROM st
WHERE init_gap IS NOT NULL AND epoch(end_gap) - epoch(init_gap) > 0.5
"""


def detect_gaps_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped gaps, bucketed by the hour of their start instead of the day."""
    return gp.find_gaps(_samples(spark, tables_dir), SHIPPED_MIN_GAP, tc.ntz(SHIPPED_START), split_by="hour")


DETECT_GAPS_HOURLY_SQL = f"""
SELECT *, strftime(init_gap, '%H') AS hour FROM ({DETECT_GAPS_SQL})
"""


def count_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shipped gaps and of files with any; zeros when there are none."""
    found = detect_gaps(spark, tables_dir)
    return found.agg(F.count(F.lit(1)).alias("n_gaps"), F.countDistinct("file").alias("n_files"))


COUNT_GAPS_SQL = f"""
SELECT count(*) AS n_gaps, count(DISTINCT file) AS n_files FROM ({DETECT_GAPS_SQL})
"""


def distinct_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct observed seconds of each file, all times included."""
    buckets = gp.second_buckets(_samples(spark, tables_dir), ["file"])
    return buckets.select("file", F.explode("secs").alias("sec")).select("file", tc.from_seconds(F.col("sec")).alias("Time"))


DISTINCT_SECONDS_SQL = """
SELECT DISTINCT file, date_trunc('second', "Time") AS "Time" FROM signal_samples WHERE "Time" IS NOT NULL
"""


def time_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observed second of each file with the previous observed second and the step between."""
    st = gp.steps(gp.second_buckets(_samples(spark, tables_dir), ["file"]), ["file"])
    return st.select(
        "file",
        tc.from_seconds(F.col("sec")).alias("Time"),
        tc.from_seconds(F.col("prev")).alias("previous_time"),
        (F.col("sec") - F.col("prev")).alias("step_seconds"),
    )


TIME_STEPS_SQL = f"""
WITH s AS ({DISTINCT_SECONDS_SQL})
SELECT file, "Time", lag("Time") OVER w AS previous_time,
       CAST(epoch("Time") - epoch(lag("Time") OVER w) AS BIGINT) AS step_seconds
FROM s WINDOW w AS (PARTITION BY file ORDER BY "Time")
"""


def _summary_gaps(spark: SparkSession, tables_dir: str, keys=("file",)) -> tuple[DataFrame, DataFrame]:
    if keys == ("file",):
        rows = _samples(spark, tables_dir)
    else:
        rows = _samples(spark, tables_dir).withColumn("folder", paths.folder_of(F.col("file")))
    buckets = gp.second_buckets(rows, list(keys))
    found = gp.gaps(buckets, list(keys), SUMMARY_MIN_GAP).withColumn("length", F.col("end") - F.col("init"))
    return buckets, found


def gap_summary_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: gaps of at least one missing second, their total and longest length, and the extent."""
    summary = gp.gap_summary(gp.second_buckets(_samples(spark, tables_dir), ["file"]), ["file"], SUMMARY_MIN_GAP)
    return summary.select(
        "file", "n_gaps", "gap_seconds", F.col("longest").alias("longest_gap_seconds"),
        tc.from_seconds(F.col("first")).alias("first_time"),
        tc.from_seconds(F.col("last")).alias("last_time"),
    )


_SUMMARY_GAPS_SQL = """
WITH s AS (SELECT DISTINCT file, date_trunc('second', "Time") AS t FROM signal_samples WHERE "Time" IS NOT NULL),
st AS (SELECT file, lag(t) OVER (PARTITION BY file ORDER BY t) AS init_gap, t AS end_gap FROM s)
SELECT file, init_gap, end_gap, CAST(epoch(end_gap) - epoch(init_gap) AS BIGINT) AS gap_seconds
FROM st WHERE init_gap IS NOT NULL AND epoch(end_gap) - epoch(init_gap) > 1
"""

GAP_SUMMARY_PER_FILE_SQL = f"""
WITH g AS ({_SUMMARY_GAPS_SQL}),
e AS (SELECT file, min(date_trunc('second', "Time")) AS first_time, max(date_trunc('second', "Time")) AS last_time
      FROM signal_samples WHERE "Time" IS NOT NULL GROUP BY file),
a AS (SELECT file, count(*) AS n, sum(gap_seconds) AS tot, max(gap_seconds) AS mx FROM g GROUP BY file)
SELECT e.file, coalesce(n, 0) AS n_gaps, coalesce(tot, 0) AS gap_seconds, coalesce(mx, 0) AS longest_gap_seconds,
       first_time, last_time
FROM e LEFT JOIN a ON e.file = a.file
"""


def gap_summary_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of gap start: gaps, files affected, total and longest length."""
    _, found = _summary_gaps(spark, tables_dir)
    return found.groupBy(tc.day_key(tc.from_seconds(F.col("init"))).alias("date")).agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.countDistinct("file").alias("n_files"),
        F.sum("length").alias("gap_seconds"),
        F.max("length").alias("longest_gap_seconds"),
    )


GAP_SUMMARY_PER_DAY_SQL = f"""
SELECT strftime(init_gap, '%Y%m%d') AS date, count(*) AS n_gaps, count(DISTINCT file) AS n_files,
       sum(gap_seconds) AS gap_seconds, max(gap_seconds) AS longest_gap_seconds
FROM ({_SUMMARY_GAPS_SQL}) GROUP BY 1
"""


def longest_gaps_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 longest gaps over all files, ranked; ties by file, then gap start.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only
    100 rows per partition ever move.
    """
    _, found = _summary_gaps(spark, tables_dir)
    top = found.orderBy(F.col("length").desc(), F.col("file").asc(), F.col("init").asc()).limit(100)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("length").desc(), F.col("file").asc(), F.col("init").asc())),
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "file",
        tc.from_seconds(F.col("init")).alias("init_gap"),
        tc.from_seconds(F.col("end")).alias("end_gap"),
        F.col("length").alias("gap_seconds"),
    )


LONGEST_GAPS_TOP100_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gap_seconds DESC, file, init_gap) AS INTEGER) AS rank,
       file, init_gap, end_gap, gap_seconds
FROM ({_SUMMARY_GAPS_SQL}) ORDER BY gap_seconds DESC, file, init_gap LIMIT 100
"""


def gap_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap lengths in five fixed buckets, every bucket present."""
    _, found = _summary_gaps(spark, tables_dir)
    label = None
    for name, lo, hi in LENGTH_BUCKETS:
        cond = F.col("length") >= lo if hi is None else F.col("length").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    counted = found.groupBy(label.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("total")
    )
    labels = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(LENGTH_BUCKETS)], "bucket string, pos int")
    return (
        labels.join(counted, "bucket", "left")
        .orderBy("pos")
        .select(
            "bucket",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_gaps"),
            F.coalesce("total", F.lit(0)).cast("long").alias("gap_seconds"),
        )
    )


GAP_LENGTH_HISTOGRAM_SQL = f"""
WITH g AS ({_SUMMARY_GAPS_SQL}),
b AS (SELECT * FROM (VALUES ('2-4', 2, 4), ('5-59', 5, 59), ('60-599', 60, 599), ('600-3599', 600, 3599),
                            ('3600+', 3600, 9223372036854775807)) v(bucket, lo, hi))
SELECT bucket, count(g.gap_seconds) AS n_gaps, coalesce(sum(g.gap_seconds), 0) AS gap_seconds
FROM b LEFT JOIN g ON g.gap_seconds BETWEEN b.lo AND b.hi GROUP BY bucket
"""


def gap_counts_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold sweep: gaps per file and threshold, zeros included.

    All thresholds are counted inside each hour bucket, then summed up once per file.
    """
    buckets = gp.second_buckets(_samples(spark, tables_dir), ["file"])
    lengths = gp.gap_lengths(buckets, ["file"], min(SWEEP_THRESHOLDS))

    def count(threshold: int) -> F.Column:
        longer = F.filter("lengths", lambda d: d > threshold)
        n_gaps, total = F.sum(F.size(longer)), F.sum(gp.total_length(longer))
        return F.struct(F.lit(threshold).cast("long").alias("threshold_seconds"), n_gaps.alias("n_gaps"), total.alias("gap_seconds"))

    return lengths.groupBy("file").agg(F.array(*map(count, SWEEP_THRESHOLDS)).alias("sweep")).select("file", F.inline("sweep"))


GAP_COUNTS_BY_THRESHOLD_SQL = """
WITH s AS (SELECT DISTINCT file, date_trunc('second', "Time") AS t FROM signal_samples WHERE "Time" IS NOT NULL),
st AS (SELECT file, epoch(t) - epoch(lag(t) OVER (PARTITION BY file ORDER BY t)) AS step FROM s),
th AS (SELECT * FROM (VALUES (1), (2), (5), (60), (600), (3600)) v(threshold_seconds)),
f AS (SELECT DISTINCT file FROM s)
SELECT f.file, th.threshold_seconds,
       (SELECT count(*) FROM st WHERE st.file = f.file AND st.step > th.threshold_seconds) AS n_gaps,
       (SELECT coalesce(CAST(sum(step) AS BIGINT), 0) FROM st WHERE st.file = f.file AND st.step > th.threshold_seconds)
         AS gap_seconds
FROM f, th
"""


def approx_gap_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact gap count and approximate median, 90th and 99th percentile gap lengths.

    ``percentile_approx`` keeps a mergeable sketch per partition; accuracy 10000
    bounds the rank error by n/10000.
    """
    _, found = _summary_gaps(spark, tables_dir)
    q = F.percentile_approx(F.col("length").cast("double"), [0.5, 0.9, 0.99], 10000)
    return found.agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("q")).select(
        "n_gaps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def detect_gaps_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps per recorder folder, pooling the seconds of all its files across days."""
    _, found = _summary_gaps(spark, tables_dir, keys=("folder",))
    return found.select(
        "folder", tc.from_seconds(F.col("init")).alias("init_gap"), tc.from_seconds(F.col("end")).alias("end_gap")
    )


_FOLDER_SQL = "array_to_string(list_slice(string_split(file, '/'), 3, len(string_split(file, '/')) - 1), '/')"

DETECT_GAPS_ACROSS_FILES_SQL = f"""
WITH s AS (SELECT DISTINCT {_FOLDER_SQL} AS folder, date_trunc('second', "Time") AS t
           FROM signal_samples WHERE "Time" IS NOT NULL),
st AS (SELECT folder, lag(t) OVER (PARTITION BY folder ORDER BY t) AS init_gap, t AS end_gap FROM s)
SELECT folder, init_gap, end_gap FROM st WHERE init_gap IS NOT NULL AND epoch(end_gap) - epoch(init_gap) > 1
"""


def gap_report_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's shipped gaps rendered as one JSON array of records, ordered by gap start, then file."""
    return reports.as_json_arrays(detect_gaps(spark, tables_dir))


def file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: extent in seconds, distinct seconds with data and the share of the extent covered."""
    extent = gp.series_extent(gp.second_buckets(_samples(spark, tables_dir), ["file"]), ["file"])
    span = F.col("last") - F.col("first") + 1
    return extent.select(
        "file",
        tc.from_seconds(F.col("first")).alias("first_time"),
        tc.from_seconds(F.col("last")).alias("last_time"),
        F.col("n_seconds").cast("long").alias("n_seconds"),
        span.alias("span_seconds"),
        (F.col("n_seconds") / span).alias("coverage"),
    )


FILE_COVERAGE_SQL = """
SELECT file, min(t) AS first_time, max(t) AS last_time, count(DISTINCT t) AS n_seconds,
       CAST(epoch(max(t)) - epoch(min(t)) + 1 AS BIGINT) AS span_seconds,
       count(DISTINCT t) / (epoch(max(t)) - epoch(min(t)) + 1) AS coverage
FROM (SELECT file, date_trunc('second', "Time") AS t FROM signal_samples WHERE "Time" IS NOT NULL)
GROUP BY file
"""


def unit_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorder folder and calendar day: seconds with data from any file, and the day's share covered."""
    rows = _samples(spark, tables_dir).where(F.col("Time").isNotNull())
    sec = tc.floor_seconds(F.col("Time"))
    keyed = rows.select(
        paths.folder_of(F.col("file")).alias("folder"),
        tc.day_key(F.col("Time")).alias("day"),
        sec.alias("sec"),
        "file",
    )
    out = keyed.groupBy("folder", "day").agg(
        F.countDistinct("sec").alias("n_seconds"), F.countDistinct("file").alias("n_files")
    )
    return out.withColumn("coverage", F.col("n_seconds") / F.lit(float(tc.DAY)))


UNIT_DAILY_COVERAGE_SQL = f"""
SELECT folder, strftime(t, '%Y%m%d') AS day, count(DISTINCT t) AS n_seconds, count(DISTINCT file) AS n_files,
       count(DISTINCT t) / 86400.0 AS coverage
FROM (SELECT {_FOLDER_SQL} AS folder, file, date_trunc('second', "Time") AS t
      FROM signal_samples WHERE "Time" IS NOT NULL)
GROUP BY 1, 2
"""


def approx_distinct_seconds_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of each file's distinct seconds (1% relative standard deviation)."""
    rows = _samples(spark, tables_dir).where(F.col("Time").isNotNull())
    return rows.groupBy("file").agg(
        F.approx_count_distinct(tc.floor_seconds(F.col("Time")), 0.01).cast("double").alias("approx_seconds")
    )


def gap_summary_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorder folder: gaps of its pooled seconds (within and between its files), their total and
    longest length, and the folder's observed extent and distinct seconds."""
    rows = _samples(spark, tables_dir).select(paths.folder_of(F.col("file")).alias("folder"), "Time")
    summary = gp.gap_summary(gp.second_buckets(rows, ["folder"]), ["folder"], SUMMARY_MIN_GAP)
    return summary.select(
        "folder", "n_gaps", "gap_seconds", F.col("longest").alias("longest_gap_seconds"),
        tc.from_seconds(F.col("first")).alias("first_time"),
        tc.from_seconds(F.col("last")).alias("last_time"),
        "n_seconds",
    )


GAP_SUMMARY_PER_FOLDER_SQL = f"""
WITH s AS (SELECT DISTINCT {_FOLDER_SQL} AS folder, date_trunc('second', "Time") AS t
           FROM signal_samples WHERE "Time" IS NOT NULL),
st AS (SELECT folder, epoch(t) - epoch(lag(t) OVER (PARTITION BY folder ORDER BY t)) AS step FROM s),
g AS (SELECT folder, count(*) AS n, CAST(sum(step) AS BIGINT) AS tot, CAST(max(step) AS BIGINT) AS mx
      FROM st WHERE step > 1 GROUP BY folder),
e AS (SELECT folder, min(t) AS first_time, max(t) AS last_time, count(*) AS n_seconds FROM s GROUP BY folder)
SELECT e.folder, coalesce(n, 0) AS n_gaps, coalesce(tot, 0) AS gap_seconds, coalesce(mx, 0) AS longest_gap_seconds,
       first_time, last_time, n_seconds
FROM e LEFT JOIN g ON g.folder = e.folder
"""
