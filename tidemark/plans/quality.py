"""Data-quality reports over the wide samples: repeats, value quality, clock problems, sampling rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import SIGNALS
from tidemark.functions import timecols as tc
from tidemark.sources import tables

EARLIEST_START = dt.datetime(2000, 1, 1)
"""The shipped earliest start; no job can place a row timed before it."""
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20221001


def duplicate_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times recorded more than once within a file, telling exact repeats from conflicting values.

    Repeated times are found first on ``(file, Time)`` alone, a narrow aggregation;
    only the rows of repeated times are then compared on all columns. Spark's
    grouping treats null as equal to null and NaN as equal to NaN.
    """
    samples = tables.samples(spark, tables_dir).where(F.col("Time").isNotNull())
    repeated = samples.groupBy("file", "Time").count().where(F.col("count") > 1).select("file", "Time")
    rows = samples.join(repeated, ["file", "Time"], "left_semi")
    distinct_rows = rows.groupBy(*samples.columns).count()
    out = distinct_rows.groupBy("file", "Time").agg(
        F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return out.withColumn("conflicting", F.col("n_distinct") > 1)


DUPLICATE_TIMESTAMPS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM signal_samples WHERE "Time" IS NOT NULL GROUP BY ALL)
SELECT file, "Time", sum(c)::BIGINT AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflicting
FROM d GROUP BY file, "Time" HAVING sum(c) > 1
"""


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, distinct rows (null = null, NaN = NaN) and the repeats between them.

    A first pass counts a hash of each row. Only rows whose hash repeats are then compared in full.
    """
    samples = tables.samples(spark, tables_dir)
    # Adding zero makes a negative zero positive, so that equal values have equal hashes.
    row_hash = F.xxhash64("Time", "date", *(F.col(s) + 0.0 for s in SIGNALS))
    hashed = samples.withColumn("row_hash", row_hash)
    counted = hashed.groupBy("file", "row_hash").agg(F.count("*").alias("n_rows"))
    repeated = hashed.join(counted.where("n_rows > 1").select("file", "row_hash"), ["file", "row_hash"], "left_semi")
    compared = repeated.select(samples.columns).distinct().groupBy("file").agg(F.count("*").alias("n_distinct"))
    single = counted.groupBy("file").agg(F.sum("n_rows").alias("n_rows"), F.count_if(F.col("n_rows") == 1).alias("n_single"))
    n_distinct = F.col("n_single") + F.coalesce("n_distinct", F.lit(0))
    out = single.join(compared, "file", "left").select("file", "n_rows", n_distinct.alias("n_distinct"))
    return out.withColumn("n_repeats", F.col("n_rows") - F.col("n_distinct"))


EXACT_DUPLICATE_ROWS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM signal_samples GROUP BY ALL)
SELECT file, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct, (sum(c) - count(*))::BIGINT AS n_repeats
FROM d GROUP BY file
"""


def signal_quality_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and signal: counts of null, NaN, infinite and finite values over all rows."""
    samples = tables.samples(spark, tables_dir)
    inf = F.lit(float("inf"))

    def counts(s: str):
        c = F.col(s)
        is_nan = c.isNotNull() & F.isnan(c)
        is_inf = c.isNotNull() & (F.abs(c) == inf)
        return F.struct(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(c.isNull()).alias("n_null"),
            F.count_if(is_nan).alias("n_nan"),
            F.count_if(is_inf).alias("n_inf"),
            F.count_if(c.isNotNull() & ~is_nan & ~is_inf).alias("n_finite"),
        ).alias(s)

    wide = samples.groupBy("file").agg(*[counts(s) for s in SIGNALS])
    long = wide.unpivot(["file"], list(SIGNALS), "Signal", "q")
    return long.select("file", "Signal", "q.n_rows", "q.n_null", "q.n_nan", "q.n_inf", "q.n_finite")


SIGNAL_QUALITY_PER_FILE_SQL = """
WITH u AS (SELECT * FROM signal_samples
           UNPIVOT INCLUDE NULLS (v FOR "Signal" IN (var0, var1, var2, var3, var4, var5, var6, var7, var8, var9)))
SELECT file, "Signal", count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(v)) AS n_nan, count(*) FILTER (WHERE isinf(v)) AS n_inf,
       count(*) FILTER (WHERE isfinite(v)) AS n_finite
FROM u GROUP BY file, "Signal"
"""


def rows_before_folder_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with rows timed before midnight of their own ``date=`` folder, e.g. unsynced recorder clocks."""
    samples = tables.samples(spark, tables_dir)
    early = samples.where(F.col("Time") < tc.parse_day(F.col("date")))
    return early.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_early"),
        F.min("Time").alias("earliest_time"),
        F.max("Time").alias("latest_early_time"),
    )


ROWS_BEFORE_FOLDER_DATE_SQL = """
SELECT file, count(*) AS n_early, min("Time") AS earliest_time, max("Time") AS latest_early_time
FROM signal_samples WHERE "Time" < strptime(date, '%Y%m%d') GROUP BY file
"""


def quarantine_reason():
    return (
        F.when(F.col("Time").isNull(), F.lit("null_time"))
        .when(F.col("Time") < tc.ntz(EARLIEST_START), F.lit("before_start"))
    )


def quarantine_sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows no job can place in time: null times and times before 2000-01-01, with the reason."""
    samples = tables.samples(spark, tables_dir)
    return samples.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


QUARANTINE_SAMPLE_ROWS_SQL = """
SELECT *, CASE WHEN "Time" IS NULL THEN 'null_time' ELSE 'before_start' END AS reason
FROM signal_samples WHERE "Time" IS NULL OR "Time" < TIMESTAMP '2000-01-01 00:00:00'
"""


def split_quarantine(samples: DataFrame, target: str) -> None:
    """Write clean and quarantined rows apart, as Parquet below ``part=clean`` and ``part=quarantined``.

    Each row has a reason or none, so that together they hold every input row exactly once. ``reason`` is null in
    clean rows. Each part is written on its own, so that no task has to sort its rows by part.
    """
    tagged = samples.withColumn("reason", quarantine_reason())
    tagged.where("reason is null").write.parquet(f"{target}/part=clean")
    tagged.where("reason is not null").write.parquet(f"{target}/part=quarantined")


def sample_rows_one_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the wide samples; each row, repeats included, decided alone.

    A row is chosen by a hash of its recording and its place in the stored file, so the way the scan is split does
    not matter.
    """
    samples = tables.samples(spark, tables_dir)
    place = F.xxhash64(F.lit(SAMPLE_SEED), "file", F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return samples.where(F.pmod(place, F.lit(1_000_000)) < int(SAMPLE_FRACTION * 1_000_000))


def sampling_rate_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per observed second of each file and the most common rows-per-second count (smaller on ties)."""
    samples = tables.samples(spark, tables_dir).where(F.col("Time").isNotNull())
    per_second = samples.groupBy("file", tc.floor_seconds(F.col("Time")).alias("sec")).count()
    freq = per_second.groupBy("file", F.col("count").alias("per_sec")).agg(F.count(F.lit(1)).alias("n_sec"),
                                                                          F.sum("count").alias("rows"))
    out = freq.groupBy("file").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("n_sec").alias("n_seconds"),
        F.max(F.struct(F.col("n_sec"), (-F.col("per_sec")).alias("neg"))).alias("mode"),
    )
    return out.select(
        "file",
        F.col("n_rows").cast("long"),
        F.col("n_seconds").cast("long"),
        (F.col("n_rows") / F.col("n_seconds")).alias("rows_per_second"),
        (-F.col("mode.neg")).alias("modal_rows"),
    )


SAMPLING_RATE_PER_FILE_SQL = """
WITH ps AS (SELECT file, date_trunc('second', "Time") AS s, count(*) AS c FROM signal_samples
            WHERE "Time" IS NOT NULL GROUP BY 1, 2),
f AS (SELECT file, c, count(*) AS k FROM ps GROUP BY 1, 2),
m AS (SELECT file, arg_max(c, (k, -c)) AS modal_rows FROM f GROUP BY file)
SELECT ps.file, sum(c)::BIGINT AS n_rows, count(*) AS n_seconds, sum(c) / count(*) AS rows_per_second,
       any_value(modal_rows) AS modal_rows
FROM ps JOIN m USING (file) GROUP BY ps.file
"""
