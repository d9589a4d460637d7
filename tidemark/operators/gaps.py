"""Distinct observed seconds, steps between them and gaps, per series.

A series is identified by ``keys`` (the input file, or a recorder folder). The
obvious plan, ``lag(Time).over(Window.partitionBy("file").orderBy("Time"))``,
puts every second of a file into one task; a single continuous file can hold a
large share of all rows, so that window does not scale.

Instead the distinct seconds of a series are collected per hour bucket. A bucket
never holds more than 3600 seconds, whatever the skew, and the collection is a
partial aggregation (map-side ``collect_set``), so only distinct seconds cross the
shuffle. Steps inside a bucket are read off its sorted array. The step into a
bucket's first second comes from the previous non-empty bucket of the same series,
found with ``lag`` over a bounds table that holds one row per series and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import timecols as tc

BUCKET_SECONDS = tc.HOUR


def second_buckets(samples: DataFrame, keys: Sequence[str], time_col: str = "Time") -> DataFrame:
    """Distinct observed seconds of each series, as one sorted array per hour bucket.

    Columns: ``*keys, bucket, secs``; ``secs`` holds epoch seconds in ascending order.
    Rows with a null time give nothing.
    """
    sec = tc.floor_seconds(F.col(time_col))
    return buckets_of_seconds(samples.where(F.col(time_col).isNotNull()).select(*keys, sec.alias("sec")), keys)


def buckets_of_seconds(rows: DataFrame, keys: Sequence[str], sec_col: str = "sec") -> DataFrame:
    """Distinct epoch seconds of each series as sorted arrays per hour bucket: ``*keys, bucket, secs``."""
    return (
        rows.where(F.col(sec_col).isNotNull())
        .groupBy(*keys, tc.bucket_of(F.col(sec_col), BUCKET_SECONDS).alias("bucket"))
        .agg(F.array_sort(F.collect_set(sec_col)).alias("secs"))
    )


def bucket_bounds(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and last second of every bucket, and the last second of the series' previous bucket.

    One row per series and non-empty hour, so the window here stays small even for
    a series that holds most of the data.
    """
    by_series = Window.partitionBy(*keys).orderBy("bucket")
    return buckets.select(
        *keys,
        "bucket",
        F.element_at("secs", 1).alias("first"),
        F.element_at("secs", -1).alias("last"),
        F.size("secs").alias("n_seconds"),
    ).withColumn("prev_last", F.lag("last").over(by_series))


def steps(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every observed second with the previous observed second of its series.

    Columns: ``*keys, sec, prev``; ``prev`` is null for the first second of a series.
    """
    inner = buckets.select(*keys, F.posexplode("secs").alias("pos", "sec"), "secs").where(F.col("pos") > 0)
    inner = inner.select(*keys, "sec", F.element_at("secs", F.col("pos")).alias("prev"))
    edges = bucket_bounds(buckets, keys).select(*keys, F.col("first").alias("sec"), F.col("prev_last").alias("prev"))
    return inner.unionByName(edges)


def gaps(buckets: DataFrame, keys: Sequence[str], min_gap_seconds: float) -> DataFrame:
    """Consecutive observed seconds ``(init, end)`` of a series lying more than ``min_gap_seconds`` apart.

    The comparison is strict, as in the shipped detector. Columns: ``*keys, init, end``
    in epoch seconds. Only qualifying steps are exploded into rows.
    """
    threshold = F.lit(float(min_gap_seconds))
    n = F.size("secs")
    pairs = F.zip_with(
        F.slice("secs", 1, n - 1),
        F.slice("secs", 2, n - 1),
        lambda p, s: F.struct(p.alias("init"), s.alias("end")),
    )
    wide = F.filter(pairs, lambda z: (z["end"] - z["init"]) > threshold)
    inner = buckets.select(*keys, F.explode(wide).alias("g")).select(*keys, "g.init", "g.end")
    edges = (
        bucket_bounds(buckets, keys)
        .where((F.col("first") - F.col("prev_last")) > threshold)
        .select(*keys, F.col("prev_last").alias("init"), F.col("first").alias("end"))
    )
    return inner.unionByName(edges)


def series_extent(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and last observed second and the number of distinct seconds of each series."""
    return buckets.groupBy(*keys).agg(
        F.min(F.element_at("secs", 1)).alias("first"),
        F.max(F.element_at("secs", -1)).alias("last"),
        F.sum(F.size("secs")).alias("n_seconds"),
    )


def gap_lengths(buckets: DataFrame, keys: Sequence[str], min_gap_seconds: float) -> DataFrame:
    """``lengths`` of the gaps that end in each bucket, with its ``first, last, seconds``; one small row for each bucket."""
    n, threshold = F.size("secs"), F.lit(float(min_gap_seconds))
    steps = F.zip_with(F.slice("secs", 1, n - 1), F.slice("secs", 2, n - 1), lambda p, s: s - p)
    inner = buckets.select(
        *keys, "bucket", F.element_at("secs", 1).alias("first"), F.element_at("secs", -1).alias("last"),
        n.alias("seconds"), F.filter(steps, lambda d: d > threshold).alias("lengths"),
    )
    before = F.col("first") - F.lag("last").over(Window.partitionBy(*keys).orderBy("bucket"))
    return inner.withColumn("before", before).withColumn(
        "lengths", F.when(F.col("before") > threshold, F.concat("lengths", F.array("before"))).otherwise(F.col("lengths"))
    ).drop("before")


def total_length(lengths: Column) -> Column:
    """The sum of an array of gap lengths."""
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, d: total + d)


def gap_summary(buckets: DataFrame, keys: Sequence[str], min_gap_seconds: float) -> DataFrame:
    """Number, total and greatest length of the gaps of each series, with its extent and distinct seconds.

    Gaps are summed up inside their bucket, so that one small row per bucket goes on and the
    times are read once. Columns: ``*keys, n_gaps, gap_seconds, longest, first, last, n_seconds``;
    a series without gaps has zeros.
    """
    return gap_lengths(buckets, keys, min_gap_seconds).groupBy(*keys).agg(
        F.sum(F.size("lengths")).alias("n_gaps"),
        F.sum(total_length(F.col("lengths"))).alias("gap_seconds"),
        F.coalesce(F.max(F.array_max("lengths")), F.lit(0).cast("long")).alias("longest"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("seconds").alias("n_seconds"),
    )


def seconds_before(points: DataFrame, buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to every point ``*keys, sec`` how many seconds its series has before it, and whether it has that second.

    Adds ``n_before`` and ``observed``. Whole hours are counted by their size, in a window with one row
    for each hour and point of a series; only the point's own hour is searched.
    """
    points = points.withColumn("bucket", tc.bucket_of(F.col("sec"), BUCKET_SECONDS))
    hours = buckets.select(*keys, "bucket", F.size("secs").alias("n")).unionByName(points.select(*keys, "bucket", F.lit(0).alias("n")).distinct())
    earlier = Window.partitionBy(*keys).orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier")).distinct()
    own = points.join(hours, [*keys, "bucket"]).join(buckets, [*keys, "bucket"], "left")
    inside = F.coalesce(F.size(F.filter("secs", lambda s: s < F.col("sec"))), F.lit(0))
    observed = F.coalesce(F.array_contains("secs", F.col("sec")), F.lit(False))
    return own.select(*points.columns, (F.col("n_earlier") + inside).alias("n_before"), observed.alias("observed")).drop("bucket")


def gap_records(found: DataFrame, keys: Sequence[str], split_by: str | None = "day") -> DataFrame:
    """Gaps as report records: ``*keys, init_gap, end_gap, date`` (plus ``hour`` for hourly splits)."""
    init_gap = tc.from_seconds(F.col("init"))
    cols = [*keys, init_gap.alias("init_gap"), tc.from_seconds(F.col("end")).alias("end_gap")]
    out = found.select(*cols).withColumn("date", tc.day_key(F.col("init_gap")))
    if split_by == "hour":
        out = out.withColumn("hour", tc.hour_key(F.col("init_gap")))
    elif split_by not in ("day", None):
        raise ValueError(f"split_by must be 'day' or 'hour', not {split_by!r}")
    return out


def find_gaps(
    samples: DataFrame,
    min_gap_seconds: float,
    start: Column | None = None,
    keys: Sequence[str] = ("file",),
    time_col: str = "Time",
    split_by: str | None = "day",
) -> DataFrame:
    """Gap detection: gaps of every admitted series as report records.

    A series is admitted when it was observed in or after the second of ``start``; then all
    its non-null times count. Times are floored to seconds before steps are taken, so
    every step is at least one second. Series are admitted by their buckets, so that the
    samples are read and grouped once.
    """
    return find_gaps_in(second_buckets(samples, keys, time_col), min_gap_seconds, start, keys, split_by)


def find_gaps_in(
    buckets: DataFrame, min_gap_seconds: float, start: Column | None = None, keys: Sequence[str] = ("file",), split_by: str | None = "day"
) -> DataFrame:
    """:func:`find_gaps` on the output of :func:`second_buckets`."""
    if start is not None:
        late = series_extent(buckets, keys).where(F.col("last") >= tc.floor_seconds(start))
        buckets = buckets.join(late.select(*keys), list(keys))
    return gap_records(gaps(buckets, keys, min_gap_seconds), keys, split_by)
