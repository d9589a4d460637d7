"""Repair of sample times from recorders whose clock was set only after the recording had begun."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import timecols as tc

CLOCK_START = dt.datetime(2000, 1, 1)
"""Times before this come from a clock that had not been set."""


def unsynced(time: Column) -> Column:
    return time < tc.ntz(CLOCK_START)


def _steps(times: DataFrame) -> DataFrame:
    """``file, step`` between consecutive distinct ``micros`` of each file.

    Ordered within hours; the steps between hours come from the first and last time of each.
    """
    hourly = times.withColumn("hour", F.floor(F.col("micros") / (tc.HOUR * tc.MICROS)))
    within = F.col("micros") - F.lag("micros").over(Window.partitionBy("file", "hour").orderBy("micros"))
    bounds = hourly.groupBy("file", "hour").agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("file").orderBy("hour"))
    steps = hourly.select("file", within.alias("step")).unionAll(bounds.select("file", between.alias("step")))
    return steps.where("step > 0")


def clock_shifts(samples: DataFrame) -> DataFrame:
    """``file, shift``: microseconds by which the unsynced rows of each file lie too early.

    The latest unsynced row is put one usual step before the earliest synced one. The usual step is the median
    between distinct synced times, the smaller one of two. Files without unsynced rows, or with fewer than two distinct
    synced times, are missing.
    """
    times = samples.where("Time is not null").select("file", unsynced(F.col("Time")).alias("early"), tc.epoch_micros(F.col("Time")).alias("micros"))
    ends = times.groupBy("file").agg(
        F.max(F.when(F.col("early"), F.col("micros"))).alias("last_early"), F.min(F.when(~F.col("early"), F.col("micros"))).alias("first_synced")
    ).where("last_early is not null and first_synced is not null")
    counts = _steps(times.where("not early").join(ends, "file", "left_semi")).groupBy("file", "step").agg(F.count("*").alias("n"))
    # Distinct steps add up to no more than the recording's length, so even a very long file has few of them.
    whole = Window.partitionBy("file")
    running = F.sum("n").over(whole.orderBy("step"))
    ranked = counts.select("file", "step", running.alias("running"), F.sum("n").over(whole).alias("total"))
    median = ranked.where("2 * running >= total").groupBy("file").agg(F.min("step").alias("step"))
    return ends.join(median, "file").select("file", (F.col("first_synced") - F.col("step") - F.col("last_early")).alias("shift"))


def repair_times(samples: DataFrame) -> DataFrame:
    """All rows with ``repaired_time``: where an unsynced row belongs, or null if that is unknown.

    It is null in synced rows and in rows without a time as well. Rows of a file keep their distances.
    """
    early = samples.where(unsynced(F.col("Time"))).join(clock_shifts(samples), "file", "left")
    repaired = early.withColumn("repaired_time", F.timestamp_add("MICROSECOND", F.col("shift"), F.col("Time"))).drop("shift")
    others = samples.where(F.coalesce(~unsynced(F.col("Time")), F.lit(True)))
    return others.withColumn("repaired_time", F.lit(None).cast("timestamp_ntz")).unionByName(repaired)
