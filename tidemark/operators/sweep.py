"""Levels over time from changes at single seconds, without a window over the whole time line."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import timecols as tc


def levels(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Running totals of ``columns``, one row for each longest stretch of seconds in which none of them changes.

    ``changes`` has rows ``at, *columns``: from second ``at`` on, each total differs by so much. Returns ``first,
    last, *columns``; the stretch after the last change has no end and is left out.

    Changes are first summed up for each second, so that a day has at most 86,400 rows. Days are then
    summed up on their own, and only one row for each day is put in order across days.
    """
    summed = changes.groupBy("at").agg(*(F.sum(c).alias(c) for c in columns))
    summed = summed.where(reduce(lambda a, b: a | b, (F.col(c) != 0 for c in columns))).withColumn("day", tc.bucket_of(F.col("at"), tc.DAY))
    days = summed.groupBy("day").agg(F.min("at").alias("opening"), *(F.sum(c).alias(c) for c in columns))
    by_day = Window.orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "day", F.lead("opening").over(by_day).alias("next_opening"), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in columns)
    )
    inside = Window.partitionBy("day").orderBy("at")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = summed.select("day", F.col("at").alias("first"), F.lead("at").over(inside).alias("next"), *(F.sum(c).over(so_far).alias(c) for c in columns))
    following = F.coalesce("next", "next_opening")
    totals = ((F.col(c) + F.col(f"before_{c}")).alias(c) for c in columns)
    return within.join(carried, "day").where(following.isNotNull()).select("first", (following - 1).alias("last"), *totals)
