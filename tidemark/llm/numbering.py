"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 50_000


def running_total(rows: DataFrame, group: str, order: str, size: str, name: str) -> DataFrame:
    """Add the sum of ``size`` over the rows that come before each row in its group.

    Rows come in the order of a hash of ``order``'s part, then of ``order``. Parts of about
    ``PART_ROWS`` rows are summed apart, so that no task has to hold a whole group.
    ``group`` must not be null.
    """
    parts = rows.count() // PART_ROWS + 1
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_part").agg(F.sum(size).alias("_total"))
    totals = totals.select(group, "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_part").orderBy(order, size).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return rows.join(totals, [group, "_part"]).withColumn(name, F.col("_before") + F.col("_inside")).drop(
        "_part", "_before", "_inside"
    )
