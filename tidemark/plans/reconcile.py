"""Earlier output held against the current samples: reported gaps, and days whose samples may be deleted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import SIGNALS
from tidemark.functions import timecols as tc
from tidemark.operators import downsample as ds
from tidemark.operators import gaps as gp
from tidemark.plans.history import GAP_HISTORY_SQL, RECONCILE_TOLERANCE, read_gap_history
from tidemark.sources import tables

EARLIEST = dt.datetime(2000, 1, 1)


def judge_gaps(gaps: DataFrame, samples: DataFrame) -> DataFrame:
    """``file, init_gap, end_gap, verdict, n_filled`` for every distinct gap, by the ``file, Time`` of today's samples.

    * ``incomplete``: a bound is missing.
    * ``no_file``: the file has no samples any more.
    * ``filled``: ``n_filled`` seconds between the bounds have samples by now.
    * ``confirmed``: nothing lies between the bounds, and both are observed seconds.
    * ``shifted``: nothing lies between them, but a bound is not observed.
    """
    gaps = gaps.select("file", "init_gap", "end_gap").distinct()
    buckets = gp.second_buckets(samples, ["file"])
    complete = gaps.where("init_gap is not null and end_gap is not null")
    bounds = complete.select(
        "*", F.explode(F.array(*(F.struct(F.lit(c).alias("bound"), tc.floor_seconds(F.col(c)).alias("sec")) for c in ("init_gap", "end_gap")))).alias("b")
    ).select("file", "init_gap", "end_gap", "b.*")
    at = {c: F.max(F.when(F.col("bound") == c, F.struct("n_before", "observed"))).alias(c[:-4]) for c in ("init_gap", "end_gap")}
    placed = gp.seconds_before(bounds, buckets, ["file"]).groupBy("file", "init_gap", "end_gap").agg(*at.values())
    between = F.greatest(F.col("end.n_before") - F.col("init.n_before") - F.col("init.observed").cast("long"), F.lit(0).cast("long"))
    both = F.col("init.observed") & F.col("end.observed") & (F.col("end_gap") > F.col("init_gap"))
    known = placed.join(samples.select("file").distinct().withColumn("known", F.lit(True)), "file", "left").withColumn("between", between)
    verdict = (
        F.when(F.col("known").isNull(), "no_file").when(F.col("between") > 0, "filled").when(both, "confirmed").otherwise("shifted")
    )
    judged = known.select("file", "init_gap", "end_gap", verdict.alias("verdict"), F.when(F.col("known"), F.col("between")).alias("n_filled"))
    incomplete = gaps.where("init_gap is null or end_gap is null").withColumn("verdict", F.lit("incomplete"))
    return judged.unionByName(incomplete, allowMissingColumns=True)


def reconcile_gap_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which gaps of earlier reports still stand, and which were filled by later uploads or belong to lost files."""
    return judge_gaps(read_gap_history(spark, tables_dir), tables.samples(spark, tables_dir).select("file", "Time"))


RECONCILE_GAP_REPORTS_SQL = f"""
WITH g AS (SELECT DISTINCT file, init_gap, end_gap FROM ({GAP_HISTORY_SQL})),
s AS (SELECT DISTINCT file, date_trunc('second', "Time") AS t FROM signal_samples WHERE "Time" IS NOT NULL),
n AS (SELECT g.*, (SELECT count(*) FROM s WHERE s.file = g.file AND t > init_gap AND t < end_gap) AS k,
             (g.file, init_gap) IN (SELECT (file, t) FROM s) AND (g.file, end_gap) IN (SELECT (file, t) FROM s) AND end_gap > init_gap AS seen
      FROM g),
v AS (SELECT *, CASE WHEN init_gap IS NULL OR end_gap IS NULL THEN 'incomplete' WHEN file NOT IN (SELECT file FROM signal_samples) THEN 'no_file'
                     WHEN k > 0 THEN 'filled' WHEN seen THEN 'confirmed' ELSE 'shifted' END AS verdict FROM n)
SELECT file, init_gap, end_gap, verdict, CASE WHEN verdict NOT IN ('incomplete', 'no_file') THEN k END AS n_filled FROM v
"""


def _agrees(stored: Column, mean: Column) -> Column:
    near = F.abs(stored - mean) <= F.lit(RECONCILE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(mean))
    return F.when(F.abs(mean) == float("inf"), stored == mean).otherwise(near & ~F.isnan(stored))


def days_held(samples: DataFrame, stored: DataFrame, signals: tuple[str, ...] = SIGNALS) -> DataFrame:
    """``date, n_means, n_stored, safe``: for each source folder ``date``, how many of its means the long table holds.

    A mean counts for every folder that gave a value to it. It is held when the long table has that second and
    signal and every value stored for it agrees with a recomputation from all samples. A folder is ``safe`` to
    delete when all its means are held. Samples without a time or before 2000 give no means.
    """
    values = {s: ds.present_value(F.col(s)) for s in signals}
    sums = (F.struct(F.sum(v).alias("total"), F.count(v).alias("n")).alias(s) for s, v in values.items())
    rows = ds.select_rows(samples, "Time", EARLIEST)
    by_day = rows.groupBy(tc.floor_seconds(F.col("Time")).alias("sec"), "date").agg(*sums)
    by_day = by_day.unpivot(["sec", "date"], list(signals), "Signal", "part").where("part.n > 0")
    # Few folders share a second, so the list of those that gave a value is short.
    means = by_day.groupBy("sec", "Signal").agg((F.sum("part.total") / F.sum("part.n")).alias("mean"), F.collect_list("date").alias("dates"))
    # All stored values agree when the least and the greatest do.
    extremes = stored.groupBy(tc.floor_seconds(F.col("Time")).alias("sec"), "Signal").agg(
        F.min("Value").alias("least"), F.max("Value").alias("greatest"), F.count_if(F.col("Value").isNull()).alias("n_null")
    )
    held = _agrees(F.col("least"), F.col("mean")) & _agrees(F.col("greatest"), F.col("mean")) & (F.col("n_null") == 0)
    checked = means.where(~F.isnan("mean")).join(extremes, ["sec", "Signal"], "left").withColumn("held", F.coalesce(held, F.lit(False)))
    counted = checked.select(F.explode("dates").alias("date"), "held").groupBy("date").agg(F.count("*").alias("n_means"), F.count_if("held").alias("n_stored"))
    days = samples.select("date").distinct().join(counted, "date", "left").fillna(0, ["n_means", "n_stored"])
    return days.select("date", "n_means", "n_stored", (F.col("n_means") == F.col("n_stored")).alias("safe"))
