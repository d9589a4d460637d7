"""Files of one recorder folder whose recorded extents overlap, as pairs and as connected groups.

Both reports work on file extents (one row per file), never on all pairs of a
folder. Overlapping pairs come from a sweep: files are ranked by start within
their folder, and a file's partners are exactly the files ranked after it that
start no later than it ends, a contiguous run of ranks. That run's end is a
running count over start and end events, so the pairs are enumerated with
``sequence`` and an equi-join on rank, at a cost proportional to the pairs found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import paths
from tidemark.functions import timecols as tc
from tidemark.operators import gaps as gp
from tidemark.sources import tables


def file_extents(buckets: DataFrame) -> DataFrame:
    """``folder, file, first, last`` in epoch seconds, from the files' second buckets."""
    return gp.series_extent(buckets, ["file"]).select(
        paths.folder_of(F.col("file")).alias("folder"), "file", "first", "last"
    )


def overlapping_pairs(extents: DataFrame) -> DataFrame:
    """Pairs ``(folder, file_a, file_b)`` with ``file_a < file_b`` whose extents share a second."""
    ranked = extents.withColumn(
        "rank", F.row_number().over(Window.partitionBy("folder").orderBy("first", "file"))
    )
    events = ranked.select("folder", F.col("first").alias("t"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("rank")).unionByName(
        ranked.select("folder", F.col("last").alias("t"), F.lit(1).alias("kind"), "rank")
    )
    # Starts sort before ends at the same second: a file starting where another ends shares that second.
    started = F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(
        Window.partitionBy("folder").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    )
    reach = events.withColumn("reach", started).where(F.col("kind") == 1).select("folder", "rank", "reach")
    partners = reach.where(F.col("reach") > F.col("rank")).select(
        "folder", F.col("rank").alias("rank_a"), F.explode(F.sequence(F.col("rank") + 1, F.col("reach"))).alias("rank_b")
    )
    a = ranked.select("folder", F.col("rank").alias("rank_a"), F.col("file").alias("fa"),
                      F.col("first").alias("first_a"), F.col("last").alias("last_a"))
    b = ranked.select("folder", F.col("rank").alias("rank_b"), F.col("file").alias("fb"),
                      F.col("first").alias("first_b"), F.col("last").alias("last_b"))
    pairs = partners.join(a, ["folder", "rank_a"]).join(b, ["folder", "rank_b"])
    swap = F.col("fa") > F.col("fb")
    return pairs.select(
        "folder",
        F.least("fa", "fb").alias("file_a"),
        F.greatest("fa", "fb").alias("file_b"),
        (F.least("last_a", "last_b") - F.greatest("first_a", "first_b") + 1).alias("overlap_seconds"),
        F.when(swap, F.col("first_b")).otherwise(F.col("first_a")).alias("first_a"),
        F.when(swap, F.col("last_b")).otherwise(F.col("last_a")).alias("last_a"),
        F.when(swap, F.col("first_a")).otherwise(F.col("first_b")).alias("first_b"),
        F.when(swap, F.col("last_a")).otherwise(F.col("last_b")).alias("last_b"),
    )


def shared_seconds(pairs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Distinct seconds observed in both files of each overlapping pair.

    Each pair meets the first file's hour buckets inside the overlap range (an
    equi-join on the file, then a range filter), then the second file's bucket of
    the same hour, and counts the seconds of the two sorted arrays that coincide.
    The work follows the pairs found and their overlapping hours.
    """
    lo = tc.bucket_of(F.greatest("first_a", "first_b"), gp.BUCKET_SECONDS)
    hi = tc.bucket_of(F.least("last_a", "last_b"), gp.BUCKET_SECONDS)
    ranged = pairs.select("folder", "file_a", "file_b", lo.alias("lo"), hi.alias("hi"))
    a = buckets.select(F.col("file").alias("file_a"), "bucket", F.col("secs").alias("secs_a"))
    b = buckets.select(F.col("file").alias("file_b"), "bucket", F.col("secs").alias("secs_b"))
    hours = ranged.join(a, "file_a").where(F.col("bucket").between(F.col("lo"), F.col("hi")))
    both = hours.join(b, ["file_b", "bucket"])
    common = F.size(F.array_intersect("secs_a", "secs_b"))
    return both.groupBy("folder", "file_a", "file_b").agg(F.sum(common).cast("long").alias("shared_seconds"))


def overlapping_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of files of one folder with overlapping extents, the overlap length and the seconds both observed."""
    buckets = gp.second_buckets(tables.samples(spark, tables_dir).select("file", "Time"), ["file"])
    pairs = overlapping_pairs(file_extents(buckets))
    shared = shared_seconds(pairs, buckets)
    return pairs.join(shared, ["folder", "file_a", "file_b"], "left").select(
        "folder", "file_a", "file_b", "overlap_seconds",
        F.coalesce("shared_seconds", F.lit(0)).cast("long").alias("shared_seconds"),
    )


_EXTENTS_SQL = """
SELECT array_to_string(list_slice(string_split(file, '/'), 3, len(string_split(file, '/')) - 1), '/') AS folder,
       file, min(date_trunc('second', "Time")) AS f, max(date_trunc('second', "Time")) AS l
FROM signal_samples WHERE "Time" IS NOT NULL GROUP BY file
"""

OVERLAPPING_FILES_SQL = f"""
WITH e AS ({_EXTENTS_SQL}),
s AS (SELECT DISTINCT file, date_trunc('second', "Time") AS t FROM signal_samples WHERE "Time" IS NOT NULL),
p AS (SELECT a.folder, a.file AS file_a, b.file AS file_b,
             CAST(epoch(least(a.l, b.l)) - epoch(greatest(a.f, b.f)) + 1 AS BIGINT) AS overlap_seconds
      FROM e a JOIN e b ON a.folder = b.folder AND a.file < b.file AND a.f <= b.l AND b.f <= a.l)
SELECT p.*, (SELECT count(*) FROM s x JOIN s y ON x.t = y.t WHERE x.file = p.file_a AND y.file = p.file_b)
         AS shared_seconds
FROM p
"""


def overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of files of one folder linked by overlapping extents, directly or through other files.

    Sorted by start, a file opens a new group exactly when it starts after every
    earlier file of the folder has ended, so groups come from a running maximum.
    """
    extents = file_extents(gp.second_buckets(tables.samples(spark, tables_dir).select("file", "Time"), ["file"]))
    ordered = Window.partitionBy("folder").orderBy("first", "file")
    prev_end = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = extents.withColumn("new", F.when(prev_end.isNull() | (F.col("first") > prev_end), 1).otherwise(0))
    grouped = opened.withColumn("grp", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    summary = grouped.groupBy("folder", "grp").agg(
        F.min("file").alias("group_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.min("first").alias("gf"),
        F.max("last").alias("gl"),
    )
    return grouped.join(summary, ["folder", "grp"]).select(
        "file", "folder", "group_id", "group_size",
        tc.from_seconds(F.col("gf")).alias("group_first"), tc.from_seconds(F.col("gl")).alias("group_last"),
    )
