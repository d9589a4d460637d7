"""Rewriting recordings: one clean table by recorder and day, repaired clocks, and the oscillations that means hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import SIGNALS
from tidemark.functions import paths
from tidemark.functions import timecols as tc
from tidemark.operators import clocks, oscillations
from tidemark.sources import tables

RECORDING_COLUMNS = ("folder", "day", "Time", *SIGNALS)
_VALUES_SQL = ", ".join(SIGNALS)


def _placed() -> Column:
    return F.coalesce(~clocks.unsynced(F.col("Time")), F.lit(False))


def write_recordings(samples: DataFrame, target: str) -> None:
    """Write each recorder's samples once, below ``target/recordings``, and the rows without a usable time below ``target/left_out``.

    ``samples`` has ``Time``, the signals and either ``file`` or the ``folder`` of an earlier result. Rows equal in folder,
    time and all values are one sample; null equals null and NaN equals NaN.

    The rows are dealt once, by range of folder, day and time. Equal rows then meet in one task, which also writes
    them in order: each folder and day gets few files, and a very long day is divided by time. Folders are named by a hash of
    the recorder's path, which may be empty or too long for a name.
    """
    if "folder" not in samples.columns:
        samples = samples.withColumn("folder", paths.folder_of(F.col("file")))
    samples.where(~_placed()).write.parquet(f"{target}/left_out")
    placed = samples.where(_placed()).select(
        "folder", "Time", *SIGNALS, F.xxhash64("folder").alias("recorder"), tc.day_key(F.col("Time")).cast("int").alias("day")
    )
    order = ("recorder", "day", "Time")
    dealt = placed.repartitionByRange(*order).distinct().sortWithinPartitions(*order)
    dealt.write.partitionBy("recorder", "day").parquet(f"{target}/recordings")


def read_recordings(spark: SparkSession, target: str) -> DataFrame:
    """``folder, day, Time`` and the signals, as :func:`write_recordings` stored them."""
    schema = "folder string, Time timestamp_ntz, " + ", ".join(f"{s} double" for s in SIGNALS) + ", recorder long, day string"
    return spark.read.schema(schema).parquet(f"{target}/recordings").select(*RECORDING_COLUMNS)


CONSOLIDATE_RECORDINGS_SQL = f"""
SELECT DISTINCT array_to_string(list_slice(string_split(file, '/'), 3, len(string_split(file, '/')) - 1), '/') AS folder, strftime("Time", '%Y%m%d') AS day, "Time", {_VALUES_SQL}
FROM signal_samples WHERE "Time" >= TIMESTAMP '2000-01-01 00:00:00'
"""


def write_repaired(samples: DataFrame, target: str) -> None:
    """Write all samples anew below ``target``, those of an unset clock with repaired times.

    ``part=samples`` holds the rows with their right time in ``Time`` and, where it was moved, the recorded one in
    ``recorded_time``. ``part=unrepaired`` holds the rows of files that do not tell how far to move them. Rows without a
    time stay among the samples as they are.
    """
    lost = clocks.unsynced(F.col("Time")) & F.col("repaired_time").isNull()
    moved = F.col("repaired_time").isNotNull()
    clocks.repair_times(samples).select(
        "file", F.coalesce("repaired_time", "Time").alias("Time"), *SIGNALS, F.when(moved, F.col("Time")).alias("recorded_time"),
        F.when(lost, "unrepaired").otherwise("samples").alias("part"),
    ).write.partitionBy("part").parquet(target)


def read_moved(spark: SparkSession, target: str) -> DataFrame:
    """The rows of an unset clock that :func:`write_repaired` stored: ``file``, recorded ``Time``, ``repaired_time`` and the signals."""
    stored = spark.read.parquet(target)
    moved = F.col("recorded_time").isNotNull()
    time, repaired = F.coalesce("recorded_time", "Time").alias("Time"), F.when(moved, F.col("Time")).alias("repaired_time")
    return stored.where(moved | (F.col("part") == "unrepaired")).select("file", time, repaired, *SIGNALS)


REPAIR_UNSYNCED_CLOCKS_SQL = f"""
WITH r AS (SELECT *, "Time" < TIMESTAMP '2000-01-01 00:00:00' AS early FROM signal_samples WHERE "Time" IS NOT NULL),
s AS (SELECT DISTINCT file, epoch_us("Time") AS t FROM r WHERE NOT early),
st AS (SELECT file, t, t - lag(t) OVER (PARTITION BY file ORDER BY t) AS step FROM s),
f AS (SELECT file, min(t) AS first_synced, quantile_disc(step, 0.5) AS step FROM st GROUP BY file),
e AS (SELECT file, max(epoch_us("Time")) AS last_early FROM r WHERE early GROUP BY file)
SELECT r.file, r."Time", make_timestamp(epoch_us(r."Time") + first_synced - step - last_early) AS repaired_time, {_VALUES_SQL}
FROM r JOIN e USING (file) LEFT JOIN f USING (file) WHERE early
"""


def strongest_oscillations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each signal's strongest oscillation in every fully covered minute of each file."""
    return oscillations.strongest_oscillations(tables.samples(spark, tables_dir), SIGNALS)


STRONGEST_OSCILLATIONS_SQL = f"""
WITH u AS (SELECT file, "Signal", date_trunc('minute', "Time") AS minute, v, epoch_us("Time") AS us
           FROM signal_samples UNPIVOT (v FOR "Signal" IN ({_VALUES_SQL})) WHERE "Time" IS NOT NULL AND isfinite(v)),
g AS (SELECT file, "Signal", minute, avg(v) AS mean, count(*) AS n, count(DISTINCT us) AS m FROM u GROUP BY ALL
      HAVING count(DISTINCT us // 1000000) = 60 AND min(v) < max(v)),
w AS (SELECT u.file, u."Signal", u.minute, n, v - mean AS d, 2 * pi() * (us - epoch_us(u.minute)) / 60e6 AS angle,
             unnest(range(1, (m + 1) // 2)) AS k FROM u JOIN g USING (file, "Signal", minute)),
k AS (SELECT file, "Signal", minute, k, any_value(2.0 / n) * sqrt(pow(sum(d * cos(k * angle)), 2) + pow(sum(d * sin(k * angle)), 2)) AS a
      FROM w GROUP BY ALL),
b AS (SELECT *, max(a) OVER (PARTITION BY file, "Signal", minute) AS best FROM k)
SELECT file, "Signal", minute, min(k) / 60 AS frequency, any_value(best) AS amplitude
FROM b WHERE a >= best * (1 - 1e-6) GROUP BY file, "Signal", minute
"""
