"""How many recorders are silent at the same time, to tell outages of a site from faults of single recorders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import paths
from tidemark.functions import timecols as tc
from tidemark.operators import downsample as ds
from tidemark.operators import gaps as gp
from tidemark.operators.sweep import levels
from tidemark.sources import tables

#: Recorders whose clock had not synced stand at 1970.
EARLIEST = dt.datetime(2000, 1, 1)
SILENCE_SECONDS = 60


def silent_recorders(seconds: DataFrame, silence_seconds: float = SILENCE_SECONDS) -> DataFrame:
    """``first_second, last_second, n_silent, n_recorders`` from the observed seconds of every ``folder``.

    A recorder is silent between two observed seconds more than ``silence_seconds`` apart. ``n_recorders``
    counts those that have begun and not ended. A row is a longest stretch in which both numbers stay as
    they are and some recorder is silent.
    """
    silences, extents = gp.gaps(seconds, ["folder"], silence_seconds), gp.series_extent(seconds, ["folder"])

    def change(rows: DataFrame, at: F.Column, silent: int, recording: int) -> DataFrame:
        return rows.select(at.alias("at"), F.lit(silent).alias("n_silent"), F.lit(recording).alias("n_recorders"))

    changes = (
        change(silences, F.col("init") + 1, 1, 0).unionByName(change(silences, F.col("end"), -1, 0))
        .unionByName(change(extents, F.col("first"), 0, 1)).unionByName(change(extents, F.col("last") + 1, 0, -1))
    )
    found = levels(changes, ["n_silent", "n_recorders"]).where("n_silent > 0")
    return found.select(
        tc.from_seconds(F.col("first")).alias("first_second"), tc.from_seconds(F.col("last")).alias("last_second"), "n_silent", "n_recorders"
    )


def outage_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When how many recorder folders are silent for over a minute, their files taken together."""
    rows = ds.select_rows(tables.samples(spark, tables_dir), "Time", EARLIEST).select(paths.folder_of(F.col("file")).alias("folder"), "Time")
    return silent_recorders(gp.second_buckets(rows, ["folder"]))


OUTAGE_TIMELINE_SQL = """
WITH s AS (SELECT DISTINCT array_to_string(string_split(file, '/')[3:-2], '/') AS folder, CAST(epoch(date_trunc('second', "Time")) AS BIGINT) AS t
           FROM signal_samples WHERE "Time" >= TIMESTAMP '2000-01-01 00:00:00'),
g AS (SELECT * FROM (SELECT lag(t) OVER (PARTITION BY folder ORDER BY t) AS p, t FROM s) WHERE t - p > 60),
e AS (SELECT min(t) AS f, max(t) AS l FROM s GROUP BY folder),
cuts AS (SELECT p + 1 AS c FROM g UNION SELECT t FROM g UNION SELECT f FROM e UNION SELECT l + 1 FROM e),
parts AS (SELECT c, lead(c) OVER (ORDER BY c) - 1 AS d FROM cuts),
n AS (SELECT c, d, (SELECT count(*) FROM g WHERE p < c AND c < t) AS n_silent, (SELECT count(*) FROM e WHERE c BETWEEN f AND l) AS n_recorders
      FROM parts WHERE d IS NOT NULL),
b AS (SELECT *, (n_silent, n_recorders) IS DISTINCT FROM lag((n_silent, n_recorders)) OVER (ORDER BY c) AS new FROM n),
r AS (SELECT *, count(*) FILTER (WHERE new) OVER (ORDER BY c) AS run FROM b)
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(min(c)) AS first_second, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(max(d)) AS last_second,
       n_silent, n_recorders
FROM r WHERE n_silent > 0 GROUP BY run, n_silent, n_recorders
"""
