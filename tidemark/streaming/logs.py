"""Append-only logs of what changes while recorders send their samples in deliveries.

The source folder receives one Parquet file for each delivery, with ``arrived_at, file, Time``. Deliveries
count in the order of ``arrived_at``, also where one micro-batch holds several. Both logs go on from their
checkpoint after a stop and hold every change once.

* :func:`start_alert_log` keeps, in Spark's state store, the stretches of each file without a long
  silence. Alerts stand between them, so a late delivery changes few of them.
* :func:`start_status_log` judges all recordings after every delivery, also those that sent nothing. Their
  last times are a small table, written anew with every micro-batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions import timecols as tc
from tidemark.streaming.jobs import ALERT_SECONDS, arrivals, start_with_state

DELIVERY_SCHEMA = "arrived_at timestamp_ntz, file string, Time timestamp_ntz"
ALERT_LOG_SCHEMA = "arrived_at timestamp_ntz, file string, init_gap timestamp_ntz, end_gap timestamp_ntz, gap_seconds bigint, action string"
STATUS_LOG_SCHEMA = "arrived_at timestamp_ntz, file string, status string, last_time timestamp_ntz"
OFFLINE_SECONDS = tc.HOUR
_KNOWN_SCHEMA = "file string, last_time timestamp_ntz, status string"
_STATUS_CHANGE = "arrived_at timestamp_ntz, status string, last_time timestamp_ntz"
_CHANGE_SCHEMA = "file string, arrived long, init long, end long, action string"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _deliveries(spark: SparkSession, source: str, files_per_trigger: int) -> DataFrame:
    return arrivals(spark, source, files_per_trigger, DELIVERY_SCHEMA).where("arrived_at is not null and file is not null")


def joined(stretches: list[tuple[int, int]], silence: int) -> list[tuple[int, int]]:
    """Ranges of seconds in order, those at most ``silence`` apart made one."""
    found: list[tuple[int, int]] = []
    for first, last in sorted(stretches):
        if found and first - found[-1][1] <= silence:
            found[-1] = found[-1][0], max(found[-1][1], last)
        else:
            found.append((first, last))
    return found


def _silences(stretches: list[tuple[int, int]]) -> set[tuple[int, int]]:
    return {(before[1], after[0]) for before, after in zip(stretches, stretches[1:])}


def _stretches(silence: int):
    """``mapInPandas`` body: the seconds of each file and delivery as ranges, so that few rows are shuffled."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.sort_values(["file", "arrived", "sec"])
            together = frame["file"].eq(frame["file"].shift()) & frame["arrived"].eq(frame["arrived"].shift()) & (frame["sec"].diff() <= silence)
            yield frame.groupby((~together).cumsum()).agg(file=("file", "first"), arrived=("arrived", "first"), first=("sec", "min"), last=("sec", "max"))

    return run


def _alert_changes(silence: int):
    """Stateful body for one file: alerts raised and retracted by each delivery."""

    def run(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stretches = list(zip(*state.get)) if state.exists else []
        changes = []
        for arrived, received in pd.concat(frames).groupby("arrived", sort=True):
            standing = _silences(stretches)
            stretches = joined([*stretches, *zip(received["first"].tolist(), received["last"].tolist())], silence)
            now = _silences(stretches)
            changes += [(key[0], arrived, *pair, "retracted") for pair in standing - now]
            changes += [(key[0], arrived, *pair, "raised") for pair in now - standing]
        state.update(tuple(map(list, zip(*stretches))))
        yield pd.DataFrame(changes, columns=["file", "arrived", "init", "end", "action"])

    return run


def start_alert_log(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = False,
    alert_seconds: int = ALERT_SECONDS,
) -> StreamingQuery:
    """Log when silences of more than ``alert_seconds`` within a file appear and when late rows end them.

    A silence lies between two observed seconds, so it is raised by the delivery that brings the first data
    after it. Late rows inside it retract it, and what remains longer than ``alert_seconds`` is raised anew.
    Nothing is dropped for lateness. Rows without a time are passed over.
    """
    rows = _deliveries(spark, source, files_per_trigger).where("Time is not null")
    seconds = rows.select("file", tc.epoch_micros(F.col("arrived_at")).alias("arrived"), tc.floor_seconds(F.col("Time")).alias("sec"))
    stretches = seconds.mapInPandas(_stretches(alert_seconds), "file string, arrived long, first long, last long")
    changes = stretches.groupBy("file").applyInPandasWithState(
        _alert_changes(alert_seconds), _CHANGE_SCHEMA, "firsts array<long>, lasts array<long>", "append", GroupStateTimeout.NoTimeout
    )
    log = changes.select(
        tc.from_number("arrived", F.lit("us")).alias("arrived_at"), "file", tc.from_seconds(F.col("init")).alias("init_gap"),
        tc.from_seconds(F.col("end")).alias("end_gap"), (F.col("end") - F.col("init")).alias("gap_seconds"), "action",
    )
    return _started(spark, log.writeStream.format("parquet").option("path", target), checkpoint, available_now, "alert_log")


def _started(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint).queryName(name)
    return start_with_state(spark, writer.trigger(availableNow=True) if available_now else writer)


def alert_log(spark: SparkSession, target: str) -> DataFrame:
    """All alerts raised and retracted so far."""
    return spark.read.schema(ALERT_LOG_SCHEMA).parquet(target)


def status_changes(known: DataFrame, received: DataFrame, offline_seconds: int = OFFLINE_SECONDS) -> DataFrame:
    """``file, last_time, status, changes`` of every recording after the deliveries in ``received``.

    ``known`` has the first three from before. ``changes`` lists ``arrived_at, status, last_time`` for each
    delivery that changed the status. The deliveries of one micro-batch are few and reach Spark's driver.
    """
    deliveries = [r[0] for r in received.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    latest = received.where("Time is not null").groupBy("file", "arrived_at").agg(F.max("Time").alias("latest"))
    latest = latest.groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("arrived_at", "latest"))).alias("latest"))
    before = F.struct("last_time", "status", F.array().cast(f"array<struct<{_STATUS_CHANGE}>>").alias("changes"))

    def judge(state, arrived_at):
        # Without new rows the greatest time is the one from before; nulls are passed over.
        last = F.greatest(state["last_time"], F.try_element_at("latest", arrived_at))
        status = F.when(last < F.timestamp_add("SECOND", F.lit(-offline_seconds), arrived_at), "offline").when(last.isNotNull(), "online")
        new = F.array(F.struct(arrived_at.alias("arrived_at"), status.alias("status"), last.alias("last_time")))
        changed = status.isNotNull() & ~status.eqNullSafe(state["status"])
        changes = F.when(changed, F.concat(state["changes"], new)).otherwise(state["changes"])
        return F.struct(last.alias("last_time"), status.alias("status"), changes.alias("changes"))

    after = F.aggregate(F.array(*map(tc.ntz, deliveries)), before, judge) if deliveries else before
    return known.join(latest, "file", "full").select("file", after.alias("after")).select("file", "after.*")


def start_status_log(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = False,
    offline_seconds: int = OFFLINE_SECONDS,
) -> StreamingQuery:
    """Log when recordings fall silent and when they return.

    After every delivery, a recording is ``offline`` when its last time so far lies more than ``offline_seconds``
    before ``arrived_at``, else ``online``. Its first status and every change are logged. Late rows never lower
    the last time.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = session.createDataFrame([], _KNOWN_SCHEMA)
        if batch_id:
            known = session.read.schema(_KNOWN_SCHEMA).parquet(f"{target}/known/version={batch_id - 1}").distinct()
        after = status_changes(known, batch, offline_seconds).persist()
        # A batch that is repeated after a stop adds equal rows, which count once.
        changes = after.select("file", F.explode("changes").alias("change"))
        changes.select("change.arrived_at", "file", "change.status", "change.last_time").write.mode("append").parquet(f"{target}/log")
        after.drop("changes").write.mode("append").parquet(f"{target}/known/version={batch_id}")
        after.unpersist()

    rows = _deliveries(spark, source, files_per_trigger)
    return _started(spark, rows.writeStream.foreachBatch(handle), checkpoint, available_now, "status_log")


def status_log(spark: SparkSession, target: str) -> DataFrame:
    """All changes of status so far."""
    return spark.read.schema(STATUS_LOG_SCHEMA).parquet(f"{target}/log").distinct()
