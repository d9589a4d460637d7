"""Small hand-built recorder tables written as the standard tables, for tests."""

from __future__ import annotations

import datetime as dt
import os

from tidemark import SIGNALS

SAMPLE_SCHEMA = "file string, Time timestamp_ntz, " + ", ".join(f"{s} double" for s in SIGNALS) + ", date string"


def sample_row(file: str, time: dt.datetime | None, values: dict | None = None, date: str | None = None):
    values = values or {}
    folder_date = date or (file.split("/")[1][5:] if file.count("/") >= 2 else "20221001")
    return (file, time, *[values.get(s) for s in SIGNALS], folder_date)


def write_samples(spark, folder: str, rows) -> str:
    """Write rows as ``signal_samples.parquet`` under ``folder`` and return the folder."""
    spark.createDataFrame(rows, SAMPLE_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "signal_samples.parquet"))
    return folder


def t(hms: str, day: str = "2022-10-01") -> dt.datetime:
    """A time on 2022-10-01 (or ``day``) from ``HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(f"{day} {hms}")
