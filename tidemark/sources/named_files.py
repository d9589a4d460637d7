"""Replacing single files of fixed names, so that a stop in between loses nothing.

Spark writes folders of part files under names of its own. Here each text file is first written
below the target, in a folder that readers skip. When all are complete, each is renamed over the
file that it replaces. The next run moves what a stopped run left. Files that get no new content
are not touched. One run at a time may write to a target.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources import fs
from tidemark.sources.pending import APPLIED, COMPLETE

PREFIX = "_files-"


def replace_json_arrays(records: DataFrame, target: str, order: Sequence[str]) -> None:
    """Write every ``path`` below ``target`` as one JSON array of its ``record`` texts, in the given order.

    A file's records are streamed through one task, which sorts on disk when they are many.
    """
    inside = Window.partitionBy("path").orderBy(*order)
    start = F.when(F.row_number().over(inside) == 1, "[").otherwise(",")
    end = F.when(F.lead(F.lit(1)).over(inside).isNull(), "]").otherwise("")
    replace_texts(records.select("path", F.concat(start, "record", end).alias("value")), target)


def replace_texts(lines: DataFrame, target: str) -> None:
    """Write the lines ``value`` of every ``path`` below ``target``; rows of a path are in order in one partition."""
    spark, pending = lines.sparkSession, f"{target.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    lines.write.partitionBy("path").text(f"{pending}/rows")
    fs.touch(spark, f"{pending}/{COMPLETE}")
    _move(spark, pending, target)
    fs.delete(spark, pending)


def finish(spark: SparkSession, target: str) -> None:
    """Move complete files that stopped runs left, the oldest first."""
    for pending in fs.folders(spark, target, PREFIX):
        if fs.exists(spark, f"{pending}/{COMPLETE}") and not fs.exists(spark, f"{pending}/{APPLIED}"):
            _move(spark, pending, target)
            fs.touch(spark, f"{pending}/{APPLIED}")


def _move(spark: SparkSession, pending: str, target: str) -> None:
    for folder in fs.folders(spark, f"{pending}/rows", "path="):
        parts = fs.folders(spark, folder, "part-")
        if len(parts) > 1:
            raise RuntimeError(f"expected one data file in {folder}, found {len(parts)}")
        for part in parts:
            fs.replace(spark, part, f"{target.rstrip('/')}/{unquote(folder.rsplit('/path=', 1)[1])}")
