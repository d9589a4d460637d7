"""Replacing partition folders so that a stop in between loses nothing.

Dynamic partition overwrite deletes a stored folder before it moves the new one into place.
The new content is therefore first written below the target, in a folder that readers skip,
and stays there until the overwrite is through. The next run finishes what a stopped run left.
One run at a time may write to a target.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import fs

PREFIX, COMPLETE, APPLIED = "_pending-", "_complete", "_applied"


@contextmanager
def prepared(rows: DataFrame, target: str) -> Iterator[DataFrame]:
    """``rows`` as stored below ``target``; removed when the block ends without an error."""
    spark = rows.sparkSession
    path = f"{target.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{path}/rows")
    fs.touch(spark, f"{path}/{COMPLETE}")
    yield spark.read.schema(rows.schema).parquet(f"{path}/rows")
    fs.delete(spark, path)


def finish(spark: SparkSession, target: str, write: Callable[[DataFrame], None]) -> None:
    """Apply complete content that stopped runs left, the oldest first. It is marked as applied, not removed."""
    for path in fs.folders(spark, target, PREFIX):
        if fs.exists(spark, f"{path}/{COMPLETE}") and not fs.exists(spark, f"{path}/{APPLIED}"):
            write(spark.read.parquet(f"{path}/rows"))
            fs.touch(spark, f"{path}/{APPLIED}")
