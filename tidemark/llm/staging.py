"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; a fresh temporary folder only when the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="tidemark-llm-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class Staging:
    """Parquet tables written by one run of an operator.

    Writing computes a table once, cuts its lineage, and lets a task that restarts on
    another executor read it again. The tables stay, since results are read lazily from
    them; ``drop`` removes one that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self._written: dict[int, str] = {}
        self._count = 0

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(staged)] = path
        return staged

    def drop(self, staged: DataFrame) -> None:
        path = self._written.pop(id(staged))
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
