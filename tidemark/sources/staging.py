"""Materialising intermediate results that several steps reuse."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses, cutting its lineage where the cluster allows.

    With ``spark.checkpoint.dir`` set (a shared folder), the result is checkpointed
    there, so a lost executor never forces the whole upstream plan to rerun.
    Without it the result is persisted in memory and on disk, and lineage stays
    the fallback.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    staged.count()
    return staged
