"""Small file-system checks through Hadoop's FileSystem API, so they work on any Spark-supported store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _visible(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one visible file at any depth.

    A missing or empty folder means "no history"; anything else is history, and a
    later read fails loudly if it is unreadable.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    root = fs.makeQualified(hpath).toString().rstrip("/")
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        rel = it.next().getPath().toString()[len(root):]
        if all(_visible(p) for p in rel.split("/") if p):
            return True
    return False


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The files and folders right below ``path`` whose names start with ``prefix``, in order; none where ``path`` is missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.getPath().getName().startswith(prefix))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file; one that has the new name already is replaced, in one step where the store can."""
    fs, target_path = _fs(spark, target)
    fs.mkdirs(target_path.getParent())
    context, gateway = spark.sparkContext, spark.sparkContext._gateway
    option = getattr(context._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    files = context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(context._jvm.org.apache.hadoop.fs.Path(source)), fs.makeQualified(target_path), options)
