"""Names of files and folders in any store that Spark can reach, for the driver's bookkeeping."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _place(spark, path)
    return fs.exists(p)


def names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds, hidden files aside; nothing if it is absent."""
    fs, p = _place(spark, path)
    return [n for s in fs.listStatus(p) if not (n := s.getPath().getName()).startswith(".")] if fs.exists(p) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; it is an error if there is one."""
    fs, p = _place(spark, path)
    fs.create(p, False).close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in the same run."""
    fs, p = _place(spark, path)
    fs.delete(p, True)
