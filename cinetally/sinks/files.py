"""Folder listing through Hadoop's FileSystem, so paths may be HDFS, S3 or local."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def folders_with_file(spark: SparkSession, path: str, name: str) -> set[str]:
    """Names of the folders directly under ``path`` that contain a file ``name``, in one listing."""
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, path)
    matches = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/*/{name}"))
    if matches is None:
        return set()
    return {m.getPath().getParent().getName() for m in matches}
