"""Small file-system helpers over Hadoop's FileSystem, so paths work on HDFS, S3 and local disks."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of everything directly in ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it is there already.

    Of several processes one succeeds, given a file system whose create without overwriting is
    exclusive: HDFS, or an object store with conditional writes.
    """
    p, fs = _fs(spark, path)
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def count_files(spark: SparkSession, path: str) -> int:
    """Number of files and folders directly in ``path``."""
    p, fs = _fs(spark, path)
    return len(fs.listStatus(p))


def write_whole(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small new file that readers see either complete or not at all."""
    folder, name = path.rsplit("/", 1)
    hidden, fs = _fs(spark, f"{folder}/.{name}.tmp")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    if not fs.rename(hidden, _fs(spark, path)[0]):
        raise OSError(f"{path} could not be put in place")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file (a marker)."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created itself in the same run (staging data)."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
