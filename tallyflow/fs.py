"""Small file-system calls through Hadoop's FileSystem API, so paths on HDFS,
object stores and local disks behave the same way. Only folder metadata passes
through the Spark driver here, never rows."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if ``path`` does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        str(status.getPath().getName()) for status in fs.listStatus(hpath) if status.isDirectory()
    )


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    return bool(fs.rename(src, dst))


def delete(spark: SparkSession, path: str) -> bool:
    """Delete a folder the calling job created itself in this run."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.delete(hpath, True))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of the file ``path``, or of all files below it."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isFile())


def mkdirs(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.mkdirs(hpath))


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (file streams take new files oldest first)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.setTimes(hpath, int(millis), -1)
