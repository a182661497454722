"""Helpers for small files and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if ``folder`` does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, path)[1], target_path
    ):
        raise OSError(f"Could not move {path} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


class ManagedFolder:
    """A folder created by this application and deleted on exit. The application never deletes other folders."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{path} exists already")
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def discard(self, *path_parts: str) -> None:
        """Recursively delete an entry in the folder, or the whole folder if no path is given."""
        fs, hadoop_path = _get_filesystem_and_path(
            self._spark, join(self.path, *path_parts)
        )
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
