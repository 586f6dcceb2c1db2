"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the names of the immediate subdirectories of ``path``; empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, creating any missing parent directories."""
    fs, source = _resolve_hadoop_path(spark, path)
    target = _resolve_hadoop_path(spark, new_path)[1]
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"Could not rename {path} to {new_path}")


class UniqueFolder:
    """A uniquely named directory under ``parent``. This library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}.{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the directory and everything this run has written to it."""
        self._file_system.delete(self._location, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
