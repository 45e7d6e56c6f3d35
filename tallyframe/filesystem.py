"""Path utilities and small text file I/O for Spark's configured Hadoop file system."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path, or None if the path is not on a local or mounted disk."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_note`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
