"""Marker files and directory listings on any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _list_statuses(spark: SparkSession, path: str) -> Sequence:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    return sorted(
        entry.getPath().getName() for entry in _list_statuses(spark, directory)
    )


def count_entries(spark: SparkSession, directory: str) -> int:
    """Count the entries in a directory. This is much faster than fetching their names."""
    return len(_list_statuses(spark, directory))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()
