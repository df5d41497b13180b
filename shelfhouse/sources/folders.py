"""Folder operations on any file system that the Spark session can read."""

import uuid

from pyspark.sql import SparkSession

# Folders created by this process. Deletes are restricted to these folders.
_owned_folders: set[str] = set()


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def make_owned_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and register it as owned by this process. Fail if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    _owned_folders.add(path)


def is_own_folder(path: str) -> bool:
    """Return whether this process created the folder."""
    return path in _owned_folders


def remove_from_owned_folder(spark: SparkSession, path: str, pattern: str = "") -> None:
    """Delete a folder owned by this process, or only its entries that match ``pattern``."""
    if not is_own_folder(path):
        raise PermissionError(f"{path} was not made by this process")
    for matched_path in glob(spark, f"{path}/{pattern}") if pattern else [path]:
        file_system, hadoop_path = _resolve_filesystem(spark, matched_path)
        file_system.delete(hadoop_path, True)
    if not pattern:
        _owned_folders.remove(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    path = f"{parent}/shelfhouse-{uuid.uuid4().hex}"
    make_owned_folder(spark, path)
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Fail if ``target`` already exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    file_system, hadoop_path = _resolve_filesystem(spark, source)
    if not file_system.rename(hadoop_path, _resolve_filesystem(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
