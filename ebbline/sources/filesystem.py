"""File and directory operations on Spark's configured file system (HDFS, object store or local).

PySpark has no API for these, so all access to Hadoop's FileSystem class is isolated in this module.
"""

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """File or directory metadata. `modified_ms` is in milliseconds since the Unix epoch."""

    path: str
    is_folder: bool
    length: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the entries in `directory`, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def make_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Create `directory`, which must not already exist, and delete it on application exit."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if fs.exists(path):
        raise FileExistsError(directory)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the directories matching a glob pattern as `scheme://authority/path` URIs."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    dir_statuses = (
        status for status in fs.globStatus(path) or () if status.isDirectory()
    )
    uris = (status.getPath().toUri() for status in dir_statuses)
    return [
        f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}" for uri in uris
    ]


def entries(spark: SparkSession, directory: str) -> Iterator[FileEntry]:
    """Lazily yield the immediate children of `directory`."""
    fs, path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        location = f"{directory.rstrip('/')}/{status.getPath().getName()}"
        yield FileEntry(
            location,
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
