"""File operations via the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import posixpath

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_FINISHED_MARKER = "_FINISHED"


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return posixpath.join(str(folder), *parts)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a ``_FINISHED`` marker file to record that the folder is complete."""
    write_text(spark, join_path(folder, _FINISHED_MARKER), "")


def list_finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match the glob pattern and contain a ``_FINISHED`` marker."""
    return [
        posixpath.dirname(marker)
        for marker in glob(spark, join_path(pattern, _FINISHED_MARKER))
    ]


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return the file count, total size and modification time, used to detect replaced content."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {modified_at}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, raising ValueError on a checksum mismatch."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} is damaged.") from error
        raise
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
