"""File operations that Spark's readers and writers do not provide. They work on any Hadoop file system.

This module only deletes paths that the current process named with :func:`process_unique_name`.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PROCESS_ID = uuid.uuid4().hex


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names in sorted order, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM. One Py4J call per path would slow a job down as its folders grow.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\n")
    )
    basenames = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in basenames if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of a file or folder's path, modification time, file count and size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(metadata)).hex


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent if needed. Raise ``OSError`` if the target exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    moved = not fs.exists(target_path) and fs.rename(source_path, target_path)
    # If a concurrent writer created the target after the check, Hadoop moves the source into it.
    if not moved or exists(spark, f"{target}/{source_path.getName()}"):
        raise OSError(f"Could not move {source} to {target}")


def process_unique_name(purpose: str) -> str:
    """Return a name that is unique to this process."""
    return f"{purpose}-{_PROCESS_ID}"


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a file or folder only if its name ends with this process's unique suffix."""
    if path.endswith(process_unique_name("")):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Return this process's temporary folder for ``purpose``, created on first use and deleted on application exit."""
    folder = f"{parent}/{process_unique_name(purpose)}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def hidden_path(folder: str) -> str:
    """Return a unique path under ``folder`` that is hidden from Spark's readers."""
    return f"{folder}/{process_unique_name(f'_draft-{uuid.uuid4().hex}')}"


@contextmanager
def draft(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a :func:`hidden_path` for staging output to commit with :func:`move`. Delete any leftovers on exit."""
    path = hidden_path(folder)
    try:
        yield path
    finally:
        remove_if_owned(spark, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    with draft(spark, path.rpartition("/")[0]) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        move(spark, staging_path, path)


def read_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the value last stored in the folder by :func:`write_marker`, or None."""
    return next(iter(names(spark, folder)), None)


def write_marker(spark: SparkSession, folder: str, mark: str) -> None:
    """Store a short string as the name of a folder's only entry. Updates are atomic and leave no old entries."""
    if (previous_mark := read_marker(spark, folder)) is None:
        make_folder(spark, f"{folder}/{mark}")
    elif previous_mark != mark:
        move(spark, f"{folder}/{previous_mark}", f"{folder}/{mark}")


def read_or_initialize(
    spark: SparkSession, path: str, first_value: Callable[[], str]
) -> str:
    """Read the text file at the path, initializing it with ``first_value()`` if it does not exist."""
    if not exists(spark, path):
        write_text(spark, path, first_value())
    return read_text(spark, path)
