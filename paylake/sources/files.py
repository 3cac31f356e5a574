"""File system operations not provided by Spark's readers and writers.

These use the Hadoop FileSystem API, so they work on any file system the cluster can access.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that make Spark write the _SUCCESS marker checked by is_complete.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker in ``folder``, updating its modification time."""
    touch(spark, f"{folder}/_SUCCESS")


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds, according to the file system's clock."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in ``folder`` that start with ``prefix``."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/{prefix}*")
    return [status.getPath().getName() for status in fs.globStatus(pattern) or ()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, creating any missing parent folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder. The destination's parent folder must exist."""
    fs, destination_path = _get_filesystem_and_path(spark, destination)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], destination_path):
        raise OSError(f"cannot move {source} to {destination}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in ``parent`` and delete it when the block exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


class OwnedFolders:
    """Tracks the folders a writer creates during this run, so that it can delete only those."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, set()

    def claim(self, folder: str) -> None:
        """Register ownership of a folder before writing to it, unless it already exists."""
        if not exists(self._spark, folder):
            self._folders.add(folder)

    def release(self, folder: str) -> bool:
        """Delete a folder if this writer owns it, and return whether it was deleted."""
        if folder not in self._folders:
            return False
        self._folders.remove(folder)
        fs, hadoop_path = _get_filesystem_and_path(self._spark, folder)
        # Delete the marker first so that a partially deleted folder never appears complete.
        fs.delete(_get_filesystem_and_path(self._spark, f"{folder}/_SUCCESS")[1], False)
        return fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
