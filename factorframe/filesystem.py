"""Directory listing and marker file utilities for any file system supported by Spark."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that tasks can use to access a path through PyArrow."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def create_in_task(dir_uri: str, name: str) -> pa.NativeFile:
    """Open an output stream to a new file, for formats Spark cannot write. Each task attempt needs a unique name."""
    arrow_fs, dir_path = fs.FileSystem.from_uri(dir_uri)
    arrow_fs.create_dir(dir_path)
    return arrow_fs.open_output_stream(
        f"{dir_path}/{name}", compression=None, buffer_size=1 << 20
    )


def rename_in_task(dir_uri: str, name: str, final_name: str) -> None:
    """Rename a file written by ``create_in_task``. All task attempts for ``final_name`` must write the same content."""
    arrow_fs, dir_path = fs.FileSystem.from_uri(dir_uri)
    arrow_fs.move(f"{dir_path}/{name}", f"{dir_path}/{final_name}")


def open_in_task(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, dir_path = fs.FileSystem.from_uri(dir_uri)
    return arrow_fs.open_input_file(f"{dir_path}/{name}")


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern, sorted by name."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in hadoop_fs.globStatus(hadoop_path) or []
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(hadoop_fs.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a regular file."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        hadoop_fs.exists(hadoop_path) and hadoop_fs.getFileStatus(hadoop_path).isFile()
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the path already exists."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_fs.create(hadoop_path, False).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fails if the target already exists."""
    hadoop_fs, target_path = _get_fs_and_path(spark, new_path)
    if not hadoop_fs.exists(target_path.getParent()):
        hadoop_fs.mkdirs(target_path.getParent())
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(
        _get_fs_and_path(spark, path)[1], target_path
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, and fail on file systems that ignore the request."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_fs.setTimes(hadoop_path, epoch_millis, -1)
    if hadoop_fs.getFileStatus(hadoop_path).getModificationTime() != epoch_millis:
        raise OSError(
            f"the file system of {path} does not allow setting modification times"
        )


class ManagedDirectory:
    """A temporary directory created by this process. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove_part(self, name: str) -> None:
        """Recursively delete a subdirectory that is no longer needed."""
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
