"""Helpers for small metadata files on any file system in the cluster's Hadoop configuration."""

import json
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from larder.errors import ConcurrentWriteError


class Journal:
    """A folder of JSON records, numbered sequentially from 1 and written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._system, self._folder = get_fs_and_path(spark, folder)

    def latest(self) -> dict | None:
        """Return the highest-numbered record, or None if the log is empty.

        Streams add a record per batch, so this uses exponential search instead of listing files.
        """
        number, step = 0, 1
        while step:
            if self._system.exists(self._path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return None
        with closing(self._system.open(self._path(number))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def add(self, record: dict) -> None:
        """Append a record. Its "number" must be the next in the sequence."""
        target_path = self._path(record["number"])
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(json.dumps(record).encode())
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"{target_path.toString()} was written by someone else"
            )

    def _path(self, number: int):
        return self._folder.suffix(f"/{number:012d}.json")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's subfolders, excluding hidden ones."""
    fs, path = get_fs_and_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder, or 0 if it does not exist."""
    fs, path = get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any process."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
