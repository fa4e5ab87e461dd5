"""File system utilities that complement Spark's readers and writers.

All operations use the Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(location)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._root.getFileSystem(hadoop_conf)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def is_file(self) -> bool:
        """Return whether the location is a file rather than a directory."""
        return self._files.isFile(self._root)

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the files and subdirectories."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.location}/{new_name} already exists")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.location}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        name = f"feedwright-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.location}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str) -> Any:
        return self._path_class(self._root, name)


class Journal:
    """An append-only log of JSON files, versioned consecutively from 1.

    The latest entry holds the current state. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest entry's version and content, or ``(0, {})`` if the journal is empty.

        Uses exponential search to avoid listing the directory: a million entries need about 40
        existence checks.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=self._is_free
        )
        return version, (
            json.loads(self._folder.read_text(_entry_filename(version)))
            if version
            else {}
        )

    def publish(self, version: int, content: dict[str, Any]) -> None:
        """Append entry ``version``, which must be the next one. Fails if it already exists."""
        self._folder.publish_text(_entry_filename(version), json.dumps(content))

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(_entry_filename(version))


def _entry_filename(version: int) -> str:
    return f"{version:012d}.json"
