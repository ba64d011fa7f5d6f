"""File and folder operations on any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def generate_temp_name() -> str:
    """Return a unique name for an in-progress write. Spark readers skip it because of the leading underscore."""
    return f"_draft-{uuid.uuid4().hex}"


class File(NamedTuple):
    name: str
    modified_millis: int
    path: Any


class Folder:
    """A folder on local disk, HDFS or an object store. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _path(self, name: str):
        return self._new_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """The entries of a subfolder, or none if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )

    def has_entry(self, name: str, prefix: str) -> bool:
        """Check whether any entry name in a subfolder starts with ``prefix``, stopping at the first match."""
        return any(
            status.getPath().getName().startswith(prefix)
            for status in self._statuses(name)
        )

    def files(self) -> Iterator[File]:
        """Lazily list the files directly in this folder, including hidden files."""
        for status in self._statuses(""):
            if status.isFile():
                path = status.getPath()
                yield File(path.getName(), status.getModificationTime(), path)

    def _statuses(self, name: str) -> Iterator:
        statuses = (
            self._fs.listStatusIterator(self._path(name)) if self.exists(name) else None
        )
        while statuses and statuses.hasNext():
            yield statuses.next()

    def take(self, file: File, name: str) -> bool:
        """Move a listed file to ``name`` in this folder and return whether the rename succeeded."""
        return self._unchecked_fs.rename(file.path, self._path(name))

    @cached_property
    def _unchecked_fs(self):
        """The raw file system, bypassing Hadoop's checksum layer, which fails on names containing a colon."""
        return (
            self._fs.getRawFileSystem()
            if "getRawFileSystem" in dir(self._fs)
            else self._fs
        )

    def modified_millis(self, name: str) -> int:
        return self._fs.getFileStatus(self._path(name)).getModificationTime()

    def set_modified_millis(self, name: str, millis: int) -> None:
        self._fs.setTimes(self._path(name), millis, -1)

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Atomically write a new JSON file. Raise ``FileExistsError`` if it already exists."""
        temp_name = posixpath.join(posixpath.dirname(name), generate_temp_name())
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        try:
            self.move(temp_name, self / name)
        except OSError:
            self.remove(temp_name)
            raise

    def move(self, name: str, destination: str) -> None:
        """Move an entry to a full path on the same file system, failing if the destination exists."""
        target = self._new_path(destination)
        if self._fs.exists(target):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(name), target):
            error_type = FileExistsError if self._fs.exists(target) else OSError
            raise error_type(f"cannot move {self / name} to {destination}")
        # If another process created the destination folder after the check above, Hadoop moves the entry into it.
        nested_path = self._new_path(f"{destination}/{posixpath.basename(name)}")
        if self._fs.isDirectory(target) and self._fs.exists(nested_path):
            self._fs.rename(nested_path, self._path(name))
            raise FileExistsError(destination)

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry. Use only for entries the caller created in this run."""
        self._fs.delete(self._path(name), True)

    def remove_if_empty(self, name: str) -> bool:
        """Delete a subfolder if it is empty. Use only for folders the caller created in this run."""
        try:
            return not self.has_entry(name, "") and self._fs.delete(
                self._path(name), False
            )
        except Py4JJavaError:
            return False

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. Use only for folders created in this run."""
        self._fs.deleteOnExit(self._path(""))
