"""Utilities for small metadata files on any Spark-supported file system (HDFS, S3, local, ...)."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Entry names are relative to it, or absolute paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        raw_path = self._path_class(path)
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def path(self, name: str = ".") -> str:
        """Return the fully qualified path of an entry, including its scheme."""
        return self._child(name).toString()

    def uri(self) -> str:
        """Return the folder's percent-encoded URI, in the format Spark uses for file paths."""
        return self._path_class(self._path.toString()).toUri().toString().rstrip("/")

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def entries(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._child(name)) if self.exists(name) else []
        return sorted(status.getPath().getName() for status in statuses)

    def without(self, names: Iterable[str], exclude: Iterable[str]) -> list[str]:
        """Return ``names`` without the paths in ``exclude``.

        A folder that contains an excluded path is expanded into its remaining entries.
        """
        excluded_paths = set(map(self.path, exclude))
        ancestors = set().union(*map(folders_above, excluded_paths))

        def expand(name: str, path: str) -> Iterator[str]:
            if path in ancestors:
                for entry in Folder(self._spark, path).entries():
                    if not entry.startswith(("_", ".")):
                        yield from expand(f"{name}/{entry}", f"{path}/{entry}")
            elif path not in excluded_paths:
                yield name

        return [entry for name in names for entry in expand(name, self.path(name))]

    def count(self, glob: str) -> int:
        """Count the entries that match a glob pattern, without fetching their names."""
        glob_filter = self._hadoop.GlobFilter(glob)
        return len(self._fs.listStatus(self._path, glob_filter)) if self.exists() else 0

    def last_numbered(self, get_file_name: Callable[[int], str]) -> int:
        """Return the highest number among files numbered consecutively from 1, or 0 if none.

        Uses exponential search to avoid listing the files.
        """

        def is_missing(number: int) -> bool:
            return not self.exists(get_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically; fail if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(self.path(name))


class OwnedFolder(Folder):
    """A uniquely named folder that belongs to this run and is therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{unique_name(label)}")

    def move(self, name: str, target: Folder) -> None:
        """Move an entry to another folder with a single rename; fail if it already exists there."""
        if target.exists(name) or not self._fs.rename(
            self._child(name), target._child(name)
        ):
            raise FileExistsError(target.path(name))

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def folders_above(path: str) -> set[str]:
    return {path[: slash.start()] for slash in re.finditer("/", path)}


def unique_name(label: str) -> str:
    """Return a file name that starts with ``label`` and is unique across runs."""
    return f"{label}-{uuid.uuid4().hex}"
