"""Small metadata files and directory listings on the cluster's configured file system."""

import json
import uuid
from bisect import bisect_left
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore, and overwrite mode deletes the marker with the old files.
_SUPERSEDED_MARKER = "_SUPERSEDED.json"


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._root, name)

    def _require(self, path: JavaObject) -> JavaObject:
        if not self._fs.exists(path):
            raise FileNotFoundError(f"{path.toString()} does not exist")
        return path

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._root).toUri().toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._root)

    def create_private_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._root, True)

    def has(self, name: str) -> bool:
        """Return whether the directory has a child with this name."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def first_data_name(self) -> str | None:
        """Return the name of an arbitrary child that Spark would read, or the path's own name if it is a file."""
        children = self._fs.listStatusIterator(self._require(self._root))
        while children.hasNext():
            name = children.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file in the directory."""
        stream = self._fs.open(self._require(self._child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically. Raise a FileExistsError if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


def mark_superseded(spark: SparkSession, out_dir: str, *names: str) -> None:
    """Mark the named outputs of earlier runs as superseded, so readers reject any that this run does not overwrite."""
    for name in names:
        output = Folder(spark, f"{out_dir}/{name}")
        if Folder(spark, out_dir).has(name) and not output.has(_SUPERSEDED_MARKER):
            output.add_json(
                _SUPERSEDED_MARKER, {"by_run_at": datetime.now(UTC).isoformat()}
            )


def require_not_superseded(spark: SparkSession, path: str) -> None:
    """Raise a ValueError if the output at `path` has been marked by `mark_superseded`."""
    if Folder(spark, path).has(_SUPERSEDED_MARKER):
        raise ValueError(
            f"{path} is superseded: a later run stopped early or had nothing to write"
        )


class Journal:
    """A versioned value stored as an append-only log of numbered files, so a crash never leaves a partial version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.version = self._last_version()
        self.value: dict = (
            self._folder.read_json(_journal_file_name(self.version))
            if self.version
            else {}
        )

    def record(self, value: dict) -> None:
        """Commit `value` as the next version. Fails if another writer has committed since this journal was opened."""
        self._folder.add_json(_journal_file_name(self.version + 1), value)
        self.version, self.value = self.version + 1, value

    def _last_version(self) -> int:
        """Find the latest version by binary search: versions are contiguous, and streaming jobs write too many to list."""
        upper_bound = 1
        while self._folder.has(_journal_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._folder.has(_journal_file_name(version)),
        )


def _journal_file_name(version: int) -> str:
    return f"{version:010d}.json"
