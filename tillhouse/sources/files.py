"""File operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work wherever Spark can write.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


class Location:
    """A file or folder on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has_data(self) -> bool:
        """Return whether the folder contains any entry that Spark doesn't treat as hidden."""
        if not self.exists():
            return False
        entries = self._system.listStatus(self._path)
        return any(
            not entry.getPath().getName().startswith(("_", ".")) for entry in entries
        )

    def children(self) -> list[str]:
        """Return the paths of the folder's entries, or an empty list if it doesn't exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [f"{self.path}/{entry.getPath().getName()}" for entry in entries]

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob ``pattern``."""
        matches = self._system.globStatus(
            self._hadoop_path(f"{literal_path(self.path)}/{pattern}")
        )
        return [entry.getPath().toString() for entry in matches or []]

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def absolute(self) -> str:
        """Return the fully qualified path; the catalog would resolve a relative one differently."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it doesn't exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_into(self, folder: str) -> None:
        """Move this path into an existing folder on the same file system, keeping its name."""
        target = self._hadoop_path(f"{folder}/{self._path.getName()}")
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"Could not move {self.path} into {folder}")

    def discard(self) -> None:
        """Delete a temporary file or folder. Only the run that created it may call this."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def discard_on_exit(self) -> None:
        """Like ``discard``, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)


class WriteAheadRecord:
    """A write-ahead record that marks staged data as complete and stores the plan to commit it.

    A run that finds an unfinished record replays its plan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._file = Location(spark, f"{folder}/_intent.json")

    def record(self, plan: dict) -> None:
        self._file.write_text(json.dumps(plan) + "\n")

    def unfinished(self) -> dict | None:
        """Return the pending plan, or None if it is missing, finished or partially written."""
        text = self._file.read_text()
        return json.loads(text) if text.endswith("\n") else None

    def finish(self) -> None:
        self._file.write_text("")
