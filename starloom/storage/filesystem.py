"""File listing and copy utilities for any file system configured in Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(self._settings)

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its child `name`, exists."""
        return self._fs.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._fs.isFile(self._entry())

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of session defaults."""
        return self._fs.makeQualified(self._entry()).toString()

    def depth(self) -> int:
        """Return the number of path components from the file system root to this folder."""
        return self._fs.makeQualified(self._entry()).depth()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in _paths(statuses)]

    def files(self, pattern: str) -> list[str]:
        """Return the sorted file names in this folder that match `pattern` (non-recursive)."""
        statuses = self._fs.listStatus(self._entry(), self._hadoop.GlobFilter(pattern))
        return sorted(
            status.getPath().getName() for status in statuses if status.isFile()
        )

    def create(self, marker: str | None = None) -> None:
        """Create the folder if needed, and optionally an empty file named `marker` in it."""
        self._fs.mkdirs(self._entry())
        if marker:
            self._fs.createNewFile(self._entry(marker))

    def copy_file(self, name: str, target: Folder, new_name: str) -> None:
        """Copy a file atomically, preserving its modification time."""
        # The local file system's checksum layer cannot open file names containing a colon.
        source_fs = (
            self._fs.getRaw() if self._fs.getUri().getScheme() == "file" else self._fs
        )
        status = source_fs.getFileStatus(self._entry(name))
        temp_path = target._entry(f".{uuid.uuid4().hex}")
        self._hadoop.FileUtil.copy(
            source_fs, status, target._fs, temp_path, False, False, self._settings
        )
        target._fs.setTimes(temp_path, status.getModificationTime(), -1)
        if not target._fs.rename(temp_path, target._entry(new_name)):
            raise OSError(f"could not copy {self.path}/{name} to {target.path}")

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


def _paths(statuses: Sequence | None) -> list[str]:
    return [status.getPath().toString() for status in statuses or ()]
