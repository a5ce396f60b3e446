"""Directory listings and small control files, using the session's Hadoop file systems.

This module handles only paths and metadata. Spark reads and writes all data.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _is_hidden(name: str) -> bool:
    """Return whether Spark ignores an entry, such as a control file or an in-progress copy."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._root).toString()

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri()}/")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self._fs.mkdirs(self._root):
            raise OSError(f"could not create {self.path}")

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries in this folder or in ``subdir``."""
        return sorted(self._entries(subdir))

    def first_name(self, subdir: str) -> str | None:
        """Return the first entry in ``subdir``, if any. Cheaper than ``names`` on large folders."""
        return next(self._entries(subdir), None)

    def files(self, subdir: str = ".") -> Iterator[str]:
        """Recursively yield the relative paths of non-hidden files."""
        for name, status in self._statuses(subdir):
            path = f"{subdir}/{name}"
            yield from self.files(path) if status.isDirectory() else [path]

    def last_written(self, subdir: str) -> int:
        """Return the latest entry modification time in ``subdir`` (epoch ms), or 0 if empty."""
        return max(
            (status.getModificationTime() for _, status in self._statuses(subdir)),
            default=0,
        )

    def has(self, name: str) -> bool:
        """Return whether an entry exists at the given relative path."""
        return self._fs.exists(self._child(name))

    def move(self, source: str, target: str, into: "Folder | None" = None) -> None:
        """Rename an entry within this folder, or move it ``into`` another on the same file system.

        Raises ``FileExistsError`` rather than overwriting an existing entry.
        """
        destination = (into or self)._child(target)
        if self._fs.exists(destination):
            raise FileExistsError(destination.toString())
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._child(source), destination):
            raise OSError(
                f"could not move {self.path}/{source} to {destination.toString()}"
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subfolder, which is deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._child(name), True)

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Delete this folder on exit. Use only for folders that the current job just created."""
        try:
            yield
        finally:
            self._fs.delete(self._root, True)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique subfolder path, which is deleted on success and retained on failure."""
        name = f"draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{name}"
        self._fs.delete(self._child(name), True)

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str) -> Any:
        return self._new_path(self._root, name)

    def _entries(self, subdir: str) -> Iterator[str]:
        return (name for name, _ in self._statuses(subdir))

    def _statuses(self, subdir: str) -> Iterator[tuple[str, Any]]:
        path = self._child(subdir)
        statuses = self._fs.listStatus(path) if self._fs.exists(path) else []
        entries = ((status.getPath().getName(), status) for status in statuses)
        return ((name, status) for name, status in entries if not _is_hidden(name))
