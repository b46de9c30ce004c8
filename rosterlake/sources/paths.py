"""File utilities for any Hadoop-compatible file system.

These operations never overwrite data and only delete folders created by this application.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_created_paths: set[str] = set()


@dataclass(frozen=True)
class StoragePath:
    """A file or folder path, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def children(self, hidden: bool = False) -> list[str]:
        """List sorted child names. Set ``hidden`` to include those starting with ``_`` or ``.``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def modified_millis(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files under this folder, recursively."""
        return self._file_system.getContentSummary(self._path).getLength()

    def claim(self) -> None:
        """Mark this path as owned by this application. Raises ``FileExistsError`` if it exists."""
        if self.exists():
            raise FileExistsError(f"{self.uri} exists already")
        _created_paths.add(self.qualified())

    def remove_if_made_here(self) -> bool:
        """Delete this folder if this application owns it, and return whether it was deleted."""
        if self.qualified() not in _created_paths:
            return False
        is_removed = self._file_system.delete(self._path, True)
        _created_paths.discard(self.qualified())
        return is_removed

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> StoragePath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.claim()
        child.make_folder()
        child._file_system.deleteOnExit(child._path)
        return child

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a uniquely named temporary subfolder and delete it when the context exits."""
        child = self.make_temporary_child(prefix)
        try:
            yield child
        finally:
            child.remove_if_made_here()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create the file ``name`` in this folder."""
        staging_file = self / f"_draft-{uuid.uuid4().hex}"
        staging_file.create(content)
        staging_file.move_to(self / name)

    def move_to(self, target: StoragePath) -> None:
        """Atomically rename this path. Raises ``FileExistsError`` if ``target`` exists."""
        file_context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._conf
        )
        empty_options = self.spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 0
        )
        self._file_system.mkdirs(target._path.getParent())
        try:
            file_context.rename(self._path, target._path, empty_options)
        except Py4JJavaError as error:
            if target.exists():
                raise FileExistsError(
                    f"{target.uri} was made by another writer"
                ) from error
            raise
        if self.qualified() in _created_paths:
            _created_paths.remove(self.qualified())
            _created_paths.add(target.qualified())

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _conf(self) -> Any:
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _path(self) -> Any:
        return self._hadoop("Path")(self.uri)

    @cached_property
    def _file_system(self) -> Any:
        return self._path.getFileSystem(self._conf)
