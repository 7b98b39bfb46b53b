"""File utilities for any Hadoop-compatible file system available to Spark."""

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in _filter_hidden_entries(
                self._system.listStatus(self._path(directory))
            )
        )

    def has_files(self, pattern: str) -> bool:
        """Return whether the glob matches a non-hidden file or a directory that contains one at any depth."""

        def contains_file(entries: Iterable) -> bool:
            return any(
                entry.isFile() or contains_file(list_status(entry.getPath()))
                for entry in _filter_hidden_entries(entries)
            )

        list_status = self._system.listStatus
        return contains_file(self._system.globStatus(self._path(pattern)) or [])

    def size(self, directory: str) -> int:
        return self._system.getContentSummary(self._path(directory)).getLength()

    def stamp(self, uri: str) -> tuple[int, int]:
        """Return a file's size in bytes and its modification time."""
        status = self._system.getFileStatus(self._path(unquote(uri)))
        return status.getLen(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{directory}/_{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, f"{directory}/{name}")
        _made_in_this_run.add(f"{directory}/{name}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists already")
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def claim_name(self, parent: str, prefix: str) -> str:
        """Generate a unique directory name under ``parent`` and register it as owned by this run."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _made_in_this_run.add(f"{parent}/{name}")
        return name

    def remove_if_own(self, path: str) -> bool:
        """Delete ``path`` only if this run published or registered it or its immediate parent directory."""
        if _made_in_this_run.isdisjoint([path, path.rpartition("/")[0]]):
            return False
        self._system.delete(self._path(path), True)
        _made_in_this_run.discard(path)
        return True

    def make_temporary_folder(self, parent: str, label: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir


def _filter_hidden_entries(entries: Iterable) -> Iterator:
    return (
        entry
        for entry in entries
        if not entry.getPath().getName().startswith(("_", "."))
    )
