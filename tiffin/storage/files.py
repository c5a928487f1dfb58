"""Metadata file I/O through the same Hadoop FileSystem that stores the data."""

import json
import uuid

from pyspark.sql import SparkSession

from tiffin.errors import ConcurrentWriteError


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._make_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists(self._make_path(self._root, name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._make_path(self._root, name))
            if self.has(name)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory."""
        return self._files.getContentSummary(
            self._make_path(self._root, name)
        ).getLength()

    def delete(self, name: str) -> None:
        self._files.delete(self._make_path(self._root, name), True)

    def read(self, name: str) -> str:
        stream = self._files.open(self._make_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._make_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._make_path(self._root, name)
        ):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was published by another writer"
            )


class Journal:
    """An append-only log of JSON entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses binary search to avoid listing a long journal."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._folder.has(self._name(mid)) else (low, mid)
        return low

    def read(self, number: int) -> dict:
        """Read an entry by number. Entry 0 is the empty initial state."""
        return json.loads(self._folder.read(self._name(number))) if number else {}

    def write(self, number: int, entry: dict) -> None:
        self._folder.publish(self._name(number), json.dumps(entry))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
