"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's size in bytes and modification time in UTC. Both are None if the file does not exist."""

    path: str
    length: int | None = None
    modified_at: datetime | None = None


class SharedPath:
    """A path on cluster storage, accessed with the session's file systems and credentials.

    PySpark has no public file system API, so this is the only place that accesses the JVM directly.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def entry(self) -> FileEntry:
        is_file = self._system.isFile(self._path)
        return (
            _to_file_entry(self._system.getFileStatus(self._path))
            if is_file
            else FileEntry(str(self))
        )

    def files(self) -> list[FileEntry]:
        """List all files in this folder. Spark's own listing skips empty files and names starting with _ or a dot."""
        return [
            _to_file_entry(status)
            for status in self._system.listStatus(self._path)
            if status.isFile()
        ]

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def new_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        return OwnFolder(self, prefix)

    def child_until_exit(self, prefix: str) -> "SharedPath":
        """Create a subfolder that is deleted when the application exits."""
        child = self.new_child(prefix)
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["SharedPath"]:
        """Create a subfolder that is deleted when the context exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            child.remove()


class OwnFolder(SharedPath):
    """A uniquely named folder created by this process. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


def _to_file_entry(status) -> FileEntry:
    modified_at = datetime.fromtimestamp(
        status.getModificationTime() / 1000, UTC
    ).replace(tzinfo=None)
    return FileEntry(status.getPath().toString(), status.getLen(), modified_at)
