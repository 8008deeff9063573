"""Basic file operations on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def child_names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")


class ManagedFolder:
    """A randomly named directory owned by the library, and therefore the only kind it deletes.

    It is deleted by ``discard`` or, if ``temporary``, on application exit at the latest.
    """

    def __init__(self, parent: Location, prefix: str, temporary: bool = True):
        self.name = f"{prefix}-{uuid4().hex}"
        self.location = parent / self.name
        self.location.make_folder()
        if temporary:
            self.location._file_system.deleteOnExit(self.location._hadoop_path)

    def retain(self) -> None:
        """Cancel delete-on-exit for this directory and its parent, which may also be temporary."""
        file_system = self.location._file_system
        path = self.location._hadoop_path
        file_system.cancelDeleteOnExit(path)
        file_system.cancelDeleteOnExit(path.getParent())

    def discard(self) -> None:
        file_system = self.location._file_system
        path = self.location._hadoop_path
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
