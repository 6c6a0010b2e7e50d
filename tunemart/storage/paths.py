"""Path utilities for non-DataFrame I/O on any file system that Spark can access."""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    @cached_property
    def _path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def count_beneath(self) -> tuple[int, int]:
        """Return the recursive counts of files and subdirectories under this path."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), max(summary.getDirectoryCount() - 1, 0)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, content: str) -> None:
        """Create this file atomically, raising FileExistsError if it already exists."""
        parent_dir = self._location.rpartition("/")[0]
        temp_file = SharedPath(self.spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._link_to(temp_file):
            self._fs.delete(temp_file._path, False)
        elif self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self._location)

    def _link_to(self, temp_file: SharedPath) -> bool:
        """Hard-link this path to `temp_file` on a mounted file system; return False if unsupported.

        On such file systems a rename would overwrite a file that a concurrent writer has just
        published, whereas a link fails.
        """
        source, target = (
            self._fs.makeQualified(x._path).toUri() for x in (temp_file, self)
        )
        if target.getScheme() != "file":
            return False
        try:
            os.link(source.getPath(), target.getPath())
        except FileExistsError:
            raise
        except OSError:
            return False
        return True


class TemporaryFolder(SharedPath):
    """A uniquely named directory created on construction. No other directories are ever deleted."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
