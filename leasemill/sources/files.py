"""File operations on any Hadoop-compatible file system available to the session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self._file_system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def create_empty(self) -> None:
        """Create an empty file at this path; fail if one exists."""
        self._file_system.create(self._path, False).close()

    def create_folder(self) -> None:
        """Create this folder and its parents, if they are missing."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.location} to {target.location}")


class OwnedFolder(SharedPath):
    """A folder created by the current run via ``create``. This is the only path type that supports deletion."""

    @classmethod
    def create(cls, spark: SparkSession, parent: str, prefix: str) -> OwnedFolder:
        """Create a uniquely named folder under ``parent``."""
        folder = cls(spark, f"{parent}/{prefix}-{uuid4().hex}")
        folder.create_folder()
        return folder

    def move_out(self, name: str, location: str) -> OwnedFolder:
        """Move the subfolder ``name`` to ``location``, which must not already exist."""
        target = OwnedFolder(self.spark, location)
        if target._file_system.exists(target._path):
            raise FileExistsError(location)
        SharedPath(self.spark, f"{self.location}/{name}").move_to(target)
        return target

    def clear(self) -> None:
        """Delete the folder's contents."""
        for status in self._file_system.listStatus(self._path):
            self._file_system.delete(status.getPath(), True)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._path)
