"""Small-file I/O and directory listings on any file system accessible to Spark."""

from __future__ import annotations

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. On other file systems, this lock prevents such
# overwrites, but only between threads of this process.
_rename_lock = Lock()


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> Location:
        return Location(self.spark, self._files.makeQualified(self._path).toString())

    def uri(self) -> str:
        """Return the path with special characters percent-encoded."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the folder's entries that match a glob."""
        return sorted(entry.getPath().getName() for entry in self._glob(pattern))

    def filled_files(self, pattern: str) -> list[str]:
        """Return the sorted names of the non-empty files that match a glob."""
        files = (
            entry for entry in self._glob(pattern) if entry.isFile() and entry.getLen()
        )
        return sorted(entry.getPath().getName() for entry in files)

    def count(self, pattern: str = "*") -> int:
        """Count the folder's entries that match a glob."""
        return len(self._glob(pattern))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def try_create(self, text: str) -> bool:
        """Atomically create the file if it does not exist. Return True if it was created."""
        temp_path = self._path.suffix(f".{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _rename_lock:
            created = not self.exists() and self._files.rename(temp_path, self._path)
        if not self.exists():
            raise OSError(f"could not create {self.path}")
        return created

    def create_text(self, text: str) -> None:
        if not self.try_create(text):
            raise FileExistsError(self.path)

    def new_folder(self, label: str) -> OwnedFolder:
        """Create a uniquely named subfolder prefixed with ``label``."""
        return OwnedFolder(self, label)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or []

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class OwnedFolder(Location):
    """A folder created by this process. The process may delete only folders of this type."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


class NumberedFiles:
    """Files in one folder that are numbered from 1 without gaps."""

    def __init__(self, folder: Location, suffix: str):
        self._folder = folder
        self._suffix = suffix
        self._known = 0

    def __getitem__(self, number: int) -> Location:
        return self._folder / f"{number:012d}{self._suffix}"

    def highest(self) -> int:
        """Return the highest file number, or 0. Skip the folder listing once a number is cached."""
        number = self._known or self._folder.count(f"*{self._suffix}")
        while self[number + 1].exists():
            number += 1
        self._known = number
        return number
