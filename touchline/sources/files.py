"""File system operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system that the path resolves to."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def move_to(self, target_dir: "Location", name: str) -> None:
        """Move this file into a directory on the same file system."""
        self._files.mkdirs(target_dir._path)
        if not self._files.rename(self._path, (target_dir / name)._path):
            raise OSError(f"{self.path} could not be moved to {target_dir.path}")

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def as_working_folder(self) -> Iterator[None]:
        """Create this directory, which must not exist, and delete it when the context exits."""
        self.create_temporary_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)
