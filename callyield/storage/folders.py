"""A minimal wrapper around the Hadoop FileSystem API, for any file system Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified URI, independent of the working directory and default file system."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def create(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file to record that a step has run."""
        self._fs.create((self / name)._path, True).close()

    def note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return ``None`` if it is missing."""
        file = self / name
        if not file.exists():
            return None
        with closing(self._fs.open(file._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file via a temporary file and rename, to prevent partial reads."""
        temp_file = self / f"_{name}-{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_file._path)) as stream:
            stream.write(text.encode())
        # Some file systems cannot rename over an existing file; fall back to overwriting it.
        if not self._fs.rename(temp_file._path, (self / name)._path):
            self._fs.delete(temp_file._path, False)
            with closing(self._fs.create((self / name)._path, True)) as stream:
                stream.write(text.encode())

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern."""
        return len(self._fs.globStatus((self / pattern)._path) or ())

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A deletable directory. Its path must not exist yet, so existing data is never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._path)
