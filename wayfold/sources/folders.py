"""Folder operations on the Hadoop file system that Spark resolves for a path."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. Pass ``str(folder)`` to Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the path as a URI, with special characters escaped."""
        return self._path.toUri().toASCIIString()

    def path(self) -> str:
        """Return the path without its scheme and authority."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, or ``[]`` if the folder is missing. For small folders only."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def add_file(self, name: str) -> None:
        """Create an empty file in the folder; fails if it exists."""
        self._files.create((self / name)._path, False).close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder within its file system."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class WorkFolder(Folder):
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/work-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def close(self) -> None:
        """Delete the folder immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
