"""Path and small-file operations on any file system configured in Spark."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A fully qualified path, accessed with Spark's Hadoop client and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._spark = spark
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(self._spark, f"{self._path.getParent()}/.{uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def delete(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created."""
        self._fs.delete(self._path, True)

    def rename(self, destination: SharedPath) -> None:
        """Rename this file or directory, failing if the destination already exists."""
        if destination.exists():
            raise FileExistsError(str(destination))
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not rename {self} to {destination}")
