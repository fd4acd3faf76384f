"""Hadoop FileSystem operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on any file system available to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a text file by writing a temporary file and renaming it."""
        temp_path = self._handle.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._handle):
            raise FileExistsError(self.path)


class OwnedFolder(Location):
    """A uniquely named folder created by this process. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self._files.mkdirs(self._handle)

    def remove(self) -> None:
        self._files.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._handle)
