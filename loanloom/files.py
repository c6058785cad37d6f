"""Hadoop FileSystem wrapper for file operations that PySpark does not expose."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a local, HDFS or object-store file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def size_and_age(self) -> str:
        """Return a fingerprint of total size and modification time, for change detection."""
        return f"{self.size()}@{self._files.getFileStatus(self._path).getModificationTime()}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last item of ``names(pattern)``, if any, without fetching the other names."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory. Fails if the file already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"{final_path.toString()} was created by another writer"
            )

    def move_to(self, path: str) -> None:
        """Rename to ``path``, which must not already exist."""
        destination = self._hadoop_path(path)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._path, destination
        ):
            raise FileExistsError(f"{path} was created by another writer")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
