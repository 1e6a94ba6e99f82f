"""Small-file I/O on any file system Spark can read: HDFS, an object store or a local disk."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on shared storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the folder doesn't exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith("."))

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._files.getFileStatus(self._root).isFile()

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise FileExistsError(f"{path} was written by another job")

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._root)

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)


def data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of each file under ``paths``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(list(paths)).drop("content")
