"""File operations used by the sinks, for any file system that Spark can write to."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Requires atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry `name` in it, exists."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the entries of the directory or `subdir`; empty if it does not exist."""
        if not self.exists(subdir):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        ]

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(staging_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to `name`, which must not already exist."""
        if not self._files.exists(parent := self._at(name).getParent()):
            self._files.mkdirs(parent)
        if self.exists(name) or not self._files.rename(
            self._at(staging_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on entries the caller created in this run."""
        self._files.delete(self._at(name), True)
