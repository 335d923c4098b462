"""File and directory operations using the Hadoop FileSystem that Spark resolves for a path."""

from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Location:
    """A file or directory on a local disk, HDFS or an object store.

    Intended for directory listings and small marker files. Data is read and written by executors.
    """

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """The ``org.apache.hadoop.fs.Path`` for this location."""
        return getattr(self.spark._jvm, _HADOOP_PATH)(self.uri)

    @cached_property
    def file_system(self) -> JavaObject:
        """The ``org.apache.hadoop.fs.FileSystem`` for this location."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, with the scheme and working directory resolved."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory with a single rename. ``target`` must not exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self} to {target}")

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds, according to the file system's clock."""
        return (
            self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
            / 1000
        )

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self.file_system.create(self.hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
