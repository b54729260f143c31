"""Paths on any file system that Spark supports. This is the only module that calls Hadoop directly."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> Location:
        child_location = Location(self.spark, f"{self.path}/{child}")
        # Reuse the parent's cached handles to avoid several JVM calls per file.
        child_location.file_system, child_location._path_class = (
            self.file_system,
            self._path_class,
        )
        return child_location

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def hadoop_path(self):
        return self._path_class(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return (
            self.exists() and self.file_system.getFileStatus(self.hadoop_path).isFile()
        )

    def size(self) -> int:
        """Return the file size in bytes."""
        return self.file_system.getFileStatus(self.hadoop_path).getLen()

    def list_names(self) -> list[str]:
        """List the names in this directory in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def list_paths(self, depth: int) -> list[str]:
        """List relative paths ``depth`` levels deep, such as ``year=2023/month=7``. Depth 0 returns ``[""]``."""
        paths = [""]
        for _ in range(depth):
            paths = [
                f"{path}/{name}".lstrip("/")
                for path in paths
                for name in (self / path).list_names()
            ]
        return paths

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_whole(self, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
