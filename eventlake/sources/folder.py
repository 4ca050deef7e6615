"""Directory access for any Spark-supported file system through the Hadoop FileSystem API."""

import copy
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory handle with file operations that the DataFrame reader and writer do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._child(name)
        return child

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def make_temporary(self, name: str) -> "Folder":
        """Create a new subdirectory that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(f"cannot create {self.path}/{name}")
        child = (self / name).make()
        self._fs.deleteOnExit(child._path)
        return child

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order. Unlike ``names``, this fetches only one name from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def visible_names(self) -> list[str]:
        """Return entry names, excluding the hidden and metadata entries that Parquet readers ignore."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Write a text file atomically, failing if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.move_once(temp_name, self, name):
            raise FileExistsError(f"cannot create {self.path}/{name}")

    def move_once(self, name: str, target: "Folder", new_name: str) -> bool:
        """Move an entry unless the source is missing or the destination exists. Return whether it was moved."""
        src = self._child(name)
        dst = target._child(new_name)
        if self._fs.exists(dst) or not self._fs.exists(src):
            return False
        if not (
            self._fs.mkdirs(dst.getParent()) and self._fs.rename(src, dst)
        ) and self._fs.exists(src):
            raise OSError(f"cannot move {self.path}/{name}")
        return True

    def merge_into(self, target: "Folder", prefix: str) -> Iterator[str]:
        """Move partitions and files into ``target``, prefixing file names and yielding their relative paths."""
        for name in self.visible_names():
            if "=" not in name:
                self.move_once(name, target, prefix + name)
                yield prefix + name
            elif prefix or not self.move_once(name, target, name):
                yield from (
                    f"{name}/{file}"
                    for file in (self / name).merge_into(target / name, prefix)
                )

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass names they generated and wrote in the current run."""
        self._fs.delete(self._child(name), True)
