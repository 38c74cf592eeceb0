"""File operations that PySpark does not expose, for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the qualified paths of this directory's direct children, or an empty list if it doesn't exist."""
        return (
            [child.getPath().toString() for child in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def files(self) -> Iterator[str]:
        """Yield this file, or all files under this directory, skipping subdirectories that Spark treats as hidden."""
        stack = [self._path]
        while stack:
            for status in self._fs.listStatus(stack.pop()):
                if status.isFile():
                    yield status.getPath().toString()
                elif not status.getPath().getName().startswith(("_", ".")):
                    stack.append(status.getPath())

    def read_error(self) -> str | None:
        """Try to open this file, or each file directly in this directory, and return the first error or None."""
        try:
            for status in self._fs.listStatus(self._path):
                if status.isFile():
                    self._fs.open(status.getPath()).close()
        except Py4JJavaError as error:
            return error.java_exception.toString()
        return None

    def rename(self, target: str) -> None:
        """Move a file that this job has just written to its final path."""
        if not self._fs.rename(self._path, self._as_path(target)):
            raise OSError(f"Couldn't rename {self.qualified()} to {target}")

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self._path.toString())


class ManagedFolder(HadoopPath):
    """A new directory with a random name. These are the only directories this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
