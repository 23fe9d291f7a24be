"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions that Hadoop file systems raise when creating a file that already exists.
_ALREADY_EXISTS_ERRORS = ("FileAlreadyExistsException", "AlreadyBeingCreatedException")


def glob_escape(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_one_of(names: Iterable[object]) -> str:
    """Build a glob pattern that matches any of the given names."""
    return "{" + ",".join(map(str, names)) + "}"


class Folder:
    """A directory on a Hadoop-compatible file system, which is resolved from the path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._system.exists(self._to_path(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, fetched from the JVM as a single string."""
        statuses = self._system.globStatus(
            self._to_path(f"{glob_escape(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")]

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._to_path(f"{self.path}/{name}"))

    def create_file(self, name: str, content: bytes = b"") -> None:
        """Write a small file. Raises ``FileExistsError`` if it already exists."""
        try:
            stream = self._system.create(self._to_path(f"{self.path}/{name}"), False)
        except Py4JJavaError as error:
            if any(
                error_name in error.java_exception.toString()
                for error_name in _ALREADY_EXISTS_ERRORS
            ):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file that Spark's readers ignore."""
        self.create_file(f"_{name}", content)
        if not self._system.rename(
            self._to_path(f"{self.path}/_{name}"), self._to_path(f"{self.path}/{name}")
        ):
            raise OSError(f"Could not publish {self.path}/{name}")

    def withdraw(self, name: str) -> None:
        """Recursively delete a subdirectory. Only safe if the caller just created it and no other job has read it."""
        self._system.delete(self._to_path(f"{self.path}/{name}"), True)

    def read_file(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._to_path(f"{self.path}/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
