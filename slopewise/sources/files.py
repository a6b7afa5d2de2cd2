"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path_class(self.path).getFileSystem(hadoop_conf)

    def real_uri(self) -> str:
        """Return the fully qualified URI for use outside Spark, creating the directory if missing.

        Resolves relative paths, the default file system and mount tables.
        """
        path = self._path_class(self.path)
        if not self._system.exists(path):
            self._system.mkdirs(path)
        return self._system.resolvePath(path).toUri().toASCIIString()

    def is_file(self, name: str) -> bool:
        """Return whether `name` exists and is a file."""
        return self._system.isFile(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def last_names(self, pattern: str) -> Iterator[str]:
        """Return the base names matching a glob pattern in descending order, fetched lazily."""
        matches = self._system.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return (match.getPath().getName() for match in reversed(matches or ()))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file by renaming a temporary file, so it is never seen incomplete."""
        target_path = self._resolve(name)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the path of a unique temporary subdirectory, and delete it on exit."""
        name = f"slopewise-scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")
