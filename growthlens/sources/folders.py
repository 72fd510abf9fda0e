"""Basic metadata operations on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every match of a glob pattern, in path order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)`, if any, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, name: str = "") -> str:
        """Create a subdirectory, or this directory by default, and return its fully qualified URI."""
        self._files.mkdirs(self._at(name))
        return self.uri(name)

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of a file or subdirectory, or of this directory by default."""
        return self._files.makeQualified(self._at(name)).toUri().toASCIIString()

    def full_path(self) -> str:
        """Return the fully qualified path. Unlike a URI, it is not percent-encoded."""
        return self._files.makeQualified(self._at("")).toString()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} already exists.")
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}.")

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")
