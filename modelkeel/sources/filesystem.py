"""Directory listing and small-file I/O on any Hadoop file system configured in Spark."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._new_path(root)
        self._system = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(root_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, as reported by Spark's file sources."""
        return self._root.toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._root)

    def entries(self) -> list[str]:
        """List direct child names: empty if the root is missing, its own name if it is a file."""
        if not self._system.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._root)
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a Hadoop glob pattern."""
        matches = self._system.globStatus(self._child(pattern)) or []
        prefix_length = len(self.uri) + 1
        return sorted(match.getPath().toString()[prefix_length:] for match in matches)

    def completed(self, pattern: str = "*") -> list[str]:
        """Return the subdirectories that match a pattern and contain a ``_SUCCESS`` marker."""
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in self.glob(f"{pattern}/_SUCCESS")
        ]

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory, creating the destination's parent directories."""
        target = self._child(destination)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._child(source), target):
            raise OSError(f"Could not move {source} to {destination} in {self.uri}.")

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document, overwriting any existing file."""
        self.write_bytes(name, json.dumps(document, indent=2, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write bytes to a file, overwriting it if it exists."""
        stream = self._system.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a small JSON document."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _child(self, relative_path: str) -> JavaObject:
        return self._new_path(self._root, relative_path)
