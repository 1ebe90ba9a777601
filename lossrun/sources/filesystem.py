"""Access small metadata files on any file system Spark supports (local, HDFS, object store)."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the Hadoop FileSystem API, consistently with Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified = self._hadoop_path(path)
        self._files = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified)
        self._uri = urlsplit(self._path.toUri().toString())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def holds(self, uri: str) -> bool:
        """Return whether ``uri`` is this path or one of its descendants."""
        other = urlsplit(uri)
        is_same_fs = (other.scheme, other.netloc) == (
            self._uri.scheme,
            self._uri.netloc,
        )
        return is_same_fs and f"{unquote(other.path)}/".startswith(
            f"{unquote(self._uri.path)}/"
        )

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename matching files in this folder, replacing ``old_suffix`` with ``new_suffix``."""
        for status in self._files.globStatus(
            self._hadoop_path(self._path, f"*{old_suffix}")
        ):
            new_name = status.getPath().getName().removesuffix(old_suffix) + new_suffix
            if not self._files.rename(
                status.getPath(), self._hadoop_path(self._path, new_name)
            ):
                raise FileExistsError(f"{self._uri.geturl()}/{new_name}")

    def read_json(self) -> Any:
        """Read and parse this JSON file."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create this JSON file atomically, so readers never see a partial write."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._uri.geturl())


def find_last_sequence_number(get_path: Callable[[int], SharedPath]) -> int:
    """Return the highest number among files numbered consecutively from 1, or 0 if none exist.

    Uses binary search to avoid listing all files.
    """
    upper_bound = 1
    while get_path(upper_bound).exists():
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda n: not get_path(n).exists()
    )
