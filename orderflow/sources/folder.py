"""Folder operations on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import SplitResult, urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A location given by path or URI. ``folder / "name"`` is a file or folder inside it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: object) -> Folder:
        child = Folder(self.spark, f"{self.uri}/{name}")
        child._file_system = self._file_system
        return child

    def __repr__(self) -> str:
        return f"Folder({self.uri!r})"

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            uri.rpartition("/")[2]
            for uri in self._uris(self._file_system.listStatus(self._path))
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the URIs that match a glob pattern relative to this folder."""
        return self._uris(self._file_system.globStatus((self / pattern)._path))

    def qualified(self) -> SplitResult:
        """Return the components of the fully qualified URI, resolving the scheme of a plain path."""
        return urlsplit(self._file_system.makeQualified(self._path).toUri().toString())

    def absolute(self) -> Folder:
        """Return the fully qualified location, which resolves identically in any process."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def modified_at(self) -> datetime:
        millis = self._file_system.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty marker file, which appears atomically on every file system."""
        self._file_system.create(self._path, True).close()

    def move_to(self, target: Folder) -> None:
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def create_temporary(self) -> Folder:
        """Create this folder, which must not exist yet, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._file_system.deleteOnExit(self.create()._path)
        return self

    def remove_temporary(self) -> None:
        """Delete this folder immediately if this application created it with ``create_temporary``."""
        if self._file_system.cancelDeleteOnExit(self._path):
            self.remove_own()

    def remove_own(self) -> None:
        """Delete this folder recursively. Use only on folders the caller named and wrote during this run."""
        self._file_system.delete(self._path, True)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _uris(self, statuses) -> list[str]:
        # Serialize in the JVM as "{uri,uri}" to avoid one Py4J call per entry of a long listing.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        serialized = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        scheme = serialized.partition("/")[0]
        return (
            [scheme + suffix for suffix in f",{serialized}".split(f",{scheme}")[1:]]
            if serialized
            else []
        )
