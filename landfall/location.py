"""Paths on any file system Spark supports."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the session's Hadoop configuration.

    Output is written to a hidden staging path and published with a single rename, so readers never
    see partial output. Like Spark checkpoints, this requires a file system with atomic rename.
    Published output is never overwritten, and a run only deletes paths it wrote itself.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def qualified_path(self) -> str:
        """The absolute path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @cached_property
    def parent(self) -> "Location":
        qualified = self._file_system.makeQualified(self._hadoop_path)
        return Location(self.spark, qualified.getParent().toString())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def modified_ms(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def matches(self) -> Iterator["Location"]:
        """Expand this path as a glob pattern and yield the matching locations."""
        for status in self._file_system.globStatus(self._hadoop_path) or ():
            yield Location(self.spark, status.getPath().toString())

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self, prefix: str = "") -> list[str]:
        """List the child names that start with ``prefix``; empty if the folder does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, so a year of hourly batches takes one Py4J call, not thousands.
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined.split("\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def copy_to(self, target: "Location") -> None:
        """Copy a single file through the driver."""
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def read_text(self) -> str:
        """Read a small metadata file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small metadata file; fail if it exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fail if it exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_once(self, text: str) -> str:
        """Publish a small metadata file unless it exists, and return the stored contents."""
        if not self.exists():
            with self.drafting() as staging:
                staging.write_text(text)
        return self.read_text()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique temporary path in this folder and delete it recursively on exit."""
        temp_path = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            temp_path._file_system.delete(temp_path._hadoop_path, True)

    @contextmanager
    def drafting(self) -> Iterator["Location"]:
        """Yield a hidden staging path and publish it to this path if the block succeeds."""
        with self.parent.temporary(".draft") as staging:
            yield staging
            self.publish(staging)

    def drafting_new(self) -> AbstractContextManager["Location"]:
        """Like :meth:`drafting`, but raise ``FileExistsError`` if this path already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        return self.drafting()

    def publish(self, staging: "Location") -> None:
        """Move staged output to this path, unless an earlier attempt already published it."""
        if self.exists():
            return
        self._file_system.mkdirs(self.parent._hadoop_path)
        if not self._file_system.rename(staging._hadoop_path, self._hadoop_path):
            raise OSError(f"could not move {staging.path} to {self.path}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class PublishedFolders:
    """Tracks the folders that this run published and can therefore safely delete."""

    def __init__(self):
        self._folders: set[Location] = set()

    def publish(self, staging: Location, target: Location) -> None:
        """Publish and track ``target``. Output from an earlier attempt is left untracked."""
        if not target.exists():
            target.publish(staging)
            self._folders.add(target)

    def keep_only(self, retained: Iterable[Location]) -> None:
        for folder in self._folders.difference(retained):
            folder._file_system.delete(folder._hadoop_path, True)
            self._folders.remove(folder)
