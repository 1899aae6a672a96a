"""File and folder operations on any file system configured for the Spark session."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True)
class Location:
    """A fully qualified path with basic file operations, none of which overwrite existing files."""

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self:
        """Resolve a path that may be relative or lack a scheme, as Spark would."""
        unresolved = cls(spark, str(path))
        return cls(
            spark, unresolved._fs.makeQualified(unresolved._hadoop_path).toString()
        )

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Self:
        return type(self)(self.spark, self.path.rpartition("/")[0])

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._hadoop_path.depth()

    @property
    def uri(self) -> str:
        return self._hadoop_path.toUri().toASCIIString()

    def for_tasks(self) -> str:
        """Validate and return the URI that tasks use to open this path as a `TaskLocation`."""
        try:
            TaskLocation.of(self.uri)
        except (OSError, pyarrow.ArrowException) as error:
            raise OSError(
                f"tasks can't reach {self.path} through Arrow: {error}"
            ) from error
        return self.uri

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def children(self, pattern: str) -> list[Self]:
        """List the entries in this folder that match a glob pattern, sorted by name."""
        names = (status.getPath().getName() for status in self._matches(pattern))
        return [self / name for name in sorted(names)]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def folder_for_this_run(self, prefix: str) -> Self:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        folder._fs.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Self]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            folder._fs.delete(folder._hadoop_path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Self) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make_folder()
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _new_folder(self, prefix: str) -> Self:
        folder = self / f"{prefix}-{uuid4().hex}"
        folder.make_folder()
        return folder

    def _matches(self, pattern: str):
        if not self.exists():
            return []
        glob_filter = self._java_class("org.apache.hadoop.fs.GlobFilter")(pattern)
        return self._fs.listStatus(self._hadoop_path, glob_filter)

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class TaskLocation:
    """An Arrow-backed equivalent of `Location` for tasks, where Python has no JVM access."""

    fs: pyarrow.fs.FileSystem
    path: str

    @classmethod
    def of(cls, uri: str) -> Self:
        return cls(*pyarrow.fs.FileSystem.from_uri(uri))

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.fs, f"{self.path}/{name}")

    def stamp(self) -> tuple[int, int] | None:
        """Return the file's size and modification time (ms), or None if it is missing."""
        info = self.fs.get_file_info(self.path)
        return (info.size, info.mtime_ns // 1_000_000) if info.is_file else None

    def open(self) -> pyarrow.NativeFile:
        """Open the file for random-access reads."""
        return self.fs.open_input_file(self.path)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        temp_path = f"{self._made_parent()}/_draft-{uuid4().hex}"
        with self.fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        self.fs.move(temp_path, self.path)

    def move_to(self, target: Self) -> None:
        target._made_parent()
        self.fs.move(self.path, target.path)

    def _made_parent(self) -> str:
        parent = self.path.rpartition("/")[0]
        self.fs.create_dir(parent)
        return parent


def for_each_file(
    files: DataFrame, root: Location, action: Callable[[TaskLocation, Row], None]
) -> None:
    """Call `action(root, row)` on the executors for every row of `files`.

    A task may run more than once, so the action must be idempotent.
    """
    uri = root.for_tasks()

    def process_partition(rows: Iterable[Row]) -> None:
        task_root = TaskLocation.of(uri)
        for row in rows:
            action(task_root, row)

    files.foreachPartition(process_partition)
