"""File operations for tables, on any file system that Spark supports."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import groupby
from posixpath import basename
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """File metadata. The path is fully qualified, regardless of how its directory was specified."""

    path: str
    size: int
    modified: int


def without_scheme(path: str) -> str:
    """Strip the scheme and leading slashes, so that equivalent qualified paths compare equal."""
    return path.partition(":")[2].lstrip("/")


def to_sql_literal(path: str) -> str:
    """Quote and escape a path as a Spark SQL string literal."""
    return (
        "'" + path.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, which does not depend on where a session is started."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _listing(self, name: str) -> dict[str, tuple[str, Callable]]:
        """Map each non-hidden child's name to its path and a function that fetches its status.

        Paths are fetched from the JVM as a single string, since a Py4J call per path is slow.
        """
        statuses = self._fs.listStatus(self._at(name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        entries = {
            path.rpartition("/")[2]: (path, lambda index=index: statuses[index])
            for index, path in enumerate(joined_paths.split("\0"))
        }
        return {
            child: entries[child]
            for child in sorted(entries)
            if child and child[0] not in "_."
        }

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def children(self, name: str) -> list[str]:
        """List the names in a subdirectory, if it exists, skipping Spark's hidden metadata files."""
        return list(self._listing(name)) if self.exists(name) else []

    def files(
        self, name: str, path_filter: Callable[[str], bool] | None = None
    ) -> Iterator[DataFile]:
        """Yield the named file, or all non-hidden files under the named subdirectory.

        Paths rejected by ``path_filter`` are skipped without listing their contents.
        """
        for child, (path, get_status) in self._listing(name).items():
            if path_filter and not path_filter(f"{name}/{child}"):
                continue
            if (status := get_status()).isDirectory():
                yield from self.files(f"{name}/{child}", path_filter)
            else:
                yield DataFile(path, status.getLen(), status.getModificationTime())

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        target_path = self._at(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._at(source), target_path
        ):
            raise FileExistsError(f"{self.path}/{target}")

    def move_files(self, source: str, target: str, files: Sequence[str]) -> None:
        """Move files, given as "/a/b" relative to ``source``, skipping any that no longer exist.

        A subdirectory is renamed in one step if all its files move and its target does not exist.
        """
        for parent, group in groupby(files, lambda file: file.rpartition("/")[0]):
            dir_files = list(group)
            is_new_dir = parent and not self.exists(target + parent)
            can_move_dir = is_new_dir and list(
                map(basename, dir_files)
            ) == self.children(source + parent)
            for relative_path, file_to_check in zip(
                [parent] if can_move_dir else dir_files, dir_files
            ):
                try:
                    self.move(source + relative_path, target + relative_path)
                except (FileExistsError, Py4JJavaError):
                    # A previous attempt or a concurrent reader may have already moved it.
                    if self.exists(source + file_to_check):
                        raise

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self.make_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.cancelDeleteOnExit(self._hadoop_path(temp_dir))
            self._fs.delete(self._hadoop_path(temp_dir), True)


class FolderSnapshot(Folder):
    """A ``Folder`` that caches directory listings, so that all readers see the same files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._listing = cache(self._listing)
