"""Folder operations on any Hadoop-compatible file system available to Spark."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Jobs move obsolete output files here. The library never empties this folder.
RETIRED_DIR = "_retired"

_MOVES_PER_THREAD = 40
_MAX_THREADS = 64


def _is_hidden(name: str) -> bool:
    """Check whether Spark ignores a file or folder with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class Folder:
    """A folder on shared storage. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(self._path(path))

    def _at(self, name: str):
        return self._path(self._root, name) if name else self._root

    @property
    def uri(self) -> str:
        """The folder's fully qualified, percent-encoded URI."""
        return self._root.toUri().toString()

    @property
    def ascii_uri(self) -> str:
        return self._root.toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self, name: str = "") -> None:
        if not self._files.exists(path := self._at(name)):
            self._files.mkdirs(path)

    def is_smaller_than(self, limit_bytes: int) -> bool:
        """Check whether the total data size is below ``limit_bytes``. Listing stops once the limit is reached."""
        return all(
            total < limit_bytes
            for total in accumulate(
                status.getLen() for _, status in self._walk(self._root, "")
            )
        )

    def has_data(self) -> bool:
        return self.exists() and not self.is_smaller_than(1)

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark."""
        entries = self._files.listStatus(self._root) if self.exists() else ()
        return sorted(
            name
            for entry in entries
            if not _is_hidden(name := entry.getPath().getName())
        )

    def holds_only(self, prefix: str) -> bool:
        return all(name.startswith(prefix) for name in self.names())

    def file_sizes(self, subdir: str = "") -> dict[str, int]:
        """Recursively list the size in bytes of each data file, optionally restricted to ``subdir``."""
        files = (
            self._walk(self._at(subdir), subdir and f"{subdir}/")
            if self.exists(subdir)
            else ()
        )
        return {name: status.getLen() for name, status in files}

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically."""
        temp_path = self._at(f"{name}.draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._move(temp_path, self._at(name))

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_note(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def settle_note(self, name: str, default_factory: Callable[[], str]) -> str:
        """Read a write-once text file, creating it from ``default_factory`` if it does not exist."""
        if not self.exists(name):
            self.write_note(name, default_factory())
        return self.read_note(name)

    def rename(self, renames: Iterable[Sequence[str]]) -> None:
        """Rename entries, skipping missing sources so that an interrupted call can be retried."""

        def rename_one(names: Sequence[str]) -> None:
            source, target = map(self._at, names)
            if self._files.exists(source):
                self._move(source, target)

        renames = list(renames)
        for parent in {new_name.rpartition("/")[0] for _, new_name in renames}:
            self.create(parent)
        with ThreadPoolExecutor(
            min(_MAX_THREADS, 1 + len(renames) // _MOVES_PER_THREAD)
        ) as pool:
            list(pool.map(rename_one, renames))

    def _move(self, source, target) -> None:
        """Rename a file. Some file systems need an explicit overwrite option if the target exists."""
        with suppress(Py4JJavaError):
            if self._files.rename(source, target):
                return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        # On a mounted file system, a rename with OVERWRITE does not move the .crc sidecar file.
        checksum_paths = [
            self._path(path.getParent(), f".{path.getName()}.crc")
            for path in (source, target)
        ]
        if self._files.exists(checksum_paths[0]):
            self._hadoop.FileUtil.rename(self._files, *checksum_paths, options)
        self._hadoop.FileUtil.rename(self._files, source, target, options)

    def _walk(self, path, prefix: str) -> Iterator[tuple[str, object]]:
        listing = self._files.listStatusIterator(path)
        while listing.hasNext():
            status = listing.next()
            name = status.getPath().getName()
            if _is_hidden(name):
                continue
            if status.isDirectory():
                yield from self._walk(status.getPath(), f"{prefix}{name}/")
            else:
                yield prefix + name, status


class TempFolder(Folder):
    """A uniquely named temporary folder created by this run. No other folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        self.create()

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)
