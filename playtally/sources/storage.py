"""Directory operations on any Hadoop-compatible file system."""

import posixpath
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 8
_VISIBLE_FILES_GLOB = "[!_.]*"


def map_concurrently(operation: Callable, paths: Iterable[str]) -> list:
    """Apply an I/O-bound ``operation`` to each path in a thread pool and return the results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(operation, paths))


class Storage:
    """Wrapper for the file system of ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(self._settings)
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def find(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted paths matching the glob ``pattern``, relative to ``directory``."""
        statuses = self._fs.globStatus(self._path(f"{directory}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make(self, directory: str) -> None:
        if not self._fs.mkdirs(self._path(directory)):
            raise OSError(f"could not create {directory}")

    def settle(self, directory: str, default: str) -> str:
        """Return the write-once marker in ``directory``, setting it to ``default`` if absent."""
        if markers := self.find(directory):
            return markers[0]
        self.make(f"{directory}/{default}")
        return default

    def move(self, source: str, target: str) -> None:
        """Move with a single rename. Raise if the target exists; never overwrite or nest in it."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def copy_in(self, source: str, target: str) -> None:
        """Copy a small directory, such as a stateless checkpoint, from any file system."""
        src, dst = self._path(source), self._path(target)
        copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        if not copy(
            src.getFileSystem(self._settings), src, self._fs, dst, False, self._settings
        ):
            raise OSError(f"could not copy {source} to {target}")

    def move_data(self, source: str, target: str) -> None:
        """Merge visible files from ``source`` into ``target``, renaming new directories whole."""

        def move_entry(name: str) -> None:
            src, dst = f"{source}/{name}", f"{target}/{name}"
            if self.exists(dst) and not self.is_file(src):
                for child in self.find(src, _VISIBLE_FILES_GLOB):
                    move_entry(f"{name}/{child}")
            else:
                self.move(src, dst)

        map_concurrently(move_entry, self.find(source, _VISIBLE_FILES_GLOB))

    def claim(self, directory: str) -> None:
        """Mark ``directory`` as written entirely by this run, making it eligible for deletion."""
        self._made.add(directory)

    def discard(self, directory: str) -> bool:
        """Delete ``directory`` only if this run created it. Return whether it was deleted."""
        if directory not in self._made:
            return False
        self._made.remove(directory)
        return self._fs.delete(self._path(directory), True)

    def discard_on_exit(self) -> None:
        """Schedule the directories created by this run for deletion on application exit."""
        for directory in self._made:
            self._fs.deleteOnExit(self._path(directory))
