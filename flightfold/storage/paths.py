"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_ENTRIES_AT_ONCE = 10_000
_ENTRY_GETTERS = ("getPath", "isDirectory", "getLen", "getModificationTime")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class SharedPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._uri = self._path.toString()

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "SharedPath":
        """Create a path from a percent-encoded URI, as Spark reports for its input files."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def state(self) -> tuple[int, int] | None:
        """Return the file's size and modification time in whole seconds, or None if missing."""
        if not self.exists():
            return None
        status = self._files.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime() // 1000

    def names(self) -> list[str]:
        """Return the entry names of a small directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def entries(self) -> Iterator[tuple[str, bool, int, int]]:
        """Yield ``(name, is_folder, size, mtime_ms)`` for each directory entry.

        Entries are fetched one page at a time, so paginated listings (HDFS, object stores) are
        never fully held in memory. Every Py4J call is a round trip, so each getter is applied to
        a whole page inside the JVM.
        """
        jvm = self._spark._jvm
        status_iter = self._files.listStatusIterator(self._path)
        invoke = jvm.java.lang.invoke
        commons = jvm.org.apache.commons
        collections = commons.collections4
        hadoop = jvm.org.apache.hadoop

        def create_method_proxy(
            java_class, method_name: str, interface=collections.Transformer
        ):
            method = java_class._java_lang_class.getMethod(method_name, None)
            handle = invoke.MethodHandles.publicLookup().unreflect(method)
            return invoke.MethodHandleProxies.asInterfaceInstance(
                interface._java_lang_class, handle
            )

        has_next = create_method_proxy(
            hadoop.fs.RemoteIterator, "hasNext", collections.Predicate
        )
        get_next = create_method_proxy(hadoop.fs.RemoteIterator, "next")
        getters = [
            create_method_proxy(hadoop.fs.FileStatus, getter)
            for getter in _ENTRY_GETTERS
        ]
        while status_iter.hasNext():
            iterator_refs = jvm.java.util.Collections.nCopies(
                _ENTRIES_AT_ONCE, status_iter
            )
            refs_with_next = collections.IterableUtils.filteredIterable(
                iterator_refs, has_next
            )
            page = collections.CollectionUtils.collect(refs_with_next, get_next)
            columns = (
                collections.CollectionUtils.collect(page, getter) for getter in getters
            )
            string_columns = (
                commons.lang3.StringUtils.join(column, "\0\0").split("\0\0")
                for column in columns
            )
            for path, is_folder, size, mtime_ms in zip(*string_columns):
                yield path.rpartition("/")[2], is_folder == "true", int(size), int(
                    mtime_ms
                )

    def _for_reading(self) -> tuple[JavaObject, JavaObject]:
        """Return the file system and path to read from. Hadoop cannot build a checksum path for a
        file name containing a colon, so such files are read without checksum verification.
        """
        if ":" not in self._uri.rpartition("/")[2]:
            return self._files, self._path
        path = self._files.resolvePath(self._path)
        fs = path.getFileSystem(self._spark._jsc.hadoopConfiguration())
        checksum_fs_class = (
            self._spark._jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class
        )
        return fs.getRawFileSystem() if checksum_fs_class.isInstance(fs) else fs, path

    def read_bytes(self, start: int, count: int) -> bytes:
        fs, path = self._for_reading()
        stream = fs.open(path)
        try:
            stream.seek(start)
            return bytes(stream.readNBytes(count))
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes(0, 2**31 - 1).decode()

    def create(self, text: str = "") -> None:
        """Write a new small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> bool:
        """Rename this path to ``target`` and return whether the rename succeeded."""
        return self._files.rename(self._path, target._path)

    def copy(self, target: "SharedPath") -> None:
        """Copy the file to a new path, which may be on another file system."""
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        copy(
            *self._for_reading(), target._files, target._path, False, False, hadoop_conf
        )

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    @contextmanager
    def passing_folder(self) -> Iterator["SharedPath"]:
        """Create a temporary directory that is deleted when the context exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.create_folder()
        try:
            yield self
        finally:
            self._files.delete(self._path, True)

    def create_temporary_folder(self) -> None:
        """Create a temporary directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.create_folder()
        self._files.deleteOnExit(self._path)
