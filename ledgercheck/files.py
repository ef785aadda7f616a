"""Small-file I/O through the Hadoop FileSystem API, so it works on any storage Spark supports."""

from __future__ import annotations

import os
from collections.abc import Iterable
from contextlib import closing
from datetime import UTC, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ledgercheck.session import map_in_threads

# File systems where rename is atomic and fails if the destination exists.
_NO_OVERWRITE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs")


class ConcurrentWriteError(RuntimeError):
    """A write conflicted with a concurrent run and was not published."""


class Folder:
    """A folder on any file system available to the session. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._hadoop_path(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._hadoop_path(name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._hadoop_path(name), False)) as stream:
            stream.write(content)

    def modified_at(self, name: str) -> datetime:
        status = self._fs.getFileStatus(self._hadoop_path(name))
        return datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False.

        At most one concurrent caller succeeds.
        """
        temp_name = f"{name}.{uuid4().hex}.draft"
        self.write_bytes(temp_name, text.encode())
        try:
            return self._claim(temp_name, name)
        finally:
            self._fs.delete(self._hadoop_path(temp_name), False)

    def _claim(self, temp_name: str, name: str) -> bool:
        scheme, _, folder = self.physical_location().partition(":")
        if scheme == "file":
            # A local rename would overwrite a concurrent run's file; a hard link fails instead.
            try:
                os.link(f"{folder}/{temp_name}", f"{folder}/{name}")
            except FileExistsError:
                return False
            return True
        if scheme not in _NO_OVERWRITE_RENAME_SCHEMES:
            # Writers create their temp file before listing, so if two race, at least one aborts.
            if len(temp_names := self.names(f"{name}.*.draft")) > 1:
                raise ConcurrentWriteError(
                    f"{self.location} takes one writer at a time: {temp_names}"
                )
            if self.exists(name):
                return False
        return self._fs.rename(self._hadoop_path(temp_name), self._hadoop_path(name))

    def move(self, name: str, new_name: str) -> None:
        target = self._hadoop_path(new_name)
        self._fs.mkdirs(target.getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._hadoop_path(name), target
        ):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def physical_location(self) -> str:
        """Create the folder if needed and return its path with mounts and symlinks resolved."""
        root = self._path_class(self.location)
        self._fs.mkdirs(root)
        return self._fs.resolvePath(root).toString()

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))


class UniqueFolder(Folder):
    """A uniquely named subfolder whose contents this application owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._root = self._path_class(self.location)

    def remove(self) -> None:
        self._fs.delete(self._root, True)

    def remove_part(self, name: str) -> None:
        self._fs.delete(self._hadoop_path(name), True)


class TemporaryFolder(UniqueFolder):
    """A unique folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._root)


def read_first_lines(spark: SparkSession, paths: Iterable[str]) -> list[str | None]:
    """Return each file's text up to the first line feed (None if empty), without reading the rest.

    Compression and byte order marks are handled the same way as in Spark's own readers.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    open_file = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def read_first_line(path: str) -> str | None:
        try:
            with closing(open_file(hadoop_conf, hadoop_path(path))) as stream:
                chunks = [b""]
                while b"\n" not in chunks[-1] and (chunk := stream.readNBytes(1024)):
                    chunks.append(chunk)
        except Py4JJavaError as error:
            raise OSError(f"could not read {path}") from error
        text = b"".join(chunks).decode("utf-8-sig", "replace")
        return text.partition("\n")[0] if text else None

    return map_in_threads(spark, read_first_line, paths)
