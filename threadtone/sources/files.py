"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from threadtone.runtime import checkpoint, shared_dir, pickle_module_by_value

pickle_module_by_value(__name__)


class DiskUsage(NamedTuple):
    """The file count and total size of a path, including subdirectories."""

    files: int
    bytes: int


class HadoopFileSystem:
    """Wraps the file system containing ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def address(self, path: str) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def usage(self, path: str) -> DiskUsage:
        summary = self._system.getContentSummary(self._path(path))
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def names(self, pattern: str) -> list[str]:
        """Return the base names matching a glob pattern. Use ``listing`` for large results."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def listing(self, folder: str, condition: str) -> DataFrame:
        """List the ``path`` and ``bytes`` of files in ``folder``, filtered on those columns.

        The JVM passes the full listing to the executors through a temporary file, bypassing Python.
        """
        jvm = self._spark._jvm
        temp_path = f"{shared_dir(self._spark)}/listing-{uuid.uuid4().hex}"
        status_iter = self._system.listStatusIterator(self._path(folder))
        statuses = jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(
            status_iter
        )
        temp_fs = HadoopFileSystem(self._spark, temp_path)._system
        with closing(temp_fs.create(self._path(temp_path), False)) as stream:
            jvm.org.apache.commons.io.IOUtils.writeLines(
                statuses, "\0", stream, "UTF-8"
            )
        status_regex = r"r'(?s)\{path=(.*); isDirectory=false; length=(\d+)'"
        files = self._spark.read.text(temp_path, lineSep="\0").selectExpr(
            f"regexp_extract(value, {status_regex}, 1) AS path",
            f"try_cast(regexp_extract(value, {status_regex}, 2) AS BIGINT) AS bytes",
        )
        try:
            return checkpoint(files.filter("bytes IS NOT NULL").filter(condition))
        finally:
            temp_fs.delete(self._path(temp_path), False)

    def mark(self, path: str) -> None:
        """Create an empty marker directory."""
        self._system.mkdirs(self._path(path))

    def claim(self, folder: str, marker_name: str) -> bool:
        """Atomically create ``folder`` with a marker inside; exactly one concurrent caller succeeds.

        Requires atomic renames, which HDFS and POSIX file systems support but S3 does not.
        """
        staging_dir = f"{folder}-{uuid.uuid4().hex}"
        self.mark(f"{staging_dir}/{marker_name}")
        self._system.rename(self._path(staging_dir), self._path(folder))
        return self.exists(f"{folder}/{marker_name}")


def task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``HadoopFileSystem.address`` URI to a file system and path for Python tasks."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
