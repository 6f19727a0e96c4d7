"""Versioned outputs with atomic commits and optimistic concurrency control.

Each write goes to a new directory and commits by claiming the next version number under
``_commits``. If two writers race for a number, one fails with ``ConcurrentWriteError``. Files are
never overwritten or deleted, so readers keep a consistent snapshot and partial writes are never
visible. A write may carry a *tag*, such as a streaming batch ID, as an idempotency key: a second
write with the same tag is skipped, which makes restarts safe. Neither committing nor checking a tag
requires listing the version history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadtone.runtime import run_concurrently, empty_frame
from threadtone.sources.files import HadoopFileSystem

UNTAGGED = "untagged"

_MAX_ATTEMPTS = 5


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since the last refresh."""


@dataclass(frozen=True)
class Version:
    """A committed write. ``previous`` is the version it builds on, or 0 if there is none."""

    path: str
    number: int
    previous: int
    tag: str


class VersionStore:
    """A directory's committed versions, numbered from 1, as of first access or last ``refresh``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._number: int | None = None
        self._known: dict[int, Version] = {}

    @property
    def number(self) -> int:
        """The latest version number, or 0 if nothing has been committed."""
        return self.refresh() if self._number is None else self._number

    def refresh(self) -> int:
        """Find the latest version by exponential search, picking up other writers' commits."""
        number, step = self._number or 0, 1
        while step:
            if self._files.exists(self._commit(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._number = number
        return number

    def exists(self) -> bool:
        return self.number > 0

    def version(self, number: int) -> Version:
        if number not in self._known:
            (dir_name,) = self._files.names(f"{self._commit(number)}/*-*-*-*")
            _, previous, _, tag = dir_name.split("-", 3)
            self._known[number] = Version(
                f"{self.path}/{dir_name}", number, int(previous), tag
            )
        return self._known[number]

    def tagged(self, tag: str | None) -> Version | None:
        for dir_name in self._files.names(f"{self.path}/_tags/{tag}/*") if tag else []:
            number = int(dir_name.split("-")[0])
            if number <= self.number and self.version(number).path.endswith(dir_name):
                return self.version(number)
        return None

    def has(self, tag: str | None) -> bool:
        return self.tagged(tag) is not None

    def latest(self) -> str:
        """Return the directory of the latest version."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self.version(self.number).path

    def add(self, write_fn: Callable[[str], object], tag: str | None = None) -> None:
        """Call ``write_fn`` on a new directory and commit it, unless ``tag`` is already committed."""
        self.retrying(partial(self._add, write_fn, tag, previous=0))

    def retrying[T](self, operation: Callable[[], T]) -> T:
        """Run ``operation`` against the latest version, with limited retries on write conflicts."""
        attempts_left = _MAX_ATTEMPTS
        while True:
            self.refresh()
            try:
                return operation()
            except ConcurrentWriteError:
                if not (attempts_left := attempts_left - 1):
                    raise

    def _add(
        self, write_fn: Callable[[str], object], tag: str | None, previous: int
    ) -> None:
        if self.has(tag):
            return
        number = self.number + 1
        dir_name = f"{number:010d}-{previous}-{uuid.uuid4().hex[:8]}-{tag or UNTAGGED}"
        write_fn(f"{self.path}/{dir_name}")
        if tag:
            self._files.mark(f"{self.path}/_tags/{tag}/{dir_name}")
        if not self._files.claim(self._commit(number), dir_name):
            raise ConcurrentWriteError(
                f"Another job has written to {self.path}; run this one again."
            )
        self._number = number

    def _commit(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}"


class AppendOnlyTable(VersionStore):
    """A Parquet table that commits each append as a new version."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        self.add(df.write.parquet, tag)

    def read(self) -> DataFrame:
        return scan(
            self.spark, self._schema, [*map(self.version, range(1, self.number + 1))]
        )

    def read_latest(self) -> DataFrame:
        """Read the rows from the latest append."""
        return scan(
            self.spark,
            self._schema,
            [self.version(self.number)] if self.exists() else [],
        )

    def written(self, tag: str) -> DataFrame:
        """Read the rows appended with ``tag``."""
        return scan(self.spark, self._schema, [self.tagged(tag)])


class Report(VersionStore):
    """Result tables published in one atomic commit, so readers never see a mix of versions."""

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write the tables as one new version and return DataFrames backed by the written files."""

        def write_tables(version_dir: str) -> None:
            tasks = [
                partial(df.write.parquet, f"{version_dir}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, *tasks)

        self.add(write_tables)
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{self.latest()}/{name}")
            for name, df in tables.items()
        }

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.latest()}/{name}")


def scan(spark: SparkSession, schema: str, versions: list[Version]) -> DataFrame:
    """Read the Parquet files of the given versions into one DataFrame."""
    if not versions:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*(version.path for version in versions))
