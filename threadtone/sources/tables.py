"""Keyed merge-on-read tables: a base Parquet snapshot plus a few delta directories of changed rows.

A large table's snapshot is a bucketed, sorted Spark table. It can be joined with its deltas without
being shuffled, and a lookup of a few keys reads only the matching buckets and Parquet pages.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from threadtone.operators.joins import semi_join
from threadtone.sources.versions import (
    ConcurrentWriteError,
    Version,
    VersionStore,
    scan,
)

MAX_CHANGES = 8
# Up to this many keys are pushed down as a scan filter; more would touch most buckets anyway.
MAX_PUSHDOWN_KEYS = 1000

# Compact once the deltas reach this fraction of the snapshot size, which bounds write
# amplification by a constant factor.
_COMPACTION_THRESHOLD = 0.25
_BUCKETS = "_buckets"
_COMPACTED = "folded"


@dataclass(frozen=True)
class TableLayout:
    """A table's DDL schema and the non-null key columns used for upserts.

    A ``bucketed`` table must have a single string key column.
    """

    schema: str
    key: tuple[str, ...] = ()
    bucketed: bool = False


class Table(VersionStore):
    """A table that supports upserts by key. Reads return ``initial`` until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(layout.key)
        self._layout = layout
        self._initial = initial
        self._full_copies: dict[str, DataFrame] = {}

    def before(self, tag: str | None) -> int:
        """Return the version number before the tagged write, or the current one if not yet written."""
        version = self.tagged(tag)
        return version.number - 1 if version else self.number

    def read(self, at: int | None = None) -> DataFrame:
        """Read the table as of version ``at``, defaulting to the latest."""
        snapshot, deltas = self._parts(at)
        if not deltas:
            return snapshot
        changed = self._scan(deltas)
        unchanged = snapshot.join(changed.select(*self.key), self.key, "left_anti")
        if len(deltas) > 1:
            changed = self._newest(self._scan_with_version(deltas))
        return changed.unionByName(unchanged)

    def lookup(self, keys: DataFrame, at: int | None = None) -> DataFrame:
        """Return the rows of ``read`` matching ``keys``. ``keys`` should be cheap to recompute."""
        df, deltas = self._parts(at)
        if deltas:
            df = self._scan_with_version(deltas).unionByName(
                df, allowMissingColumns=True
            )
        key_rows = (
            keys.select(*self.key).take(MAX_PUSHDOWN_KEYS + 1)
            if self._layout.bucketed
            else None
        )
        if key_rows is None or len(key_rows) > MAX_PUSHDOWN_KEYS:
            df = semi_join(df, keys, self.key)
        else:
            key_literals = ", ".join(
                f"string(X'{key.encode().hex()}')" for (key,) in key_rows
            )
            df = df.filter(f"{self.key[0]} IN ({key_literals or 'NULL'})")
        return self._newest(df) if deltas else df

    def written(self, tag: str) -> DataFrame:
        """Return the rows written under the given tag."""
        return self._scan([self.tagged(tag)])

    def keys_changed(self, since: int) -> DataFrame | None:
        """Return the keys written after version ``since``, or None if the table was overwritten."""
        writes = [self.version(number) for number in range(since + 1, self.number + 1)]
        writes = [
            version for version in writes if not version.tag.startswith(_COMPACTED)
        ]
        if any(version.previous == 0 for version in writes):
            return None
        return self._scan(writes).select(*self.key)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._add(partial(self._write_full, df), tag, previous=0)

    def adopt_initial(self) -> None:
        """Write the initial rows, if provided, unless the table already exists."""
        if self._initial is not None and not self.exists():
            self.replace(self._initial)

    def merge(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert ``df``, replacing all rows with matching keys. Only the delta is written."""
        self.adopt_initial()
        if not self.exists():
            return self.replace(df, tag)
        self._add(df.sortWithinPartitions(*self.key).write.parquet, tag, self.number)
        # The rows are already committed. On a conflict, the concurrent writer compacts instead.
        with suppress(ConcurrentWriteError):
            self._fold()

    def compact(self) -> None:
        """Compact all deltas into a new snapshot that readers can scan without a join."""
        if len(self._chain()) > 1:
            self.replace(self.read(), f"{_COMPACTED}-{self.number}")

    def _fold(self) -> None:
        """Limit the number of deltas by compacting the newest, stopping at a much larger one."""
        snapshot, *deltas = self._chain()
        if len(deltas) < MAX_CHANGES:
            return
        sizes = [self._files.usage(version.path).bytes for version in deltas]
        if sum(sizes) >= _COMPACTION_THRESHOLD * self._files.usage(snapshot.path).bytes:
            return self.compact()
        start = len(deltas) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged = self._newest(self._scan_with_version(deltas[start:]))
        self._add(
            merged.write.parquet, f"{_COMPACTED}-{self.number}", deltas[start].previous
        )

    def _chain(self, at: int | None = None) -> list[Version]:
        """Return the snapshot and deltas that make up a table version, oldest first."""
        chain = []
        number = self.number if at is None else at
        while number:
            chain.insert(0, self.version(number))
            number = chain[0].previous
        return chain

    def _parts(self, at: int | None) -> tuple[DataFrame, list[Version]]:
        chain = self._chain(at)
        if not chain:
            return self._scan([]) if self._initial is None else self._initial, []
        if chain[0].path not in self._full_copies:
            self._full_copies = {chain[0].path: self._read_full(chain[0])}
        return self._full_copies[chain[0].path], chain[1:]

    def _write_full(self, df: DataFrame, folder: str) -> None:
        if not self._layout.bucketed:
            return df.write.parquet(folder)
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(num_buckets, *self.key).write.bucketBy(
            num_buckets, *self.key
        )
        with self._external_table() as name:
            writer.sortBy(*self.key).saveAsTable(
                name, "parquet", path=self._files.address(folder)
            )
        if self._files.usage(folder).bytes:
            self._files.mark(f"{folder}/{_BUCKETS}/{num_buckets}")
        else:
            # An empty table has no bucket files, so write an unbucketed file to preserve the schema.
            df.limit(0).write.parquet(folder, mode="append")

    def _read_full(self, version: Version) -> DataFrame:
        for num_buckets in self._files.names(f"{version.path}/{_BUCKETS}/*"):
            folder = (
                self._files.address(version.path)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            with self._external_table() as name:
                self.spark.sql(
                    f"""CREATE TABLE {name} ({self._layout.schema}) USING parquet
                        CLUSTERED BY ({self.key[0]}) SORTED BY ({self.key[0]})
                        INTO {num_buckets} BUCKETS LOCATION '{folder}'"""
                )
                return self.spark.table(name)
        return self._scan([version])

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a temporary catalog table name, which bucketing requires. Its files survive the drop."""
        name = f"threadtone_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _scan(self, versions: list[Version]) -> DataFrame:
        return scan(self.spark, self._layout.schema, versions)

    def _scan_with_version(self, versions: list[Version]) -> DataFrame:
        version_expr = (
            "int(split_part(split_part(_metadata.file_path, '/', -2), '-', 1))"
        )
        return self._scan(versions).withColumn("_version", expr(version_expr))

    def _newest(self, df: DataFrame) -> DataFrame:
        rank = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC NULLS LAST)"
        return (
            df.selectExpr("*", f"{rank} AS _age")
            .filter("_age = 1")
            .drop("_version", "_age")
        )
