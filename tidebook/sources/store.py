"""Atomic write-then-publish commits for a directory of Parquet tables.

Each write creates a new *part* directory, and a versioned manifest lists the active parts::

    <location>/<table>/part=<id>/*.parquet
    <location>/manifests/<version>.json

Creating the next manifest is the only step visible to readers, so a job that fails midway has
no effect. Files are immutable, and a part is only ever deleted by the run that wrote it.
"""

from __future__ import annotations

import json
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from copy import deepcopy
from itertools import count
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tidebook import filesystem
from tidebook.schemas import STRING, TableSchema
from tidebook.session import ROW_GROUP_BYTES

MAX_LOG_PARTS = 32
MAX_PUBLISH_ATTEMPTS = 5
# Default retention period for replaced parts, so that in-flight readers can finish.
GRACE_SECONDS = 3_600

# Paths of the parts this process has written and then published or discarded, by location and name.
_OWN_PARTS: dict[str, dict[str, str]] = {}

Result = TypeVar("Result")


class ConcurrentPublishError(RuntimeError):
    """Another writer made a conflicting change. Nothing was published, so it is safe to retry."""


class PartFolder:
    """A directory of tables in which each write adds a new part."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def write_part(
        self,
        table: TableSchema,
        part: str,
        df: DataFrame,
        rows_per_file: int | None = None,
    ) -> None:
        (
            df.to(table.schema)
            .write.option("maxRecordsPerFile", rows_per_file or 0)
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .partitionBy(*table.partition_by)
            .parquet(self.part_path(table, part))
        )

    def part_path(self, table: TableSchema, part: str) -> str:
        return f"{self.location}/{table.name}/part={part}"

    def parts_in_storage(self, table: TableSchema) -> list[str]:
        """List all parts of ``table`` in storage, whether or not they are active."""
        names = filesystem.list_directory(self.spark, f"{self.location}/{table.name}")
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def read_parts(self, table: TableSchema, parts: Collection[str]) -> DataFrame:
        """Read the given parts of ``table``, adding a ``part`` column with each row's part name."""
        schema = table.schema.add("part", STRING)
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        base_path = f"{self.location}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(self.part_path(table, part) for part in parts)).select(
            schema.names
        )


class TableStore(PartFolder):
    """A snapshot of a directory's published tables, taken when the store is created.

    Changes are staged and visible only to this instance until :meth:`publish` is called.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._written: dict[str, str] = {}
        self.refresh()

    def refresh(self) -> None:
        """Discard all unpublished changes and load the latest snapshot."""
        self._move_to(*self._newest_manifest())

    def tables(self) -> list[str]:
        return sorted(self._parts)

    def parts(self, table: TableSchema) -> list[str]:
        """Return the active parts of ``table``. Part names sort in version order."""
        return list(self._parts.get(table.name, []))

    def read(self, table: TableSchema) -> DataFrame:
        """Read ``table``, returning an empty DataFrame if it has never been written."""
        return self.read_parts(table, self.parts(table)).drop("part")

    def append(
        self, table: TableSchema, df: DataFrame, rows_per_file: int | None = None
    ) -> str:
        """Write ``df`` as a new part of ``table`` and return the part name."""
        part = f"v{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        self.write_part(table, part, df, rows_per_file)
        self._written[part] = self.part_path(table, part)
        self._parts.setdefault(table.name, []).append(part)
        return part

    def append_log(self, table: TableSchema, entries_df: DataFrame) -> None:
        """Append to a log table, compacting it periodically to limit the file count."""
        self.append(table, entries_df)
        if len(self.parts(table)) > MAX_LOG_PARTS:
            self.replace(table, self.read(table).hint("rebalance"))

    def replace(self, table: TableSchema, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``, which may be derived from ``table`` itself."""
        self.keep_only(table, [self.append(table, df)])

    def keep_only(self, table: TableSchema, parts: Collection[str]) -> None:
        """Set the active parts of ``table``. With no parts, the table exists but is empty."""
        self._parts[table.name] = sorted(parts)

    def clear(self) -> None:
        """Truncate all tables."""
        self._parts = {name: [] for name in self._parts}

    def has_changed(self, table: TableSchema) -> bool:
        """Return whether ``table`` has unpublished changes."""
        return self.parts(table) != self._published.get(table.name, [])

    def publish(self) -> None:
        """Atomically commit all staged changes, making them visible to readers.

        Concurrent commits are preserved, so maintenance can run alongside a scanner.
        """
        version, latest_parts = self._newest_manifest()
        parts = self._combined_with(latest_parts)
        try:
            filesystem.create_text(
                self.spark, self._manifest_path(version + 1), json.dumps(parts)
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(self.location) from error
        self._move_to(version + 1, parts)

    def retrying(self, job: Callable[[], Result]) -> Result:
        """Run a ``job`` that publishes, retrying from the latest snapshot on a write conflict."""
        for _ in range(MAX_PUBLISH_ATTEMPTS - 1):
            try:
                return job()
            except ConcurrentPublishError:
                self.refresh()
        return job()

    def parts_in_use(self, grace: float = GRACE_SECONDS) -> set[str]:
        """Return the parts in any snapshot that was current within the last ``grace`` seconds."""
        cutoff = time.time() - grace
        version, manifest = self._newest_manifest()
        referenced_parts = set().union(*manifest.values())
        while version > 1 and self._published_at(version) > cutoff:
            version -= 1
            referenced_parts.update(*self._manifest(version).values())
        return referenced_parts

    def expire(self, grace: float = GRACE_SECONDS) -> None:
        """Delete parts written by this process and not referenced in the last ``grace`` seconds.

        Input data, in-progress writes and parts from other runs are never deleted.
        """
        owned_parts = _OWN_PARTS.get(self.location, {})
        # Copy before reading the manifests, so a part published in between is not a candidate.
        candidates = set(owned_parts)
        for part in candidates - self.parts_in_use(grace):
            if part_dir := owned_parts.pop(part, None):
                fs, resolved_path = filesystem.resolve_path(self.spark, part_dir)
                fs.delete(resolved_path, True)

    def _move_to(self, version: int, parts: dict[str, list[str]]) -> None:
        self.version, self._published, self._parts = version, parts, deepcopy(parts)
        if self._written:
            _OWN_PARTS.setdefault(self.location, {}).update(self._written)
            self._written = {}

    def _combined_with(
        self, latest_parts: dict[str, list[str]]
    ) -> dict[str, list[str]]:
        snapshots = (self._published, self._parts, latest_parts)
        return {
            name: _merge_part_lists(
                name, *(set(snapshot.get(name, ())) for snapshot in snapshots)
            )
            for name in {*self._parts, *latest_parts}
        }

    def _manifest(self, version: int) -> dict[str, list[str]]:
        return json.loads(
            filesystem.read_text(self.spark, self._manifest_path(version))
        )

    def _published_at(self, version: int) -> float:
        return filesystem.get_modification_time(
            self.spark, self._manifest_path(version)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/manifests/{version:010d}.json"

    def _newest_manifest(self) -> tuple[int, dict[str, list[str]]]:
        """Return the latest version and its manifest.

        Versions are contiguous from 1, so a binary search avoids a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return version, self._manifest(version) if version else {}


def _merge_part_lists(
    table_name: str, base: set[str], ours: set[str], theirs: set[str]
) -> list[str]:
    """Three-way merge two writers' changes to a table's ``base`` parts.

    One writer may append while the other rewrites older parts. Two appends or two rewrites
    conflict, because they could produce duplicate rows.
    """
    if ours != base and theirs != base and (ours > base) == (theirs > base):
        raise ConcurrentPublishError(table_name)
    return sorted((ours & theirs) | ((ours | theirs) - base))


def publish_table(location: str, table: TableSchema, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` at ``location`` with ``df``, publish it and read it back."""
    store = TableStore(df.sparkSession, location)
    store.replace(table, df)
    store.publish()
    return store.read(table)
