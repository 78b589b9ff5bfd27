"""Table store that soft-deletes whole polls with tombstones, without rewriting other rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidebook.operators.keyset import KeySet
from tidebook.operators.skew import lookup_join
from tidebook.schemas import BIGINT, STRING, TableSchema
from tidebook.sources.store import ConcurrentPublishError, TableStore

_TOMBSTONE_SUFFIX = "_withdrawn"


def get_tombstone_table(table: TableSchema) -> TableSchema:
    """Return the tombstone schema for ``table``, which records the polls deleted from each part."""
    return TableSchema(
        table.name + _TOMBSTONE_SUFFIX, dict(rows_part=STRING, poll_id=BIGINT)
    )


class PollStore(TableStore):
    def withdraw(self, table: TableSchema, poll_keys: KeySet) -> None:
        """Soft-delete the given polls' existing rows in ``table``. Later appends stay visible."""
        matched_rows = poll_keys.select(self.read_parts(table, self.parts(table)))
        if not matched_rows.isEmpty():
            tombstones = matched_rows.select(
                col("part").alias("rows_part"), "poll_id"
            ).distinct()
            self.append_log(get_tombstone_table(table), tombstones)

    def read_parts(self, table: TableSchema, parts: Collection[str]) -> DataFrame:
        df = super().read_parts(table, parts)
        if not self.parts(get_tombstone_table(table)):
            return df
        tombstones = self.read(get_tombstone_table(table)).withColumnRenamed(
            "rows_part", "part"
        )
        return lookup_join(
            df, tombstones, tombstones.columns, df.columns, "left_anti"
        ).select(df.columns)

    def _combined_with(self, theirs: dict[str, list[str]]) -> dict[str, list[str]]:
        """Merge concurrent changes, raising if a rewrite could restore soft-deleted rows."""
        base = self._published
        for manifest, other_manifest in ((self._parts, theirs), (theirs, self._parts)):
            for name, base_parts in base.items():
                tombstones_changed = manifest.get(
                    name + _TOMBSTONE_SUFFIX, []
                ) != base.get(name + _TOMBSTONE_SUFFIX, [])
                if tombstones_changed and not set(base_parts) <= set(
                    other_manifest[name]
                ):
                    raise ConcurrentPublishError(name)
        return super()._combined_with(theirs)
