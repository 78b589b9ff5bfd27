"""Streaming views: stream results materialized in a table that can be queried at any time."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from tidebook.functions.clock import POLL_INTERVAL
from tidebook.operators.keyset import KeySet
from tidebook.operators.skew import first_rows, lookup_join
from tidebook.schemas import BIGINT, STRING, TableSchema
from tidebook.sources.store import TableStore
from tidebook.streaming.runner import start_foreach_batch

MERGE_EVERY = 16

# Index mapping each period of a period view to the parts holding its input rows and its results.
PERIODS = TableSchema("periods", dict(period=BIGINT, rows=STRING, results=STRING))


class StreamingView(ABC):
    """A table ``name`` maintained from the ``updates`` stream. Late rows are never dropped."""

    name: str
    updates: DataFrame

    def start(
        self, location: str, interval: float | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query that maintains the view at ``location``, resuming from its checkpoint."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            store = self._open(location)
            self._absorb(store, batch_df)
            store.publish()
            store.expire()

        return start_foreach_batch(
            self.updates, process_batch, f"{location}/{self.name}/progress", interval
        )

    def catch_up(self, location: str) -> DataFrame:
        """Process all available data, stop, and return the view."""
        self.start(location, interval=None).awaitTermination()
        return self.read(location)

    @abstractmethod
    def read(self, location: str) -> DataFrame:
        """Read the view as of the last batch published at ``location``."""

    @abstractmethod
    def _absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Write a micro-batch's changes. Must be idempotent, since batches can be replayed."""

    def _open(self, location: str) -> TableStore:
        return TableStore(self.updates.sparkSession, f"{location}/{self.name}")


@dataclass(frozen=True)
class KeyedAggregateView(StreamingView):
    """A view of the streaming aggregate ``updates``, with one row and fixed-size state per ``key``.

    Each batch appends only its changed rows, and reads select the latest row per key. ``present``
    optionally transforms the stored rows on read.
    """

    name: str
    key: Sequence[str]
    updates: DataFrame
    present: Callable[[DataFrame], DataFrame] | None = None

    def read(self, location: str) -> DataFrame:
        store = self._open(location)
        latest_df = self._newest_rows(store, store.parts(self._table))
        return self.present(latest_df) if self.present else latest_df

    @property
    def _table(self) -> TableSchema:
        return _infer_table("rows", self.updates)

    def _absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        """Append a batch, compacting every ``MERGE_EVERY`` similarly sized parts into one."""
        store.append(self._table, batch_df)
        count = store.version + 1
        while count % MERGE_EVERY == 0:
            parts = store.parts(self._table)
            compacted_part = store.append(
                self._table, self._newest_rows(store, parts[-MERGE_EVERY:])
            )
            store.keep_only(self._table, [*parts[:-MERGE_EVERY], compacted_part])
            count //= MERGE_EVERY

    def _newest_rows(self, store: TableStore, parts: list[str]) -> DataFrame:
        df = store.read_parts(self._table, parts)
        if len(parts) > 1:
            df = first_rows(df, self.key, desc("part"))
        return df.drop("part")


@dataclass(frozen=True)
class PeriodRecomputeView(StreamingView):
    """A view that recomputes a whole ``period``, a column of ``updates``, to handle late rows.

    The stream is stateless. Input rows are stored in a table, and each batch reads and rewrites
    only the affected periods: ``distinct`` deduplicates their rows, and ``compute`` produces their
    results. ``present`` optionally combines results across periods on read.
    """

    name: str
    updates: DataFrame
    distinct: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] | None = None

    def read(self, location: str) -> DataFrame:
        store = self._open(location)
        results_table = self._tables(store)[1]
        results_df = _read_current_rows(store, results_table, store.read(PERIODS)).drop(
            "period"
        )
        return self.present(results_df) if self.present else results_df

    def _tables(self, store: TableStore) -> tuple[TableSchema, TableSchema]:
        rows_table = _infer_table("rows", self.updates)
        return rows_table, _infer_table(
            "results", self.compute(store.read_parts(rows_table, []).drop("part"))
        )

    def _absorb(self, store: TableStore, batch_df: DataFrame) -> None:
        (rows_table, results_table), index_df = self._tables(store), store.read(PERIODS)
        affected_periods = KeySet(batch_df, "period")
        merged_df = self.distinct(
            batch_df.unionByName(
                _read_current_rows(store, rows_table, affected_periods.select(index_df))
            )
        )
        rows_part = store.append(rows_table, merged_df.sortWithinPartitions("period"))
        stored_df = store.read_parts(rows_table, [rows_part]).drop("part")
        results_part = store.append(results_table, self.compute(stored_df))
        index_updates_df = stored_df.select(
            "period", lit(rows_part), lit(results_part)
        ).distinct()
        store.replace(
            PERIODS, affected_periods.exclude(index_df).union(index_updates_df)
        )
        for table in (rows_table, results_table):
            store.keep_only(table, _get_referenced_parts(store.read(PERIODS), table))


def _infer_table(name: str, df: DataFrame) -> TableSchema:
    return TableSchema(name, {field.name: field.dataType for field in df.schema})


def _get_referenced_parts(index_df: DataFrame, table: TableSchema) -> list[str]:
    return [part for (part,) in index_df.select(table.name).distinct().collect()]


def _read_current_rows(
    store: TableStore, table: TableSchema, index_df: DataFrame
) -> DataFrame:
    """Read the rows for the periods in ``index_df``, scanning only the parts it references."""
    period_parts_df = index_df.select("period", col(table.name).alias("part"))
    df = KeySet(index_df, "period").select(
        store.read_parts(table, _get_referenced_parts(index_df, table))
    )
    return lookup_join(
        df, period_parts_df, period_parts_df.columns, table.columns
    ).select(table.columns)
