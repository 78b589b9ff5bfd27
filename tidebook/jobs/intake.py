"""Incrementally ingest decoded polls whose rows may span batches, arrive late or be duplicated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidebook.functions.numbers import any_null
from tidebook.operators.ingest import (
    ARRIVAL_ORDER,
    ORDER_KEY,
    REQUIRED_COLUMNS,
    to_storage_schema,
)
from tidebook.operators.keyset import KeySet
from tidebook.operators.repeats import BloomFilter, first_per_key, key_hashes
from tidebook.schemas import BIGINT, MARKER_KEY, RAW_ORDERS, RAW_POLLS, TableSchema
from tidebook.scratch import Scratch
from tidebook.session import run_concurrently
from tidebook.sources.store import TableStore


@dataclass(frozen=True)
class ChangedPolls:
    """The polls changed by a batch, with all data received for them so far.

    ``orders`` contains their deduplicated rows, cast to storage types. ``unclean`` identifies the
    invalid polls: those with a row that has no ID, or with a null required column after
    deduplication.
    """

    polls: KeySet
    markers: DataFrame
    orders: DataFrame
    unclean: KeySet


class IngestionState:
    """Ingestion state for the job ``name``, persisted in its store and published with its results.

    The first row for an ID overall is the first among the per-batch first rows. Only rows that
    survive deduplication therefore need to be stored, and redelivering earlier data has no effect.
    """

    def __init__(
        self, store: TableStore, name: str, rows_per_file: int | None = None
    ) -> None:
        self._store = store
        self._rows_per_file = rows_per_file
        self._winners = TableSchema(f"{name}_rows", RAW_ORDERS.types)
        self._markers = TableSchema(f"{name}_markers", RAW_POLLS.types)
        self._digests = TableSchema(
            f"{name}_digests", dict(poll_id=BIGINT, size=BIGINT, digest=BIGINT)
        )

    def take(
        self,
        raw_orders: DataFrame,
        markers: DataFrame | None = None,
        *,
        scratch: Scratch,
    ) -> ChangedPolls | None:
        """Ingest a batch without publishing it. Return the changed polls, or ``None`` if none.

        The result is readable only for the lifetime of ``scratch``.
        """
        store, raw_orders = self._store, raw_orders.to(self._winners.schema)
        if markers is None:
            markers = store.read_parts(self._markers, [])
        new_markers, new_digests = run_concurrently(
            store.spark,
            lambda: self._add_markers(markers),
            lambda: self._add_digests(raw_orders, scratch),
        )
        changed_ids = new_markers.select("poll_id")
        deduped_rows = self._stored_firsts(
            changed_ids.union(new_digests.select("poll_id")), scratch
        )
        row_counts_by_is_known = dict(
            new_digests.groupBy("is_known").sum("size").collect()
        )
        if row_counts_by_is_known.get(True):
            known_polls = KeySet(new_digests.filter("is_known"), "poll_id")
            deduped_rows, appended_rows = self._add_late_rows(
                known_polls.select(raw_orders), deduped_rows, scratch
            )
            changed_ids = changed_ids.union(appended_rows.select("poll_id"))
        if new_row_count := row_counts_by_is_known.get(False):
            new_polls = KeySet(new_digests.filter("NOT is_known"), "poll_id")
            first_rows = first_per_key(
                new_polls.select(raw_orders),
                ORDER_KEY,
                *ARRIVAL_ORDER,
                total=new_row_count,
            )
            deduped_rows = deduped_rows.union(self._append(first_rows))
            changed_ids = changed_ids.union(new_polls.keys)
        changed_polls = KeySet(changed_ids, "poll_id")
        if not changed_polls:
            store.refresh()
            return None
        deduped_rows = changed_polls.select(deduped_rows)
        return ChangedPolls(
            polls=changed_polls,
            markers=changed_polls.select(store.read(self._markers)),
            orders=to_storage_schema(deduped_rows.filter(col("id").isNotNull())),
            unclean=KeySet(deduped_rows.filter(any_null(REQUIRED_COLUMNS)), "poll_id"),
        )

    def _add_markers(self, markers: DataFrame) -> DataFrame:
        new_markers = markers.join(
            self._store.read(self._markers), MARKER_KEY, "left_anti"
        )
        self._store.append_log(self._markers, new_markers)
        return new_markers

    def _add_digests(self, raw_orders: DataFrame, scratch: Scratch) -> DataFrame:
        """Store and return each poll's digest, with its row count (``size``) and ``is_known`` flag.

        ``is_known`` marks polls seen in earlier batches. Polls whose size and digest match an
        earlier batch are excluded, so their rows are not read again.
        """
        existing_digests = self._store.read(self._digests)
        known_polls = existing_digests.select(
            "poll_id", lit(True).alias("is_known")
        ).distinct()
        new_digests = scratch.save(
            raw_orders.groupBy("poll_id")
            .agg(
                count("*").alias("size"), F.sum(F.hash(*ARRIVAL_ORDER)).alias("digest")
            )
            .subtract(existing_digests)
            .join(known_polls, "poll_id", "left")
            .fillna({"is_known": False})
        )
        self._store.append_log(self._digests, new_digests)
        return new_digests

    def _stored_firsts(self, polls: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the first row per order key stored by earlier batches for ``polls``."""
        stored_rows = self._store.read(self._winners)
        parts = self._store.parts(self._winners)
        if parts:
            stored_rows = KeySet(polls, "poll_id").select(stored_rows)
        if len(parts) > 1:
            stored_rows = first_per_key(
                stored_rows, ORDER_KEY, *ARRIVAL_ORDER, scratch=scratch
            )
        return stored_rows

    def _add_late_rows(
        self, incoming_rows: DataFrame, existing_rows: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Store the ``incoming_rows`` that have a new key or precede the existing row for their key.

        Returns the updated deduplicated rows and the newly appended rows. Only the late rows and
        their candidate duplicates are materialized, so the batch and the stored rows are each
        scanned once.
        """
        late_rows = scratch.save(incoming_rows).withColumn("is_new", lit(True))
        candidates, _ = BloomFilter(key_hashes(late_rows, ORDER_KEY)).split(
            existing_rows, ORDER_KEY
        )
        candidates = scratch.save(candidates).withColumn("is_new", lit(False))
        # The candidates set a subset of the late rows' Bloom filter bits, so both filters split the
        # existing rows identically. Use the candidates' smaller filter for all subsequent scans.
        _, unaffected_rows = BloomFilter(
            key_hashes(candidates, ORDER_KEY), scratch
        ).split(existing_rows, ORDER_KEY)
        first_rows = scratch.save(
            first_per_key(
                candidates.union(late_rows), ORDER_KEY, *ARRIVAL_ORDER, "is_new"
            )
        )
        return unaffected_rows.union(first_rows.drop("is_new")), self._append(
            first_rows.filter("is_new")
        )

    def _append(self, deduped_rows: DataFrame) -> DataFrame:
        part = self._store.append(self._winners, deduped_rows, self._rows_per_file)
        return self._store.read_parts(self._winners, [part]).drop("part")
