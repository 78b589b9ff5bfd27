"""Fetch a poll's pages from the live feed or from previously captured data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from tidebook.operators.chains import join_pages_to_positions, resolve_page_chains
from tidebook.operators.keyset import KeySet
from tidebook.operators.pages import validate_pages
from tidebook.schemas import FEED_PAGES, INT, STRING, TableSchema
from tidebook.scratch import Scratch
from tidebook.sources.crawler import Crawler

FETCHED_PAGES = TableSchema(
    FEED_PAGES.name, dict(FEED_PAGES.types, page_no=INT, failure=STRING)
)


class Feed(Protocol):
    def fetch(self, markers: DataFrame, scratch: Scratch) -> DataFrame:
        """Return one ``FETCHED_PAGES`` row per page reachable from each marker's ``start_href``."""


@dataclass(frozen=True)
class CapturedFeed:
    """A feed backed by a table of captured pages, used to replay past polls."""

    pages: DataFrame

    def fetch(self, markers: DataFrame, scratch: Scratch) -> DataFrame:
        pages = KeySet(markers, "poll_id").select(self.pages)
        chains = resolve_page_chains(markers, validate_pages(pages), scratch)
        return join_pages_to_positions(chains, pages).withColumn(
            "failure", lit(None).cast(STRING)
        )


@dataclass(frozen=True)
class LiveFeed:
    """A feed that fetches pages over the network on the executors.

    Each page's URL comes from the previous page, so pages within a region are fetched sequentially.
    Regions are fetched in parallel, ``connections`` at a time (one per core by default). Tasks
    yield each page as it arrives and never buffer a whole region in memory.
    """

    crawler: Crawler = Crawler()
    connections: int | None = None

    def fetch(self, markers: DataFrame, scratch: Scratch) -> DataFrame:
        crawler = self.crawler
        arrow_schema = to_arrow_schema(FETCHED_PAGES.schema)

        def fetch_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for marker in batch.to_pylist():
                    for page in crawler.follow(marker["start_href"]):
                        yield pa.RecordBatch.from_pylist(
                            [{**marker, **page}], arrow_schema
                        )

        num_partitions = (
            self.connections or markers.sparkSession.sparkContext.defaultParallelism
        )
        return markers.repartition(num_partitions).mapInArrow(
            fetch_chains, FETCHED_PAGES.schema
        )
