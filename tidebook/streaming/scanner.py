"""The continuous scanner, which runs the poll cycle on each incoming poll."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidebook.functions.clock import POLL_INTERVAL
from tidebook.jobs.cycle import POLLS_PER_PASS, apply_polls
from tidebook.jobs.vacuum import run_maintenance
from tidebook.operators.keyset import KeySet
from tidebook.schemas import BIGINT, FEED_PAGES, FEED_POLLS, STRING, TableSchema
from tidebook.scratch import Scratch
from tidebook.sources.environment import Environment
from tidebook.sources.folder import repartition_to_cores, stream_table
from tidebook.sources.landing_zone import LandingZone
from tidebook.sources.store import TableStore
from tidebook.streaming.runner import start_foreach_batch

PAGE_FILES = TableSchema("page_files", dict(poll_id=BIGINT, file=STRING))


def start_directory_scan(
    environment: Environment,
    data_dir: str,
    poll_interval: float | None = POLL_INTERVAL,
    files_per_batch: int | None = None,
    first_pass: int = POLLS_PER_PASS,
) -> StreamingQuery:
    """Apply polls as their markers arrive in ``data_dir``, which also contains their pages.

    A poll's markers must arrive together and after its pages. Each batch reads only the page files
    for its own polls. With ``poll_interval=None``, the scanner stops once it has caught up.
    Each batch starts by validating ``first_pass`` polls together; see :func:`apply_polls`.
    """
    spark = environment.spark

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(spark) as scratch:
            markers_df = scratch.save(batch_df)
            page_index = TableStore(spark, f"{environment.location}/page_index")
            _process_poll_batch(
                environment.reopened(),
                markers_df,
                read_poll_pages(markers_df, data_dir, page_index),
                first_pass,
            )

    stream_df = stream_table(spark, data_dir, FEED_POLLS, files_per_batch)
    return start_foreach_batch(
        stream_df,
        process_batch,
        f"{environment.location}/progress/folder",
        poll_interval,
    )


def start_landing_zone_scan(
    environment: Environment,
    zone: LandingZone,
    poll_interval: float | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Apply polls as they land in ``zone``. Each batch reads only the files for its own polls."""

    def process_batch(receipts_df: DataFrame, _: int) -> None:
        _process_poll_batch(environment.reopened(), *zone.polls(receipts_df))

    stream_df = zone.receipt_stream(POLLS_PER_PASS)
    return start_foreach_batch(
        stream_df,
        process_batch,
        f"{environment.location}/progress/landing",
        poll_interval,
    )


def read_poll_pages(
    markers_df: DataFrame, data_dir: str, page_index: TableStore
) -> DataFrame:
    """Read only the files containing pages of the given polls. Each new file is indexed once."""
    spark = page_index.spark

    def update_index(batch_df: DataFrame, _: int) -> None:
        page_index.append_log(PAGE_FILES, batch_df.distinct())
        page_index.publish()
        page_index.expire()

    new_pages_df = stream_table(spark, data_dir, FEED_PAGES)
    page_files_df = new_pages_df.select(
        "poll_id", col("_metadata.file_path").alias("file")
    )
    start_foreach_batch(
        page_files_df, update_index, f"{page_index.location}/progress", None
    ).awaitTermination()
    matched_df = (
        KeySet(markers_df, "poll_id")
        .select(page_index.read(PAGE_FILES))
        .select("file")
        .distinct()
    )
    # Escape special characters, because the reader treats paths as glob patterns.
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(row.file))
        for row in matched_df.collect()
    ]
    return repartition_to_cores(spark.read.schema(FEED_PAGES.schema).parquet(*paths))


def _process_poll_batch(
    environment: Environment,
    markers_df: DataFrame,
    pages_df: DataFrame,
    first_pass: int = POLLS_PER_PASS,
) -> None:
    apply_polls(environment, markers_df, pages_df, first_pass=first_pass)
    run_maintenance(environment)
