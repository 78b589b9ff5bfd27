"""Readers for input tables stored at ``<data_dir>/<table>.parquet``, as a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.schemas import FEED_PAGES, RAW_ORDERS, RAW_POLLS, TableSchema


def read_table(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_raw_polls(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the decoded polls and return ``(markers, orders)``."""
    return read_table(spark, data_dir, RAW_POLLS), read_table(
        spark, data_dir, RAW_ORDERS
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pages with at least one partition per core."""
    return repartition_to_cores(read_table(spark, data_dir, FEED_PAGES))


def repartition_to_cores(pages: DataFrame) -> DataFrame:
    """Repartition ``pages`` if it has fewer partitions than cores; otherwise avoid the shuffle.

    JSON compresses so well that parsing a few small files can be enough work for the whole cluster.
    """
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages
        if pages.rdd.getNumPartitions() >= num_cores
        else pages.repartition(num_cores)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream, oldest first, with its declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, so use a brace glob, which can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")
