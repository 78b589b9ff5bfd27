"""Defaults and setup helpers shared by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.schemas import MARKET_HISTORY, ORDER_BOOK, TableSchema
from tidebook.scratch import new_scratch_path
from tidebook.session import run_concurrently
from tidebook.sources.environment import Environment
from tidebook.sources.folder import read_table

ADDRESS_TEMPLATE = "https://feed.example/v2/market/{}/orders/all/"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark)


def read_report_inputs(
    spark: SparkSession, data_dir: str, environment: str | None, *tables: TableSchema
) -> list[DataFrame]:
    """Read the book or history tables from the input directory or a stored ``environment``.

    With an environment, ``data_dir`` is the directory that contains it, and all tables are read as
    of the same published poll.
    """
    if environment is None:
        return [read_table(spark, data_dir, table) for table in tables]
    stored_env = Environment(spark, data_dir, environment)
    if not stored_env.version:
        raise ValueError(f"There is no environment {environment!r} in {data_dir}.")
    readers = {
        ORDER_BOOK.name: stored_env.book,
        MARKET_HISTORY.name: stored_env.history,
    }
    return [readers[table.name]().select(table.columns) for table in tables]


def read_book(spark: SparkSession, data_dir: str, environment: str | None) -> DataFrame:
    return read_report_inputs(spark, data_dir, environment, ORDER_BOOK)[0]


def read_history(
    spark: SparkSession, data_dir: str, environment: str | None
) -> DataFrame:
    return read_report_inputs(spark, data_dir, environment, MARKET_HISTORY)[0]


def open_environment(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    name: str,
    *seed_tables: TableSchema,
) -> Environment:
    """Open an environment under ``output``, initializing ``seed_tables`` from ``data_dir``.

    Existing tables are left unchanged, so a job can safely be rerun.
    """
    environment = Environment(spark, resolve_output_dir(spark, output), name)
    loaders = {
        ORDER_BOOK.name: lambda: environment.load_book(
            read_table(spark, data_dir, ORDER_BOOK)
        ),
        MARKET_HISTORY.name: lambda: environment.append_history(
            read_table(spark, data_dir, MARKET_HISTORY)
        ),
    }
    missing_tables = [
        table.name for table in seed_tables if table.name not in environment.tables()
    ]
    if missing_tables:
        run_concurrently(spark, *(loaders[table_name] for table_name in missing_tables))
        environment.publish()
    return environment
