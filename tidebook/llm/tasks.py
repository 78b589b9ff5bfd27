"""Helpers for running Arrow batch functions in Spark tasks, and shared column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    from_json,
    get,
    length,
    lit,
    regexp_count,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidebook.llm.arrays import run_starts
from tidebook.scratch import Scratch

SLICE_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[Any]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch space for a multi-step job, deleting shuffle files as each step is saved.

    Spark would otherwise keep them until a later garbage collection, and the job would need enough
    disk space for all of its steps at once.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held at once, both off-heap and in the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = (
        ddl_to_arrow_schema(schema)
        if isinstance(schema, str)
        else to_arrow_schema(schema)
    )

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(_copy_function_name(wrapper, func), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices that each contain about ``slice_bytes`` of ``text``.

    Task memory then scales with the slice size or the longest text, not with the partition size.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(func, slice_batches_by_text_size(batches, slice_bytes))

    return map_batches(df, _copy_function_name(wrapper, func), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``. The caller must bound the group size."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def wrapper(group):
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(_copy_function_name(wrapper, func), schema)


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of whole rows, based on the byte size of ``text``.

    For batches from :func:`pack_row_struct`, ``text`` is extracted from the ``row`` struct so that
    it does not have to be serialized twice.
    """
    for batch in batches:
        if "text" not in batch.schema.names:
            batch = batch.append_column("text", batch["row"].field("text"))
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        starts = run_starts(np.cumsum(sizes, dtype=np.int64) // slice_bytes).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _copy_function_name(wrapper: Callable, func: Callable) -> Callable:
    """Copy the name of ``func`` to ``wrapper`` so that query plans show the wrapped function."""
    wrapper.__name__ = func.__name__
    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def array_literal(values: Sequence[Any], element_type: str = "long") -> Column:
    """Build an array literal from JSON, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(
    key: Column, sorted_values: Sequence[Any], element_type: str = "long"
) -> Column:
    """Count the ``sorted_values`` (ascending) that are less than ``key``, using binary search."""
    values = array_literal(sorted_values, element_type)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(get(values, count + step - 1) < key, count + step).otherwise(count)

    return aggregate(array_literal(steps, "int"), lit(0), advance)


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are always held out."""
    return coalesce(
        crc32(col(id_col).cast("string").cast("binary")) % 4 == 2, lit(True)
    )


def pack_row_struct(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


def unpack_row_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing ``text`` and recomputing ``n_chars`` if present."""
    docs = df.select(col("row").withField("text", text).alias("row")).select("row.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
