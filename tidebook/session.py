"""Helpers for building a Spark session and running independent actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every poll cycle compiles the same plans, and there are more than the default cache can hold.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# About two million stored orders, which a task can sort or aggregate in a few hundred MB.
SPLIT_BYTES = 32 << 20
# Parquet files can only be split at row group boundaries.
ROW_GROUP_BYTES = 16 << 20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Results do not depend on these settings, so every job also accepts a session built elsewhere.
    """
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tidebook").config(map=conf).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def small_splits(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap file scan partitions at about ``size`` bytes.

    Use this for steps that need far more time or memory than their compressed input size suggests.
    If the session already has a lower limit, it is left unchanged.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    original_value = spark.conf.get(conf_key)
    if java_utils.byteStringAsBytes(original_value) <= size:
        yield
        return
    spark.conf.set(conf_key, size)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
