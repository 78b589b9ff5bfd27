"""Parsing and validation of the per-environment region configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, shiftright, trim

from tidebook.functions.text import parse_integer
from tidebook.operators.skew import add_running_sums
from tidebook.schemas import BIGINT

_ENTRY_BLOCK_BITS = 16


def parse_region_config(config: DataFrame) -> DataFrame:
    """Return each entry's region id (null if invalid) and its position in its environment's list.

    ``usable`` is false for every entry of an environment that has an invalid entry: polling only
    the valid part of a mistyped list would leave a silent gap in the history.
    """
    region_id = parse_integer(trim("region_text"), BIGINT)
    entries = config.select(
        "entry_id",
        "environment",
        region_id.alias("region_id"),
        lit(1).alias("entries"),
        region_id.isNull().cast("int").alias("unreadable"),
    )
    entries_with_counts = add_running_sums(
        entries,
        group=["environment"],
        order=col("entry_id"),
        block=shiftright("entry_id", _ENTRY_BLOCK_BITS),
        amounts=["entries", "unreadable"],
    )
    return entries_with_counts.select(
        "entry_id",
        "environment",
        (col("cum_entries") - 1).cast("int").alias("region_ord"),
        "region_id",
        (col("total_unreadable") == 0).alias("usable"),
    )


def build_region_endpoints(config: DataFrame, url_template: str) -> DataFrame:
    """Return :func:`parse_region_config` with a ``start_href`` column.

    ``start_href`` is ``url_template`` with ``{}`` replaced by the region id.
    """
    if "{}" not in url_template:
        raise ValueError(f"No {{}} for the region id in {url_template!r}.")
    start_href = replace(lit(url_template), lit("{}"), col("region_id").cast("string"))
    return parse_region_config(config).select(
        "entry_id",
        "environment",
        "region_ord",
        "region_id",
        start_href.alias("start_href"),
        "usable",
    )


def get_regions_to_poll(
    config: DataFrame, environment: str, url_template: str
) -> DataFrame:
    """Return an environment's distinct regions with their list positions and start URLs.

    Raises ``ValueError`` if its region list is empty or has an invalid entry.
    """
    env_config = config.filter(col("environment") == environment)
    endpoints = build_region_endpoints(env_config, url_template)
    regions = (
        endpoints.filter("usable")
        .groupBy("region_id", "start_href")
        .agg(F.min("region_ord").alias("region_ord"))
    )
    if regions.isEmpty():
        raise ValueError(
            f"The region list of {environment!r} is empty or has an unreadable entry."
        )
    return regions
