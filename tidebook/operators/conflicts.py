"""Detect key conflicts so order ids stay unique in the book when polls replace only some regions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    size,
    sort_array,
)

from tidebook.operators.keyset import KeySet
from tidebook.operators.skew import lookup_join, salted_join
from tidebook.schemas import MARKER_KEY
from tidebook.scratch import Scratch


def find_key_conflicts(
    orders: DataFrame, markers: DataFrame, book: DataFrame
) -> DataFrame:
    """Find polled orders whose id exists in the book in a region their poll does not list.

    ``orders`` must be deduplicated. Each poll is checked independently against the current book.
    """
    marker_keys = markers.select(*MARKER_KEY)
    polled_orders = lookup_join(
        orders, marker_keys, MARKER_KEY, spread_by=["id"]
    ).select(
        "poll_id", col("id").cast("string"), col("region_id").alias("new_region_id")
    )
    return (
        polled_orders.join(book.select("id", "region_id"), "id")
        .filter(col("region_id") != col("new_region_id"))
        .join(marker_keys, MARKER_KEY, "left_anti")
        .select(
            "poll_id", "id", "new_region_id", col("region_id").alias("stored_region_id")
        )
    )


def find_conflict_candidates(
    orders: DataFrame,
    markers: DataFrame,
    book: DataFrame,
    poll_count: int,
    scratch: Scratch,
) -> DataFrame:
    """Find all potential key conflicts when ``poll_count`` polls are applied sequentially.

    Each row describes ids that appear in a given region and in at least one other:

    * ``in_book``: whether the book has the ids in that region before the batch;
    * ``listing``: the polls that list the region; ``holding``: those that write the ids to it;
    * ``claiming``: the polls that contain the ids but do not list the region.

    Ids in ``orders`` are unique per poll, so the poll count bounds every group and array size.
    """
    poll_ids = collect_list("poll_id")
    polls_by_region = markers.groupBy("region_id").agg(
        sort_array(poll_ids).alias("listing")
    )
    # Stored orders cannot cause a conflict if every poll replaces their region.
    replaced_regions = KeySet(
        polls_by_region.filter(size("listing") == poll_count), "region_id"
    )
    id_regions = orders.select("id", *MARKER_KEY).unionByName(
        replaced_regions.exclude(book.select("id", "region_id")),
        allowMissingColumns=True,
    )
    is_multi_region = (F.min("region_id") < F.max("region_id")).alias("moves")
    multi_region_ids = scratch.save(
        id_regions.groupBy("id").agg(is_multi_region).filter("moves")
    )
    polls_by_id_region = (
        id_regions.join(multi_region_ids, "id", "left_semi")
        .withColumn("bringing", sort_array(poll_ids.over(Window.partitionBy("id"))))
        .groupBy("id", "region_id", "bringing")
        .agg(
            bool_or(col("poll_id").isNull()).alias("in_book"),
            sort_array(poll_ids).alias("holding"),
        )
    )
    return scratch.save(
        salted_join(
            polls_by_id_region,
            polls_by_region,
            ["region_id"],
            spread_by=["id"],
            how="left",
        )
        .withColumn("listing", coalesce("listing", array()))
        .withColumn("claiming", array_except("bringing", "listing"))
        .filter(size("claiming") > 0)
        .select("in_book", "listing", "holding", "claiming")
        .distinct()
    )


def find_conflicting_polls(
    candidates: DataFrame, valid_poll_ids: Collection[int]
) -> set[int]:
    """Return the polls with a key conflict, given the ``valid_poll_ids`` that pass other checks.

    A poll's conflicts depend on which earlier polls were accepted, so each iteration evaluates all
    polls against the previous result. This finalizes at least one more poll, earliest first, so the
    only fixed point matches applying the polls sequentially. It usually takes two iterations.
    """
    conflicting_ids: set[int] = set()
    while True:
        next_conflicting_ids = _find_conflicts_given_accepted(
            candidates, set(valid_poll_ids) - conflicting_ids
        )
        if next_conflicting_ids == conflicting_ids:
            return next_conflicting_ids
        conflicting_ids = next_conflicting_ids


def _find_conflicts_given_accepted(
    candidates: DataFrame, accepted_ids: set[int]
) -> set[int]:
    def has_conflict(poll_id: Column) -> Column:
        earlier_polls = F.filter(
            "listing",
            lambda other_id: (other_id < poll_id) & other_id.isin(sorted(accepted_ids)),
        )
        return coalesce(
            array_contains("holding", array_max(earlier_polls)), col("in_book")
        )

    rejected_polls = candidates.select(
        explode(F.filter("claiming", has_conflict)).alias("poll_id")
    )
    return {row.poll_id for row in rejected_polls.distinct().collect()}
