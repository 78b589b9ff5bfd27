"""Resolve page chains: the pages reached by following ``next`` links from a region's start URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    struct,
    transform,
    try_element_at,
    when,
)

from tidebook.operators.pages import decode_pages
from tidebook.operators.skew import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    split_by_group_size,
)
from tidebook.schemas import MARKER_KEY, PAGE_KEY
from tidebook.scratch import Scratch
from tidebook.session import run_concurrently

MAX_PAGES_PER_MAP = 500


def resolve_page_chains(
    markers: DataFrame,
    page_metadata: DataFrame,
    scratch: Scratch,
    max_map_size: int = MAX_PAGES_PER_MAP,
) -> DataFrame:
    """Return one row per URL visited for a marker, with zero-based ``page_no`` and ``item_count``.

    ``chain_status`` records how the chain ended: 'complete', 'missing_page', 'bad_page',
    'bad_link' or 'cycle'. The last URL is included even if it has no matching page.

    Traversal needs only ``page_metadata``. Regions with at most ``max_map_size`` pages in a poll
    are traversed in a single step; larger ones use iterative joins, with no limit on chain length.
    """
    terminal_status = (
        when(col("status") != "ok", "bad_page")
        .when(col("link") == "last", "complete")
        .when(col("link") == "broken", "bad_link")
        .otherwise("cycle")
    )
    links = scratch.save(
        page_metadata.select(
            *PAGE_KEY, "next_href", "item_count", terminal_status.alias("ending")
        )
    )
    start_urls = markers.select(*MARKER_KEY, "start_href")
    small_groups, large_groups = split_by_group_size(
        links, MARKER_KEY, max_map_size, scratch
    )
    if large_groups is None:
        return _traverse_in_map(start_urls, small_groups)
    large_keys = large_groups.select(*MARKER_KEY).distinct()
    small_chains = _traverse_in_map(
        start_urls.join(large_keys, MARKER_KEY, "left_anti"), small_groups
    )
    large_chains = _traverse_by_pointer_jumping(
        start_urls.join(large_keys, MARKER_KEY, "left_semi"), large_groups, scratch
    )
    return small_chains.unionByName(large_chains)


def get_broken_chains(chains: DataFrame) -> DataFrame:
    """Return one row per incomplete chain, with the URL where traversal stopped."""
    return (
        chains.filter(col("chain_status") != "complete")
        .groupBy(*MARKER_KEY, "chain_status")
        .agg(max_by("href", "page_no").alias("href"))
    )


def join_pages_to_positions(positions: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicate ``pages`` and inner join them to their chain ``positions``."""
    # The deduplication and the join share one shuffle. The merge hint stops Spark from broadcasting
    # the page bodies, whose on-disk size is a poor estimate of their in-memory size.
    return pages.dropDuplicates(PAGE_KEY).join(positions.hint("merge"), PAGE_KEY)


def fetch_items(
    markers: DataFrame, pages: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`resolve_page_chains` result and its typed items with their arrival order.

    Each item is assigned to the region it was fetched for, regardless of the region in its payload.
    """
    chains, positions, items, _ = resolve_page_positions(markers, pages, scratch)
    return chains, join_items_to_positions(items, positions)


def resolve_page_positions(
    markers: DataFrame, pages: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the markers' chains, the position of each ``page_id``, and all items and page sizes."""
    page_metadata, items, page_sizes = decode_pages(pages, scratch)
    chains = scratch.save(resolve_page_chains(markers, page_metadata, scratch))
    regions = markers.select(*MARKER_KEY, "region_ord")
    positions = lookup_join(
        chains.join(page_metadata, PAGE_KEY), regions, MARKER_KEY, ["page_no"]
    )
    return (
        chains,
        scratch.save(positions.select("page_id", "region_ord", "page_no")),
        items,
        page_sizes,
    )


def join_items_to_positions(items: DataFrame, positions: DataFrame) -> DataFrame:
    """Inner join ``items`` to the chain ``positions`` of their pages."""
    return items.join(broadcast_if_small(positions), "page_id").drop("page_id")


def get_unmatched_pages(page_sizes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``page_id`` of non-empty pages with no position (duplicate or unreachable)."""
    non_empty_pages = page_sizes.filter(col("item_count") > 0).select("page_id")
    return non_empty_pages.join(positions, "page_id", "left_anti")


def _traverse_in_map(start_urls: DataFrame, links: DataFrame) -> DataFrame:
    """Collect each chain's links into a map and traverse it. The caller must bound the map size."""
    entry = struct("href", struct("next_href", "item_count", "ending"))
    link_maps = links.groupBy(*MARKER_KEY).agg(
        map_from_entries(collect_list(entry)).alias("links")
    )

    def get_link(href: Column) -> Column:
        return try_element_at(col("links"), href)

    def extend_path(path: Column, _: Column) -> Column:
        next_href = get_link(element_at(path, -1))["next_href"]
        is_unvisited = ~array_contains(path, next_href)
        return when(is_unvisited, concat(path, array(next_href))).otherwise(path)

    initial_path = array("start_href")
    terminal_status = get_link(element_at("path", -1))["ending"]
    return (
        start_urls.join(link_maps, MARKER_KEY, "left")
        .withColumn(
            "path",
            coalesce(
                aggregate(map_keys("links"), initial_path, extend_path), initial_path
            ),
        )
        .select(
            *MARKER_KEY,
            coalesce(terminal_status, lit("missing_page")).alias("chain_status"),
            transform(
                "path",
                lambda href, index: struct(
                    index.alias("page_no"),
                    href.alias("href"),
                    get_link(href)["item_count"].alias("item_count"),
                ),
            ).alias("visits"),
        )
        .select(*MARKER_KEY, inline("visits"), "chain_status")
    )


def _traverse_by_pointer_jumping(
    start_urls: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Traverse chains by pointer jumping, in log2(n) distributed iterations for n pages.

    Before each iteration, ``visited`` holds the first ``stride`` URLs of every chain and ``jumps``
    maps each URL to the one ``stride`` links ahead.
    """
    visited = start_urls.withColumnRenamed("start_href", "href").withColumn(
        "page_no", lit(0)
    )
    jumps = links.select(*PAGE_KEY, col("next_href").alias("target")).dropna()
    stride = 1
    while not visited.filter(col("page_no") == stride - 1).isEmpty():
        visited, jumps = _double_stride(visited, jumps, stride, scratch)
        stride *= 2

    visited_links = visited.join(links, PAGE_KEY, "left")
    terminal_status = coalesce(max_by("ending", "page_no"), lit("missing_page"))
    chain_statuses = visited_links.groupBy(*MARKER_KEY).agg(
        terminal_status.alias("chain_status")
    )
    visits = visited_links.select(*PAGE_KEY, "page_no", "item_count")
    return salted_join(visits, chain_statuses, MARKER_KEY, spread_by=["page_no"])


def _double_stride(
    visited: DataFrame, jumps: DataFrame, stride: int, scratch: Scratch
) -> list[DataFrame]:
    """Return ``visited`` and ``jumps`` for twice the stride. Cycles keep each URL's first visit."""
    reached = visited.join(jumps, PAGE_KEY).select(
        *MARKER_KEY,
        col("target").alias("href"),
        (col("page_no") + stride).alias("page_no"),
    )
    next_visited = (
        visited.unionByName(reached)
        .groupBy(*PAGE_KEY)
        .agg(F.min("page_no").alias("page_no"))
    )
    next_jumps = (
        jumps.withColumnRenamed("target", "via")
        .join(jumps.withColumnRenamed("href", "via"), [*MARKER_KEY, "via"])
        .drop("via")
    )
    return run_concurrently(
        visited.sparkSession,
        lambda: scratch.save(next_visited),
        lambda: scratch.save(next_jumps),
    )
