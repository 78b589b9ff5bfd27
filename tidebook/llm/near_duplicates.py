"""Near-duplicate detection with HyperMinHash.

1. Compute a sketch of every text. Documents with identical shingle sets are linked immediately,
   and only the one with the smallest id continues to the next step.
2. Split the registers into LSH bands. Buckets with the same smallest id (the *pivot*) are merged
   into one *candidate group*, so a pair that shares many bands is compared only a few times.
3. Split candidate groups into blocks of bounded size. Within a block, documents that are not yet
   connected are compared by sketch and, if the estimate is high enough, by exact Jaccard similarity.
4. In groups with multiple blocks, compare the documents still outside the largest component against
   every block. Bucket sizes are therefore never capped, and candidate pairs are never materialized.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tidebook.llm.arrays import lengths_to_bounds, to_list_array, concat_ranges
from tidebook.llm.components import connected_components
from tidebook.llm.hyperminhash import (
    BUCKETS,
    compute_band_keys,
    estimate_jaccard,
    registers,
    rows_per_band,
    compute_shingle_sets,
)
from tidebook.llm.tasks import (
    Columns,
    map_groups,
    map_texts,
    pack_row_struct,
    workspace,
)
from tidebook.operators.skew import skew_aware_join, broadcast_if_small, first_rows
from tidebook.scratch import Scratch

# Size of a sketch, measured in shingles. Counted as per-document overhead when sizing blocks.
SKETCH_WEIGHT = BUCKETS // 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings for near-duplicate detection.

    Two documents match if their shingles of ``words`` words have a Jaccard similarity of at least
    ``percent`` percent. Banding and estimation each have a false negative rate of about
    ``miss_rate`` at the threshold, and a much lower one for more similar pairs. Each task compares
    blocks of about ``block_shingles`` shingles, which affects memory usage but not the result.
    """

    words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    block_shingles: int = 250_000

    def least_estimates(self) -> np.ndarray:
        """Return the minimum estimate for an exact comparison, by set size up to ``BUCKETS``.

        The margin allows one register on top of the sampling error, as small sets fill only a few.
        """
        threshold = self.percent / 100
        std_error = math.sqrt(threshold * (1 - threshold) / BUCKETS)
        register_margin = 1 / np.maximum(np.arange(BUCKETS + 1), 1)
        return (
            threshold
            + NormalDist().inv_cdf(self.miss_rate) * std_error
            - register_margin
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each component is identified by its smallest id, which is the document kept. Texts that are null
    or have no words never match. Rows that share an id count as one document. Rows with a null id
    are kept and have no component. Texts are never truncated, and empty input gives an empty result.
    """
    result_scratch = Scratch(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession) as scratch:
        banded = scratch.save(_compute_lsh_bands(texts, config))
        duplicate_edges, representatives = _split_exact_duplicates(banded, scratch)
        components = _find_components(
            texts, representatives, duplicate_edges, config, scratch
        )
        return result_scratch.save(
            _with_component_id(banded, components).select(
                "doc_id",
                "n_shingles",
                "component_id",
                col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, deduplicated by id.

    Of the rows that share an id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    flagged = find_near_duplicates(docs, config).filter(col("doc_id").isNotNull())
    duplicate_ids = Scratch(docs.sparkSession).save(
        flagged.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    rows = pack_row_struct(docs, "doc_id")
    deduplicated = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            first_rows(repeated_rows, ["doc_id"], "row.text", to_json("row"))
        )
    return deduplicated.select("row.*")


def _compute_lsh_bands(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_size = config.words
    band_size = rows_per_band(config.percent / 100, config.miss_rate)

    def compute_batch_bands(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], shingle_size)
        band_keys = compute_band_keys(registers(shingle_sets), band_size)
        return (
            batch["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            to_list_array(
                band_keys.ravel(), np.arange(len(shingle_sets) + 1) * band_keys.shape[1]
            ),
        )

    schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
    return map_texts(texts, compute_batch_bands, schema)


def _compute_sketches(texts: DataFrame, shingle_size: int) -> DataFrame:
    def compute_batch_sketches(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], shingle_size)
        bounds = lengths_to_bounds([len(shingles) for shingles in shingle_sets])
        return (
            batch["doc_id"],
            [sketch.tobytes() for sketch in registers(shingle_sets)],
            to_list_array(np.concatenate(shingle_sets).view(np.int64), bounds),
        )

    return map_texts(
        texts,
        compute_batch_sketches,
        "doc_id long, registers binary, shingles array<long>",
    )


def _split_exact_duplicates(
    banded: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to their representatives, and the representatives' rows.

    The representative of a shingle set is its document with the smallest id.
    """
    doc_id, min_id = col("doc_id"), col("first")
    valid_docs = banded.filter(doc_id.isNotNull() & (col("n_shingles") > 0))
    duplicate_groups = scratch.save(
        valid_docs.groupBy("set_digest")
        .agg(F.min(doc_id).alias("first"), F.max(doc_id).alias("last"))
        .filter(min_id < col("last"))
    )
    joined = skew_aware_join(
        valid_docs, duplicate_groups, ["set_digest"], ["doc_id"], "left"
    )
    duplicate_edges = joined.filter(min_id < doc_id).select(
        doc_id.alias("node"), min_id.alias("other")
    )
    return duplicate_edges, joined.filter(coalesce(min_id, doc_id) == doc_id)


def _find_components(
    texts: DataFrame,
    representatives: DataFrame,
    duplicate_edges: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    members = _build_candidate_groups(representatives, scratch)
    sketches = scratch.save(
        _compute_sketches(_filter_to_members(texts, members), config.words)
    )
    large_groups = scratch.save(
        members.groupBy("pivot")
        .agg(ceil(F.sum("weight") / config.block_shingles).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    members = skew_aware_join(members, large_groups, ["pivot"], ["doc_id"], "left")
    edges = _find_edges_in_tiles(_build_intra_block_tiles(members), sketches, config)
    components = connected_components(edges.union(duplicate_edges), scratch)
    if large_groups.isEmpty():
        return components
    large_group_members = scratch.save(
        _with_component_id(members.filter(col("blocks").isNotNull()), components)
    )
    sketches = scratch.save(_filter_to_members(sketches, large_group_members))
    large_group_members = scratch.save(
        _prune_unmatchable_members(large_group_members, sketches, config.percent)
    )
    tiles = _build_cross_block_tiles(
        large_group_members, config.block_shingles, scratch
    )
    new_edges = scratch.save(_find_edges_in_tiles(tiles, sketches, config))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges), scratch)
    )


def _build_candidate_groups(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row for each document and ``pivot`` that share an LSH bucket."""
    doc_buckets = representatives.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = scratch.save(
        doc_buckets.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("pivot"),
            F.max("doc_id").alias("last"),
            count("*").alias("n"),
        )
        .filter(col("pivot") < col("last"))
    )
    # Most shared buckets hold just their min and max ids, so only larger ones need to be joined back.
    min_max_members = shared_buckets.select(
        "pivot", explode(array("pivot", "last")).alias("doc_id")
    )
    large_bucket_members = skew_aware_join(
        doc_buckets, shared_buckets.filter(col("n") > 2), ["bucket"], ["doc_id"]
    )
    members = min_max_members.union(
        large_bucket_members.select(min_max_members.columns)
    ).distinct()
    weights = representatives.select(
        "doc_id", (col("n_shingles") + SKETCH_WEIGHT).alias("weight")
    )
    return scratch.save(members.join(weights.distinct(), "doc_id"))


def _filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = broadcast_if_small(components.toDF("doc_id", "component_id"))
    joined = df.join(component_lookup, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), num_blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to connect near-duplicates across blocks."""
    num_blocks = coalesce("blocks", lit(1))
    is_pivot = col("doc_id") == col("pivot")
    tile_ids = when(is_pivot, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_block_id(num_blocks))
    )
    return members.select(
        "pivot",
        explode(tile_ids).alias("tile"),
        "doc_id",
        col("doc_id").alias("component_id"),
    )


def _prune_unmatchable_members(
    members: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    """Drop members with too many unique shingles to reach the threshold with any other member.

    This never loses a match, and it empties large buckets whose documents only share a passage.
    """
    unique_shingle_counts = (
        sketches.withColumn("size", F.size("shingles"))
        .select("doc_id", "size", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter(col("n") == 1)
        .groupBy("doc_id", (col("size") + SKETCH_WEIGHT).alias("weight"), "size")
        .count()
    )
    size = col("size").cast("long")
    unmatchable = unique_shingle_counts.filter(
        100 * (size - col("count")) < percent * size
    )
    return members.join(unmatchable, ["doc_id", "weight"], "left_anti")


def _build_cross_block_tiles(
    members: DataFrame, block_shingles: int, scratch: Scratch
) -> DataFrame:
    """Build one tile per pair of blocks where at least one is outside the largest component."""
    weight = col("weight")
    num_outside_blocks = col("stray_blocks")
    num_main_blocks = col("main_blocks")
    block_counts = scratch.save(
        members.groupBy("pivot", "component_id")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("pivot")
        .agg(
            max_by("component_id", struct(weight, "component_id")).alias("main"),
            ceil(F.max(weight) / block_shingles).alias("main_blocks"),
            ceil((F.sum(weight) - F.max(weight)) / block_shingles).alias(
                "stray_blocks"
            ),
        )
        .filter(num_outside_blocks > 0)
    )
    is_outside_main = col("component_id") != col("main")
    block_id = when(is_outside_main, _block_id(num_outside_blocks)).otherwise(
        num_outside_blocks + _block_id(num_main_blocks)
    )
    paired_block_ids = sequence(
        lit(0),
        when(is_outside_main, num_outside_blocks + num_main_blocks).otherwise(
            num_outside_blocks
        )
        - 1,
    )
    tile_id = least(block_id, "partner") * (
        num_outside_blocks + num_main_blocks
    ) + greatest(block_id, "partner")
    return (
        skew_aware_join(members, block_counts, ["pivot"], ["doc_id"])
        .withColumn("partner", explode(paired_block_ids))
        .select("pivot", tile_id.alias("tile"), "doc_id", "component_id")
    )


def _find_edges_in_tiles(
    tiles: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between matching components in each tile, at most one per document in the tile."""
    percent = config.percent
    min_estimates = config.least_estimates()

    def find_tile_edges(tile: pa.Table) -> Columns:
        old_labels = tile["component_id"].to_numpy()
        flat_registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), "<u2")
        shingle_sets = tile["shingles"].combine_chunks()
        new_labels = _merge_similar_components(
            old_labels,
            flat_registers.reshape(-1, BUCKETS),
            shingle_sets,
            percent,
            min_estimates,
        )
        return old_labels[new_labels < old_labels], new_labels[new_labels < old_labels]

    tiles_with_sketches = sketches.join(tiles, "doc_id")
    return map_groups(
        tiles_with_sketches, ["pivot", "tile"], find_tile_edges, "node long, other long"
    )


def _merge_similar_components(
    initial_labels: np.ndarray,
    sketches: np.ndarray,
    shingle_sets: pa.ListArray,
    percent: int,
    min_estimates: np.ndarray,
) -> np.ndarray:
    """Merge the components of similar documents and return each document's new component label."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    bounds = lengths_to_bounds(sizes)
    encoded = shingle_sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    in_row_set = np.zeros(len(encoded.dictionary), bool)
    labels = initial_labels.copy()
    for row in range(len(labels) - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        if not len(candidates):
            break
        estimates = estimate_jaccard(
            sketches[row], sizes[row], sketches[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= min_estimates[min(sizes[row], BUCKETS)]]
        if not len(candidates):
            continue
        row_codes = codes[bounds[row] : bounds[row + 1]]
        in_row_set[row_codes] = True
        hits = in_row_set[codes[concat_ranges(bounds[candidates], sizes[candidates])]]
        in_row_set[row_codes] = False
        intersection = np.add.reduceat(
            hits, lengths_to_bounds(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * intersection
            >= percent * (sizes[row] + sizes[candidates] - intersection)
        ]
        if len(matches):
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
