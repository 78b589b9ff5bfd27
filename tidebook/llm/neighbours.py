"""Approximate maximum inner product search (MIPS) over sharded proximity graphs.

Vectors are hash-partitioned into shards by id, so clusters and duplicate vectors cannot cause skew.
Each shard has its own graph. Every block of queries is run against every shard, and the per-shard
results are merged by exact score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tidebook.llm.arrays import lengths_to_bounds, to_list_array, concat_ranges
from tidebook.llm.tasks import Columns, ddl_to_arrow_schema, map_groups
from tidebook.llm.vamana import (
    BATCH_SIZE,
    NUM_ENTRY_POINTS,
    VamanaGraph,
    normalize_vectors,
)
from tidebook.scratch import Scratch

NODES_SCHEMA = (
    "dimension int, shard int, node int, "
    "vec_ids array<long>, vector array<double>, edges array<int>"
)
MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index, materialized as a table with ``NODES_SCHEMA``.

    Identical vectors within a shard are deduplicated into one node that lists all their ids.
    """

    nodes: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam_width: int = 96,
        block_rows: int = 20_000,
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same columns as the indexed table and never match their own id. The score
        is the exact inner product in double precision, with ties broken by the smaller id. A query
        returns all candidates if there are fewer than ``k``, and none if its vector is invalid.
        If either side has duplicate ids, the highest score for each pair of ids is used.
        """
        valid_queries = _filter_valid_vectors(queries)
        num_blocks = max(1, -(-valid_queries.count() // block_rows))
        schema = ddl_to_arrow_schema(MATCHES_SCHEMA)

        def search_shard(nodes, query_block):
            if not len(nodes) or not len(query_block):
                return schema.empty_table()
            return pa.table(
                _search_shard(
                    nodes.sort_by("node"), query_block, k, max(beam_width, 2 * k)
                ),
                schema,
            )

        group_keys = ["dimension", "shard", "block"]
        valid_queries = valid_queries.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        candidates = (
            self.nodes.withColumn("block", _explode_partition_ids(num_blocks))
            .groupBy(*group_keys)
            .cogroup(valid_queries.groupBy(*group_keys))
            .applyInArrow(search_shard, MATCHES_SCHEMA)
        )
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(score_window)
        return (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )


def build_index(
    vectors: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> GraphIndex:
    """Index every valid ``embedding`` by its ``vec_id``, in shards of about ``shard_rows`` rows.

    Every query searches every shard, so larger shards make search cheaper at the cost of fewer,
    longer tasks. A vector is skipped if it is null or zero, has a null or non-finite component, or
    has a null id. Vectors are only compared with others of the same dimension. Duplicate rows are
    indexed once, and empty input produces an index that returns no matches.
    """

    def build_shard(shard: pa.Table) -> Columns:
        unique_vectors, row_to_node = np.unique(
            _to_matrix(shard), axis=0, return_inverse=True
        )
        tiebreaker = np.random.default_rng(0).permutation(len(unique_vectors))
        norms = np.linalg.norm(_scale_to_unit_ball(unique_vectors), axis=1).round(3)
        order = np.lexsort((tiebreaker, -norms))
        unique_vectors = unique_vectors[order]
        row_to_node = order.argsort()[row_to_node.ravel()]
        node_id_pairs = np.unique(
            np.column_stack([row_to_node, shard["vec_id"].to_numpy()]), axis=0
        )
        edges = VamanaGraph.build(
            _scale_to_unit_ball(unique_vectors), degree, beam_width, alpha
        ).edges
        num_nodes, dimension = unique_vectors.shape
        return (
            np.full(num_nodes, dimension),
            np.full(num_nodes, shard["shard"][0].as_py()),
            np.arange(num_nodes),
            to_list_array(
                node_id_pairs[:, 1], lengths_to_bounds(np.bincount(node_id_pairs[:, 0]))
            ),
            to_list_array(unique_vectors.ravel(), np.arange(num_nodes + 1) * dimension),
            to_list_array(
                edges[edges >= 0], lengths_to_bounds((edges >= 0).sum(axis=1))
            ),
        )

    num_shards = max(1, -(-vectors.count() // shard_rows))
    sharded = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", _hash_partition_id(num_shards))
        .repartitionById(num_shards, "shard")
    )
    nodes = map_groups(sharded, ["dimension", "shard"], build_shard, NODES_SCHEMA)
    return GraphIndex(Scratch(vectors.sparkSession).save(nodes), num_shards)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists(vector, lambda x: x != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    return (scaled / np.linalg.norm(scaled, axis=1).max()).astype(np.float32)


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> list[np.ndarray]:
    """Beam-search one shard and return the top ``k`` ids per query as ``MATCHES_SCHEMA`` columns."""
    vectors = _to_matrix(nodes)
    queries = _to_matrix(query_block)
    query_ids = query_block["vec_id"].to_numpy()
    adjacency_lists = nodes["edges"].combine_chunks()
    id_lists = nodes["vec_ids"].combine_chunks()
    degrees = adjacency_lists.value_lengths().to_numpy()
    id_counts = id_lists.value_lengths().to_numpy()
    edges = np.full((len(nodes), max(1, degrees.max())), -1, np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = (
        adjacency_lists.flatten().to_numpy()
    )
    graph = VamanaGraph(_scale_to_unit_ball(vectors), edges)
    ids = id_lists.flatten().to_numpy()
    id_offsets = lengths_to_bounds(id_counts)
    unit_queries = normalize_vectors(
        queries / np.abs(queries).max(axis=1, keepdims=True)
    ).astype(np.float32)
    # If the whole shard fits in the beam, use every node as an entry point.
    num_entry_points = beam_width if len(nodes) <= beam_width else NUM_ENTRY_POINTS
    matches = []
    for start in range(0, len(queries), BATCH_SIZE):
        candidates = graph.search(
            unit_queries[start : start + BATCH_SIZE], beam_width, num_entry_points
        )[0]
        query_idx, node_idx = (
            start + np.nonzero(candidates >= 0)[0],
            candidates[candidates >= 0],
        )
        # Sum in a fixed order so that identical vectors get exactly the same score in every shard.
        score = sum(
            query_col[query_idx] * vector_col[node_idx]
            for query_col, vector_col in zip(queries.T, vectors.T)
        )
        # Only a node's smallest ids can reach the top k. Take k + 1, as one may be the query's own.
        num_ids = np.minimum(id_counts[node_idx], k + 1)
        vec_id = ids[concat_ranges(id_offsets[node_idx], num_ids)]
        matches.append(
            _top_k_per_query(
                query_ids[query_idx.repeat(num_ids)], vec_id, score.repeat(num_ids), k
            )
        )
    return [np.concatenate(column) for column in zip(*matches)]


def _top_k_per_query(
    query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int
) -> Columns:
    """Return the ``k`` highest-scoring distinct ids per query, excluding self-matches."""
    order = np.lexsort((-score, vec_id, query_id))
    is_first_occurrence = np.append(
        True, (np.diff(query_id[order]) != 0) | (np.diff(vec_id[order]) != 0)
    )
    order = order[is_first_occurrence & (query_id != vec_id)[order]]
    order = order[np.lexsort((-score[order], query_id[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order]) < k
    ]
    return query_id[order], vec_id[order], score[order]
