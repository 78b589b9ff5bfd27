"""Tests for graph-based maximum inner product search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from tests.support.compare import values
from tidebook.llm.neighbours import build_index
from tidebook.llm.vamana import VamanaGraph


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@pytest.mark.parametrize("length_spread", [0, 0.5])
def test_recall_with_dense_cluster_and_duplicate_vectors(spark, length_spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6_000, 48))
    vectors[::7] = vectors[0] + rng.normal(size=vectors[::7].shape) / 20
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(0, length_spread, (len(vectors), 1))
    vectors[::3] = vectors[1]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, shard_rows=3_000)
    result = index.search(embeddings_df.filter("vec_id % 20 = 0"))
    neighbours = values(result, "query_id", "rank", "vec_id", "score")

    assert values(index.nodes.select(explode("vec_ids")), "col") == list(range(6_000))
    hits = 0
    for i, query_id in enumerate(range(0, 6_000, 20)):
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-exact_scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        query_ids, ranks, ids, scores = zip(*neighbours[20 * i : 20 * i + 20])
        assert set(query_ids) == {query_id} and ranks == tuple(range(1, 21))
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(
            ids, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        hits += len(set(exact_ids) & set(ids))
    assert hits / len(neighbours) >= 0.95


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (2, [2, -1]),
        (4, [-3, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    conflicting_cols = dict.fromkeys(
        ["shard", "vector", "score", "dimension"], lit("theirs")
    )
    embeddings_df = embeddings(spark, rows).withColumns(conflicting_cols)
    result = build_index(embeddings_df, shard_rows=5).search(embeddings_df)

    assert values(result.filter("query_id NOT IN (2, 3, 4)"), *result.columns) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -3.0),
    ]


def test_empty_index_returns_no_results(spark):
    assert (
        build_index(embeddings(spark, []))
        .search(embeddings(spark, [(1, [1.0])]))
        .isEmpty()
    )


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_longer_edges():
    angles = np.radians([10, 20, 80, -30, 0])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    for alpha, expected in ((1, {0, 3}), (1.2, {0, 2, 3})):
        assert set(VamanaGraph.build(points, 4, 8, alpha).edges[-1]) - {-1} == expected
