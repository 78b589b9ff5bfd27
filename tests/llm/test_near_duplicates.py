"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    replace_random_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    create_docs_df,
    split_words,
)
from tests.support.compare import values
from tidebook.llm import hyperminhash
from tidebook.llm.components import connected_components
from tidebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tidebook.scratch import Scratch

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if label == high else label for node, label in roots.items()}
    return roots


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingle_set), roots[n], roots[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def make_mixed_corpus():
    base = generate_text("base", 150)
    passage = generate_text("passage", 70)
    texts = [replace_random_words(base, seed, 1 + seed % 6) for seed in range(90)]
    texts += [f"{passage} {generate_text(seed, 2 + seed % 40)}" for seed in range(60)]
    edit_chain = [generate_text("drift", 100)]
    for seed in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    # Boundary cases: 80 of 100 shared shingles meets the threshold, while 79 does not.
    for name, prefix_length in (("linked", 83), ("apart", 82)):
        words = [f"{name}{n}" for n in range(103)]
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    texts += [
        *edit_chain,
        *[base.upper()] * 20,
        "a b",
        "A\tb ",
        "a b c",
        "É",
        "é",
        "",
        None,
        " ",
        "",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block_shingles, broadcast_rows", [(250_000, 250_000), (1_000, 0)]
)
def test_components_match_brute_force(
    spark, monkeypatch, block_shingles, broadcast_rows
):
    monkeypatch.setattr("tidebook.operators.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("tidebook.operators.skew.HEAVY_ROWS", 10)
    texts = make_mixed_corpus()
    config = SimilarityConfig(words=4, block_shingles=block_shingles)
    result = find_near_duplicates(create_docs_df(spark, make_documents(texts)), config)
    assert values(result, *result.columns) == brute_force_near_duplicates(texts, 4)


def test_detects_short_near_duplicates_despite_bucket_collisions(spark):
    words = np.array([f"w{i}" for i in range(1_000)])
    buckets = hyperminhash.registers(
        hyperminhash.compute_shingle_sets(pa.array(words), 1)
    ).argmax(axis=1)
    in_largest_bucket = buckets == np.bincount(buckets).argmax()
    selected_words = [*words[in_largest_bucket][:3], *words[~in_largest_bucket][:2]]
    docs = create_docs_df(
        spark, make_documents([" ".join(selected_words[:4]), " ".join(selected_words)])
    )
    assert values(
        find_near_duplicates(docs, SimilarityConfig(words=1)), "component_id"
    ) == [0, 0]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = create_docs_df(spark, make_edge_case_documents(), clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, -(2**63), *range(1001, 1010)]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).isEmpty()


def test_connected_components_maps_chain_and_hub_nodes_to_min_id(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 140)), (7, 7)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(edges, "node long, other long")
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        values(connected_components(edges_df, Scratch(spark)), "node", "other")
        == expected
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b00_1_1010000001_1 << 42
    (sketch,) = hyperminhash.registers(
        [np.array([min_hash, min_hash | 1 << 55], np.uint64)]
    )
    assert np.flatnonzero(sketch).tolist() == [3]
    assert divmod(int(sketch[3]), 1024) == (2 + 1, 0b1010000001)


@pytest.mark.parametrize("words, shared", [(40, 30), (5_000, 4_000), (5_000, 0)])
def test_jaccard_estimate_is_close_to_exact_value(words, shared):
    texts = [
        " ".join(map(str, range(start, start + words))) for start in (0, words - shared)
    ]
    left, right = hyperminhash.registers(
        hyperminhash.compute_shingle_sets(pa.array(texts), 1)
    )
    (estimate,) = hyperminhash.estimate_jaccard(
        left, words, right[None], np.array([words])
    )
    assert estimate == pytest.approx(shared / (2 * words - shared), abs=0.08)


def test_expected_collisions_match_observed_for_unrelated_sets():
    rng = np.random.default_rng(0)
    hash_sets = [
        np.sort(rng.integers(2**64, size=2_000, dtype=np.uint64)) for _ in range(400)
    ]
    sketches = hyperminhash.registers(hash_sets)
    observed = np.mean(
        [
            ((left == right) & (left > 0)).sum()
            for left, right in combinations(sketches, 2)
        ]
    )
    (expected,) = hyperminhash.expected_collisions(2_000, np.array([2_000]))
    assert observed == pytest.approx(expected, rel=0.1)
