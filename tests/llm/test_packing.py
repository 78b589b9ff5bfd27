"""Tests for tokenization and both packers, using exact round trips against the tokenizer."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    create_docs_df,
)
from tests.support.compare import collect_records, values
from tidebook.llm.best_fit import best_fit_decreasing
from tidebook.llm.pattern_packing import (
    enumerate_patterns,
    fit_repeats,
    pack_by_patterns,
    plan_patterns,
)
from tidebook.llm.token_matrices import pack_token_matrices, write_token_matrices
from tidebook.llm.tokens import CachingEncoder, TokenizerConfig, tokenize_and_chunk

VOCABULARY_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def expected_pieces(rows, tokenizer_config, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_config.path)
    chunks = Counter()
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        ids.append(tokenizer_config.end_id)
        for start in range(0, len(ids), capacity):
            chunks[row["doc_id"], start, tuple(ids[start : start + capacity])] += 1
    return chunks


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within ``capacity``, and return their count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_caching_encoder_matches_tokenizer(file, by_word, monkeypatch):
    monkeypatch.setattr("tidebook.llm.tokens.CACHED_WORDS", 50)
    path = TokenizerConfig.named(file, 1).path
    rng = random.Random(0)
    parts = [*"aabJΣ1.,.!'s   \n\n\t\r  ́̌\x1c\x85é🙂", "'ll", "<|endoftext|>"]
    parts += [*"<|$-×÷", " Word", " ÀßÿµªÞ"]
    encoder = CachingEncoder(Path(path).read_text("utf-8"), by_word)
    tokenizer = Tokenizer.from_file(path)
    for batch_size in (400, 1, 400):
        texts = [
            "",
            *(
                "".join(rng.choices(parts, k=rng.randrange(40)))
                for _ in range(batch_size - 1)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 300)
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = defaultdict(int)
    for item in np.argsort(-lengths, kind="stable"):
        feasible_loads = [
            load for load in bin_loads.values() if load + lengths[item] <= capacity
        ]
        assert offsets[item] == bin_loads[bins[item]] == max(feasible_loads, default=0)
        bin_loads[bins[item]] += lengths[item]


@pytest.mark.parametrize("pad_id, id_bytes", [(7, 2), (70_000, 4)])
def test_written_matrices_preserve_all_token_ids(spark, output, pad_id, id_bytes):
    rows = [
        *make_edge_case_documents(),
        *make_documents(generate_text(n, 3 * n) for n in range(60)),
    ]
    tokenizer_config = TokenizerConfig.named("byte_bpe_50k.json", 50256)
    packed_df = pack_token_matrices(
        create_docs_df(spark, rows, clashing=True), tokenizer_config, 256, pad_id
    )
    sequences = collect_records(write_token_matrices(packed_df, output))
    actual_chunks = Counter()
    for row in sequences:
        assert row["id_bytes"] == id_bytes and row["cu_seqlens"][-1] == row["n_tokens"]
        ids, positions = (
            np.frombuffer(row[name], f"<u{id_bytes}").tolist()
            for name in ("input_ids", "position_ids")
        )
        segments, pad_length = list(pairwise(row["cu_seqlens"])), 256 - row["n_tokens"]
        assert ids[row["n_tokens"] :] == [pad_id] * pad_length
        expected_positions = [n for begin, end in segments for n in range(end - begin)]
        assert positions == expected_positions + [0] * pad_length
        for doc_id, start, (begin, end) in zip(
            row["doc_ids"], row["doc_starts"], segments
        ):
            actual_chunks[doc_id, start, tuple(ids[begin:end])] += 1

    assert actual_chunks == expected_pieces(rows, tokenizer_config, 256)
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    assert sum(row["n_tokens"] for row in sequences) > 0.98 * 256 * len(sequences)


def test_pattern_packing_preserves_all_chunks_of_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        *make_documents(generate_text(n, n % 70) for n in range(300)),
    ]
    tokenizer_config = TokenizerConfig.named("word_bpe_49k.json", 1)
    chunks_df = tokenize_and_chunk(
        create_docs_df(spark, rows, clashing=True), tokenizer_config, 200
    )
    packed_rows = collect_records(
        pack_by_patterns(chunks_df, 200, classes=64, pool_pieces=20)
    )

    actual_chunks = (
        (r["doc_id"], r["start"], tuple(np.frombuffer(r["ids"], "<u4")))
        for r in packed_rows
    )
    assert Counter(actual_chunks) == expected_pieces(rows, tokenizer_config, 200)
    assert all(row["start"] == 200 * row["piece"] for row in packed_rows)
    assert (
        validate_and_count_sequences(packed_rows, 200)
        < 1.03 * sum(row["length"] for row in packed_rows) / 200
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = (
        np.random.default_rng(0).lognormal(4.3, 0.9, 5_000).clip(1, 512).astype(int)
    )
    columns = {
        "length": lengths,
        "rank": np.arange(5_000),
        "size": lengths * 0,
        "offset": lengths,
    }
    chunks_df = spark.createDataFrame(pa.table(columns))
    first, second = (
        pack_by_patterns(chunks_df.repartition(n), 512, classes=256) for n in (2, 5)
    )

    assert (
        validate_and_count_sequences(collect_records(first), 512)
        < 1.01 * lengths.sum() / 512
    )
    assert values(first, *first.columns) == values(second, *first.columns)


def test_enumerated_patterns_are_unique_and_sum_to_capacity():
    sizes, multiplicities = enumerate_patterns(np.ones(7, bool), depth=3)
    patterns = sorted(
        tuple(np.repeat(row, counts)) for row, counts in zip(sizes, multiplicities)
    )
    assert patterns == [(2, 2, 2), (3, 2, 1), (3, 3), (4, 1, 1), (4, 2), (5, 1), (6,)]


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(1, 1_000, 40)).astype(
        float
    )
    sizes, multiplicities = enumerate_patterns(histogram > 0, depth=5)
    matrix = np.array(
        [np.bincount(row, counts, 41) for row, counts in zip(sizes, multiplicities)]
    )
    active, repeats = fit_repeats(sizes, multiplicities, histogram)
    gradient = matrix @ (histogram - repeats @ matrix[active])

    assert (
        repeats.min() >= 0
        and gradient.max() < 0.01
        and np.abs(gradient[active]).max() < 0.01
    )


def test_plan_fully_covers_histogram_built_from_exact_patterns():
    histogram = np.bincount([5, 3, 2] * 700 + [4, 4, 2] * 300 + [10] * 9, minlength=11)
    plan = {
        tuple(pattern.elements()): count
        for pattern, count in plan_patterns(histogram, 3)
    }
    assert sum(plan.values()) == 1_009


def test_empty_input_returns_no_sequences(spark):
    docs = create_docs_df(spark, [])
    tokenizer_config = TokenizerConfig.named(VOCABULARY_FILES[0], 1)
    assert pack_token_matrices(docs, tokenizer_config).isEmpty()
    assert pack_by_patterns(tokenize_and_chunk(docs, tokenizer_config)).isEmpty()


def test_rejects_out_of_range_chunk_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 4"):
        pack_by_patterns(spark.range(6).toDF("length"), 4)
