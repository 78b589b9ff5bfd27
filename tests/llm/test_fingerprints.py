"""Tests for similarity digests and digest-based text comparison."""

import math
from base64 import b64encode
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import substring

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    create_docs_df,
)
from tests.support.compare import values
from tidebook.llm import digest, fingerprints


def compute_digest(text):
    return digest.compute_digests(pa.array([text], pa.string()))[0]


def text_similarity(left, right):
    return digest.likeness(compute_digest(left), compute_digest(right))


def test_sliding_entropy_matches_per_window_computation():
    data = (generate_text(0, 80) + "-" * 40 + "".join(map(chr, range(200)))).encode()
    window_counts = (
        Counter(data[start : start + 32]).values() for start in range(len(data) - 31)
    )
    expected = [
        -200 * sum(n / 32 * math.log2(n / 32) for n in counts)
        for counts in window_counts
    ]
    actual = digest.window_entropies(np.frombuffer(data, np.uint8))
    assert actual == pytest.approx(expected, abs=1.01)


def test_long_text_digest_spans_multiple_filters_and_is_independent_of_step_size(
    monkeypatch,
):
    text = generate_text("long", 5_000)
    baseline = compute_digest(text)
    monkeypatch.setattr(digest, "WINDOWS_PER_STEP", 101)
    assert (
        compute_digest(text) == baseline
        and len(baseline) >= 5 * digest.FILTER_BITS // 8
    )


@pytest.mark.parametrize("words", [200, 5_000])
def test_similarity_approximates_shared_fraction(words):
    text = generate_text("one", words)
    other_text = generate_text("other", words)
    for fraction in (0, 0.25, 0.5, 0.75):
        prefix_length = int(len(text) * fraction)
        modified = text[:prefix_length] + other_text[prefix_length:]
        assert (
            text_similarity(text, modified)
            == text_similarity(modified, text)
            == pytest.approx(fraction, abs=0.12)
        )
    assert (
        text_similarity(text, text) == 1
        and text_similarity(text, f"moved on {text}") > 0.9
    )


def test_short_and_empty_texts():
    assert compute_digest(None) == compute_digest("") == b""
    assert (
        text_similarity("", ""),
        text_similarity("", "a"),
        text_similarity("a", "a"),
    ) == (1, 0, 1)
    assert all(
        text_similarity("a" * length, "b" * length) < 0.3
        for length in (1, 8, 32, 33, 64, 500)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        make_documents(["alone " * 30]),
        [
            *make_edge_case_documents(),
            *make_documents(generate_text(n, n) for n in range(50)),
        ],
    ],
    ids=["none", "one", "odd"],
)
def test_compares_text_with_other_columns_in_same_row(spark, rows):
    expected = []
    for row in rows:
        text, other_texts = row["text"], [
            row["text"] and row["text"][:150],
            row["source"],
        ]
        encoded_digests = (
            b64encode(compute_digest(value)).decode() for value in (text, *other_texts)
        )
        expected.append(
            (
                row["doc_id"],
                *encoded_digests,
                *(text_similarity(text, other) for other in other_texts),
            )
        )

    docs = create_docs_df(spark, rows, clashing=True).withColumn(
        "older", substring("text", 1, 150)
    )
    result = fingerprints.compare_texts(docs, ["older", "source"])
    added_cols = [
        "fingerprint",
        "older_fingerprint",
        "source_fingerprint",
        "near_older",
        "near_source",
    ]
    assert sorted(result.columns) == sorted({*docs.columns, *added_cols})
    assert Counter(
        map(tuple, result.select("doc_id", *added_cols).collect())
    ) == Counter(expected)


def test_stored_fingerprint_similarity_matches_text_similarity(spark):
    docs = create_docs_df(spark, make_edge_case_documents()).withColumn(
        "older", substring("text", 1, 150)
    )
    result = fingerprints.compare_texts(docs, ["older"]).withColumn(
        "again",
        fingerprints.fingerprint_similarity(
            "fingerprint", fingerprints.fingerprint("older")
        ),
    )
    assert all(
        expected == actual for expected, actual in values(result, "near_older", "again")
    )


def test_compare_texts_plan_has_one_udf_call_and_no_shuffle(spark, small_dir, capsys):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    fingerprints.compare_texts(docs, ["lang", "source"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("compare_digests(") == 1 and "Exchange" not in plan
