"""Tests for the predefined corpus queries, run on the sample tables."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, collect_records, values
from tidebook.llm import queries, queries_sql


@pytest.fixture(scope="module")
def texts(small_dir):
    documents = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    return documents["text"].to_pylist()


@pytest.mark.parametrize("name", ["near_duplicates", "repeat_removal"])
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(getattr(queries_sql, name.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(
        collect_records(getattr(queries, name)(spark, small_dir)), expected
    )


def test_byte_shards_report_size_and_checksum_per_document(spark, small_dir, texts):
    actual = values(queries.byte_shards(spark, small_dir), "size", "text_crc32")
    assert actual == sorted(
        (len(data) + 1, zlib.crc32(data)) for data in map(str.encode, texts)
    )


def test_fingerprints_match_for_identical_texts_and_rarely_collide(
    spark, small_dir, texts
):
    rows = values(
        queries.document_fingerprints(spark, small_dir), "doc_id", "fingerprint"
    )
    fingerprints = [fingerprint for _, fingerprint in rows]
    assert len(set(zip(texts, fingerprints, strict=True))) == len(set(texts))
    assert len(set(fingerprints)) >= 0.98 * len(set(texts))
