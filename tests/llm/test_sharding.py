"""Tests for splitting documents into shards of near-equal byte size."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    create_docs_df,
)
from tests.support.compare import collect_records
from tidebook.llm.sharding import shard_by_bytes, write_shards


def validate_and_get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the bytes per shard."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_shard_sizes_are_balanced_when_a_third_of_rows_are_duplicates(spark, settings):
    settings({"spark.sql.shuffle.partitions": "15"})
    texts = [
        generate_text(n if n % 3 else 0, 1 + n % 30 if n % 3 else 20) + "é"
        for n in range(6_000)
    ]
    sizes = validate_and_get_shard_sizes(
        collect_records(
            shard_by_bytes(
                create_docs_df(spark, make_documents(texts)), 5, tolerance=0.002
            )
        )
    )

    assert sizes.total() == sum(len(text) + 2 for text in texts)
    assert all(
        abs(sizes[shard] / (sizes.total() / 5) - 1) <= 0.004 for shard in range(5)
    )


def test_documents_are_shuffled_once_and_written_in_slot_order(
    spark, small_dir, output, capsys
):
    sharded_df = shard_by_bytes(spark.read.parquet(f"{small_dir}/documents.parquet"), 3)
    sharded_df.explain()
    write_shards(sharded_df, output)

    assert capsys.readouterr().out.count("Exchange") == 1
    for shard in range(3):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_assigns_a_slot_to_every_edge_case_row(spark):
    rows = make_edge_case_documents()
    sharded_rows = collect_records(
        shard_by_bytes(create_docs_df(spark, rows, clashing=True), 16)
    )

    assert set(validate_and_get_shard_sizes(sharded_rows)) <= set(range(16))
    assert Counter(row["doc_id"] for row in sharded_rows) == Counter(
        row["doc_id"] for row in rows
    )
    assert {
        row[name] for row in sharded_rows for name in ("key", "range", "row", "a.b")
    } == {"theirs"}


def test_empty_input_produces_no_shards(spark):
    assert shard_by_bytes(create_docs_df(spark, [])).isEmpty()
