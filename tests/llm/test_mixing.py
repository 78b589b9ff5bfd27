"""Tests for source mixing: per-source targets, sampled word counts and even interleaving."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    create_docs_df,
    split_words,
)
from tests.support.compare import collect_records, values
from tidebook.llm.mixing import assign_cyclic_weights, mix_sources

# Document count per source, listed in the order in which weights are assigned.
SOURCE_DOC_COUNTS = {"Z": 60, "a": 1, "b": 12, "é": 25, "🙂": 4, None: 30}
ROWS = [
    make_document(
        100 * source_index + n,
        generate_text(100 * source_index + n, 5 + n % 40),
        source=source,
    )
    for source_index, (source, count) in enumerate(SOURCE_DOC_COUNTS.items())
    for n in range(count)
]


def compute_expected_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}, {}
    while True:
        words_per_weight = (sizes.total() - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


@pytest.fixture(scope="module")
def mix(spark):
    docs = create_docs_df(spark, ROWS)
    return mix_sources(docs, assign_cyclic_weights(docs), block_words=8)


def test_each_source_meets_its_capped_target(mix):
    targets = compute_expected_targets(ROWS)
    sampled_words = Counter()
    usage = collect_records(mix.usage())
    for row in usage:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]

    assert len(usage) == len(ROWS) and targets["a"] == 15
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_have_equal_size_and_sources_are_evenly_interleaved(mix):
    words_by_slot = defaultdict(int)
    source_by_slot = {}
    for slot, offset, words, source in values(
        mix.segments, "slot", "offset", "words", "source"
    ):
        assert (
            offset == words_by_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        words_by_slot[slot] += words
    last_slots = {source: slot for slot, source in source_by_slot.items()}.values()
    assert all(
        words == 8 for slot, words in words_by_slot.items() if slot not in last_slots
    )

    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for count, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - count * totals[name] / len(words_by_slot)) < 4
            for name in totals
        )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(spark, mix, capsys):
    docs = create_docs_df(spark, ROWS[::-1]).repartition(5)
    rerun_df = mix_sources(docs, assign_cyclic_weights(docs), block_words=8).segments
    rerun_df.explain()

    assert values(rerun_df, *rerun_df.columns) == values(
        mix.segments, *rerun_df.columns
    )
    assert not any(map(capsys.readouterr().out.count, ("Python", "Pandas", "Arrow")))


def test_apply_emits_edge_case_rows_once_per_use(spark):
    rows = make_edge_case_documents()
    docs = create_docs_df(spark, rows, clashing=True)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs)).apply(docs)
    sampled_words = Counter()
    for row in collect_records(mixed_df):
        input_texts = [
            input_row["text"]
            for input_row in rows
            if input_row["doc_id"] == row["doc_id"]
        ]
        assert any(text.startswith(row["text"]) for text in input_texts)
        assert row["n_chars"] == len(row["text"])
        sampled_words[row["source"]] += len(split_words(row["text"]))

    assert mixed_df.columns == docs.columns
    assert sampled_words == {
        source: round(target)
        for source, target in compute_expected_targets(rows).items()
    }


def test_unweighted_and_empty_sources_are_not_sampled(spark):
    rows = [
        make_document(1, "a b"),
        make_document(2, "c " * 9, source="x"),
        make_document(3, "", source="void"),
    ]
    weights = spark.createDataFrame(
        [("web", 1), ("void", 5)], "source string, weight int"
    )
    usage = mix_sources(create_docs_df(spark, rows), weights).usage()
    assert values(usage, "doc_id", "target", "taken") == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = create_docs_df(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs)).usage().isEmpty()


def test_many_sources_are_weighted_and_capped_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = [None, *(f"site-{i}" for i in range(200))]
    rows = [
        make_document(n, "a " * int(1.04**n), source=source)
        for n, source in enumerate(sources)
    ]
    docs = create_docs_df(spark, rows)
    usage = collect_records(
        mix_sources(docs, assign_cyclic_weights(docs), block_words=16).usage()
    )

    assert {row["source"]: row["target"] for row in usage} == pytest.approx(
        compute_expected_targets(rows)
    )
    assert all(abs(row["taken"] - row["target"]) <= 0.5 for row in usage)
