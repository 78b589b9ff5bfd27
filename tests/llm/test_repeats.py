"""Tests for repeated substring removal and grouping, checked against a brute-force scan."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    replace_random_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    create_docs_df,
)
from tests.support.compare import collect_records, values
from tidebook.llm.arrays import flatten_utf8
from tidebook.llm.repeats import (
    cut_fragments,
    find_repeats,
    remove_repeats,
    strip_repeats_from_text,
)
from tidebook.llm.suffix_array import find_maximal_repeats, iter_lcp_intervals
from tidebook.scratch import Scratch


def brute_force_remove_repeats(texts, min_length):
    """Yield the retained bytes and the removed byte spans of each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            dict(start=match.start(), end=match.end())
            for match in re.finditer(b"\1+", removed_mask)
        ]
        yield bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        ), spans


def collect_kept_and_removed(df):
    return [
        (row["kept"], row["removed"]) for row in collect_records(df.orderBy("doc_id"))
    ]


@pytest.mark.parametrize("max_fragments", [2000, 2])
def test_matches_brute_force_on_shared_passages_duplicates_and_periodic_text(
    spark, max_fragments
):
    base = generate_text("base", 200)
    passage = generate_text("passage", 60)
    texts = [replace_random_words(base, seed, seed % 7) for seed in range(30)]
    texts += [
        f"{generate_text(n, n)}<{passage[n : 90 + 2 * n]}>{generate_text(-n - 99, 9)}"
        for n in range(40)
    ]
    at_min = generate_text("exact", 40)[:100]
    below_min = generate_text("short", 40)[:99]
    texts += [
        at_min,
        f"[{at_min}]",
        below_min,
        below_min,
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        "é" * 300,
        None,
    ]
    random.Random(0).shuffle(texts)
    texts += [base[:60], base[60:120]]
    result = remove_repeats(
        create_docs_df(spark, make_documents(texts)), 100, max_fragments
    )
    assert collect_kept_and_removed(result) == list(
        brute_force_remove_repeats(texts, 100)
    )


def test_matches_brute_force_on_overlapping_repeats_in_binary_alphabet(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    result = remove_repeats(
        create_docs_df(spark, make_documents(texts)), 13, max_fragments=150
    )
    assert collect_kept_and_removed(result) == list(
        brute_force_remove_repeats(texts, 13)
    )


def test_strips_only_later_occurrences_from_edge_case_rows(spark):
    rows = make_edge_case_documents()
    docs = create_docs_df(spark, rows, clashing=True)
    result = strip_repeats_from_text(docs)
    repeat_unit = rows[7]["text"][: len(rows[7]["text"]) // 4]
    changed_texts = {2**63 - 1: "", 1006: repeat_unit}
    expected = [
        (row["doc_id"], changed_texts.get(row["doc_id"], row["text"])) for row in rows
    ]

    assert result.columns == docs.columns
    actual = collect_records(result)
    assert sorted(map(repr, expected)) == sorted(
        repr((r["doc_id"], r["text"])) for r in actual
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in actual if row["text"] is not None
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(create_docs_df(spark, [])).isEmpty()


def collect_repeat_groups(spark, texts):
    """Return a mapping from each repeated substring to its sorted occurrences."""
    scratch = Scratch(spark)
    groups = defaultdict(list)
    groups_df = find_repeats(
        create_docs_df(spark, make_documents(texts)), scratch
    ).groups(scratch)
    for doc_id, start, length, is_first in values(
        groups_df, "doc_id", "start", "length", "is_first"
    ):
        groups[texts[doc_id][start : start + length]].append((doc_id, start, is_first))
    return groups


def test_long_passage_forms_single_maximal_group(spark):
    passage = generate_text("passage", 300)
    texts = [f"a{passage}b", f"ac{passage}d{passage}", passage]
    occurrences = [
        (0, 1, True),
        (1, 2, False),
        (1, 3 + len(passage), False),
        (2, 0, False),
    ]
    assert collect_repeat_groups(spark, texts) == {passage: occurrences}


def test_nested_groups_list_all_occurrences_and_flag_the_first(spark):
    passage = generate_text("passage", 50)
    texts = [f"{n}{passage[n:]}{n}{passage[: 110 + n]}" for n in (5, 0, 9)] + [
        passage
    ] * 2
    groups = collect_repeat_groups(spark, texts)

    assert len(groups) > 3
    for repeat, occurrences in groups.items():
        matches_by_doc = (re.finditer(repeat, text) for text in texts)
        positions = [
            (n, match.start())
            for n, matches in enumerate(matches_by_doc)
            for match in matches
        ]
        assert len(positions) > 1 and len(repeat) >= 100
        assert occurrences == [
            (*position, position == positions[0]) for position in positions
        ]


def test_iter_lcp_intervals_yields_interval_tree():
    # The suffixes of "banana" are a, ana, anana, banana, na and nana.
    assert list(iter_lcp_intervals([0, 1, 3, 0, 0, 2, 0])) == [
        (3, 1, 2),
        (1, 0, 2),
        (2, 4, 5),
    ]


def test_reports_only_maximal_repeats():
    fragments = [b"xab#cd1", b"yab#cd2", b"zzb#c3", b"q#cd1"]
    repeats = find_maximal_repeats(
        fragments, [3, 3, 3, 1], [False, False, True, False], 3
    )
    assert {repeat: sorted(occurrences) for repeat, occurrences in repeats} == {
        b"ab#cd": [(0, 1), (1, 1)],
        b"b#c": [(0, 2), (1, 2), (2, 2)],
        b"#cd": [(0, 3), (1, 3), (3, 1)],
        b"#cd1": [(0, 3), (3, 1)],
        b"zzb#c3": [(2, 0)],
    }


def test_fragments_cover_each_window_once_regardless_of_batch_position():
    text = generate_text("long", 20_000)
    single = cut_fragments(*flatten_utf8(pa.array([text])), 100, 32)
    batched = cut_fragments(
        *flatten_utf8(pa.array(["", generate_text(1, 777), text, "end"])), 100, 32
    )

    assert [*single.start, len(text) - 99] == [0, *(single.end - 99)]
    assert all(
        (expected == actual[batched.row == 2]).all()
        for expected, actual in zip(single[1:], batched[1:])
    )
