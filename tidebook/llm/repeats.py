"""Exact substring deduplication using a suffix array partitioned by minimizers.

Every window of ``min_length`` bytes has an *anchor* (its minimizer): the substring of a fixed,
shorter width with the smallest hash. Identical windows have identical anchors. A *fragment* is a
run of consecutive windows that share an anchor, so partitioning fragments by anchor co-locates all
occurrences of a repeated window.

1. Count anchors without shuffling their text, and skip fragments whose anchor occurs only once.
2. Deduplicate fragments before the shuffle. If an anchor still has too many fragments, split them
   again using wider anchors, up to the full window length.
3. Build an enhanced suffix array per anchor. Its LCP interval tree yields the maximal repeats and
   all their occurrences. Hashes are only used for grouping; text is compared byte by byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidebook.functions.numbers import integer_divide
from tidebook.llm.arrays import (
    WINDOWS_PER_STEP,
    flatten_utf8,
    window_argmin,
    window_hashes,
)
from tidebook.llm.suffix_array import find_maximal_repeats
from tidebook.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    pack_row_struct,
    unpack_row_with_text,
    workspace,
)
from tidebook.operators.skew import skew_aware_join, hot_key_salted_join
from tidebook.operators.upkeep import assign_run_id
from tidebook.scratch import Scratch

# Documents are keyed by id and text hash, to distinguish rows that incorrectly share an id.
DOCUMENT_KEY = ["doc_id", "variant"]
FRAGMENT_KEY = ["anchor", "fragment_hash"]
OCCURRENCES_SCHEMA = (
    "anchor long, lead int, text binary, doc_id long, variant int, starts array<int>"
)
REPEATS_TYPE = (
    "array<struct<repeat_id: long, offset: int, length: int, is_first: boolean>>"
)
ROWS_PER_BATCH = 5000


class Fragments(NamedTuple):
    """The ordered fragments of a batch of texts; ``start`` and ``end`` are relative to ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class RepeatIndex:
    """Index of a corpus's repeats: where each fragment occurs and which repeats it contains."""

    placed: DataFrame
    min_length: int

    def groups(self, scratch: Scratch) -> DataFrame:
        """Return one row per occurrence of each repeat in the corpus.

        The columns are ``repeat_id``, ``length``, ``doc_id``, ``start`` and ``is_first``, which
        marks a repeat's earliest occurrence. A long repeat is detected as overlapping parts, one
        per fragment, and parts with the same occurrence pattern are merged here. It remains split
        across groups only where a substring of it also occurs elsewhere and forms its own group.
        """
        start = col("start")
        position = struct(*DOCUMENT_KEY, "start")
        exploded = self.placed.select("*", inline("repeats"))
        shifted = exploded.withColumn("start", start + col("offset"))
        parts = scratch.save(
            shifted.select("repeat_id", "length", *DOCUMENT_KEY, start).distinct()
        )
        first_positions = parts.groupBy("repeat_id").agg(F.min(position).alias("first"))
        pattern_hash = bit_xor(xxhash64(*DOCUMENT_KEY, start - col("first.start")))
        pattern_window = Window.partitionBy("pattern", *DOCUMENT_KEY).orderBy(
            start, "repeat_id"
        )
        prev_max_end = F.max("end").over(
            pattern_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged = (
            hot_key_salted_join(parts, first_positions, ["repeat_id"], DOCUMENT_KEY)
            .groupBy("repeat_id", "length", "first")
            .agg(pattern_hash.alias("pattern"))
            .select("*", "first.*", (col("first.start") + col("length")).alias("end"))
            .withColumn("continues", start <= prev_max_end)
            .withColumn("run", assign_run_id(col("continues"), pattern_window))
            .groupBy("pattern", *DOCUMENT_KEY, "run")
            .agg(
                min_by("repeat_id", struct(start, "repeat_id")).alias("repeat_id"),
                (F.max("end") - F.min(start)).alias("length"),
                F.min("first").alias("first"),
            )
            .select("repeat_id", "length", "first")
        )
        return hot_key_salted_join(
            parts.drop("length"), merged, ["repeat_id"], DOCUMENT_KEY
        ).select(
            "repeat_id",
            "length",
            "doc_id",
            start,
            (position == col("first")).alias("is_first"),
        )

    def later_spans(self) -> DataFrame:
        """Return each document's ``spans`` that duplicate earlier text. Spans may overlap.

        Spans that start in the same ``min_length``-byte bucket always overlap and are merged first,
        which keeps the list small even for a text that repeats at every byte.
        """
        start = col("start")

        def make_span(offset: Column, length: Column) -> Column:
            return struct(
                (start + offset).alias("start"), (start + offset + length).alias("end")
            )

        duplicates = F.filter("repeats", lambda repeat: ~repeat["is_first"])
        duplicate_spans = transform(
            duplicates, lambda repeat: make_span(repeat["offset"], repeat["length"])
        )
        spans = when(col("earliest"), duplicate_spans).otherwise(
            array(make_span(lit(0), col("size")))
        )
        return (
            self.placed.select(*DOCUMENT_KEY, inline(spans))
            .groupBy(*DOCUMENT_KEY, integer_divide(start, self.min_length))
            .agg(
                struct(F.min(start).alias("start"), F.max("end").alias("end")).alias(
                    "span"
                )
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_list("span").alias("spans"))
        )


def find_repeats(
    docs: DataFrame, scratch: Scratch, min_length: int = 100, max_fragments: int = 2000
) -> RepeatIndex:
    """Find all substrings of at least ``min_length`` UTF-8 bytes that occur more than once.

    Occurrences may overlap but never cross document boundaries. Each suffix array covers at most
    ``max_fragments`` fragments, which bounds task memory without missing any repeats.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    initial_width, *fallback_widths = sorted(
        {-(-min_length * percent // 100) for percent in (32, 88, 100)}
    )
    texts = docs.select(*_document_key_columns(), "text").filter(
        col("doc_id").isNotNull()
    )
    unique_bitmaps = scratch.save(
        _find_unique_anchor_fragments(texts, min_length, initial_width)
    )
    full_texts = texts.join(unique_bitmaps, DOCUMENT_KEY, "left").withColumn(
        "starts", array(lit(0))
    )
    pending = scratch.save(_extract_occurrences(full_texts, min_length, initial_width))
    finalized = []
    for width in fallback_widths:
        fragment_counts = (
            pending.select(*FRAGMENT_KEY).distinct().groupBy("anchor").count()
        )
        hot_anchors = scratch.save(
            fragment_counts.filter(col("count") > max_fragments).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        finalized.append(
            skew_aware_join(pending, hot_anchors, ["anchor"], DOCUMENT_KEY, "left_anti")
        )
        hot_fragments = skew_aware_join(
            pending, hot_anchors, ["anchor"], DOCUMENT_KEY, "left_semi"
        )
        pending = scratch.save(_extract_occurrences(hot_fragments, min_length, width))
    occurrences = reduce(DataFrame.union, finalized, pending)

    distinct_fragments = scratch.save(_deduplicate_fragments(occurrences))
    repeats = scratch.save(_scan_anchors(distinct_fragments, min_length))
    positions = occurrences.select(*FRAGMENT_KEY, *DOCUMENT_KEY, "starts")
    joined = hot_key_salted_join(
        positions, repeats, FRAGMENT_KEY, DOCUMENT_KEY
    ).withColumn("start", explode("starts"))
    is_earliest = struct(*DOCUMENT_KEY, "start") == col("first")
    columns = [*DOCUMENT_KEY, "start", "size", "repeats", is_earliest.alias("earliest")]
    return RepeatIndex(joined.select(columns), min_length)


def remove_repeats(
    docs: DataFrame, min_length: int = 100, max_fragments: int = 2000
) -> DataFrame:
    """Add each text's deduplicated bytes as ``kept`` and its (``start``, ``end``) spans as ``removed``.

    A byte is removed if it lies in a ``min_length``-byte substring that also starts earlier, either
    in a document with a smaller id or in the same document. Matches are computed on the original
    input only.

    Null text is treated as empty, and rows with a null id are left intact. Duplicate rows count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Texts are never truncated, empty input gives empty output, and existing ``kept`` or ``removed``
    columns are replaced.
    """
    deduped = _remove_repeated_spans(
        docs.drop("kept", "removed"), min_length, max_fragments, whole_characters=False
    )
    return deduped.select("row.*", "kept", "removed")


def strip_repeats_from_text(
    docs: DataFrame, min_length: int = 100, max_fragments: int = 2000
) -> DataFrame:
    """Replace ``text`` with the bytes that :func:`remove_repeats` keeps, preserving nulls.

    Partially removed multi-byte characters are dropped so that the text remains valid UTF-8.
    """
    deduped = _remove_repeated_spans(
        docs, min_length, max_fragments, whole_characters=True
    )
    return unpack_row_with_text(
        deduped, when(col("row.text").isNotNull(), col("kept").cast("string"))
    )


def cut_fragments(
    data: np.ndarray, bounds: np.ndarray, length: int, width: int
) -> Fragments:
    """Split texts into runs of ``length``-byte windows that share a ``width``-byte anchor."""
    n_windows = len(data) - length + 1
    prev_anchor_pos = -1
    chunks = [np.empty((3, 0), np.int64)]
    for base in range(0, n_windows, WINDOWS_PER_STEP):
        hashes = window_hashes(data[base : base + WINDOWS_PER_STEP + length - 1], width)
        anchor_pos = window_argmin(hashes, length - width + 1)
        is_start = np.append(
            base + anchor_pos[0] != prev_anchor_pos, anchor_pos[1:] != anchor_pos[:-1]
        )
        is_start[
            bounds[slice(*np.searchsorted(bounds, [base, base + len(anchor_pos)]))]
            - base
        ] = True
        offsets = np.flatnonzero(is_start)
        chunks.append(
            np.stack(
                [
                    base + offsets,
                    anchor_pos[offsets] - offsets,
                    hashes[anchor_pos[offsets]].view(np.int64),
                ]
            )
        )
        prev_anchor_pos = base + anchor_pos[-1]
    start, lead, anchor = np.concatenate(chunks, axis=1)
    row = np.searchsorted(bounds, start, "right") - 1
    end = np.minimum(
        start + np.diff(start, append=n_windows) + length - 1, bounds[row + 1]
    )
    columns = row, start - bounds[row], end - bounds[row], lead, anchor
    return Fragments(*(column[end - start >= length] for column in columns))


def _document_key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), F.hash("text").alias("variant")]


def _find_unique_anchor_fragments(
    texts: DataFrame, length: int, width: int
) -> DataFrame:
    """Return a bitmap per document of the fragments whose anchor is unique in the corpus."""

    def list_anchors(batch: pa.RecordBatch) -> Columns:
        fragments = cut_fragments(*flatten_utf8(batch["text"]), length, width)
        fragment_idx = np.arange(len(fragments.row)) - np.searchsorted(
            fragments.row, fragments.row
        )
        return (
            fragments.anchor,
            batch["doc_id"].take(fragments.row),
            batch["variant"].take(fragments.row),
            fragment_idx,
        )

    return (
        map_texts(
            texts, list_anchors, "anchor long, doc_id long, variant int, number int"
        )
        .groupBy("anchor")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in [*DOCUMENT_KEY, "number"]),
        )
        .filter(col("n") == 1)
        .groupBy(*DOCUMENT_KEY, shiftright("number", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, number & 63)")).alias("bits"))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("word", "bits")).alias("lone"))
    )


def _extract_occurrences(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Split texts into fragments, skipping those marked in the optional ``lone`` bitmap.

    ``starts`` holds each text's offsets within its document. A fragment that recurs within a text,
    as is common in periodic text, is emitted as a single row.
    """

    def list_fragments(batch: pa.RecordBatch) -> Columns:
        data, bounds = flatten_utf8(batch["text"])
        fragments = cut_fragments(data, bounds, length, width)
        keep_mask = np.ones(len(fragments.row), bool)
        if "lone" in batch.schema.names:
            row, fragment_idx = _find_set_bits(batch["lone"])
            keep_mask[np.searchsorted(fragments.row, row) + fragment_idx] = False
        text_bytes = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        text_offsets = batch["starts"].to_pylist()
        starts_by_fragment = defaultdict(list)
        for row, start, end, lead, anchor in _iter_python_rows(
            [column[keep_mask] for column in fragments]
        ):
            for text_offset in text_offsets[row]:
                starts_by_fragment[
                    anchor, lead, text_bytes[row][start:end], row
                ].append(text_offset + start)
        anchors, leads, fragment_texts, rows = _rows_to_columns(starts_by_fragment, 4)
        doc_keys = batch.select(DOCUMENT_KEY).take(np.array(rows, np.int64))
        return (
            anchors,
            leads,
            fragment_texts,
            *doc_keys.columns,
            list(starts_by_fragment.values()),
        )

    occurrences = map_texts(texts, list_fragments, OCCURRENCES_SCHEMA)
    return occurrences.withColumn("fragment_hash", xxhash64("text"))


def _find_set_bits(bitmaps: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit index of every set bit."""
    word_idx, bits = (column.to_numpy() for column in bitmaps.flatten().flatten())
    entry_idx, bit_idx = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view("u1"), bitorder="little")), 64
    )
    return (
        pc.list_parent_indices(bitmaps).to_numpy()[entry_idx],
        word_idx[entry_idx] * 64 + bit_idx,
    )


def _deduplicate_fragments(occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct fragment, with its first position and whether it recurs."""

    def make_position(start: Column) -> Column:
        return struct(*DOCUMENT_KEY, start.alias("start"))

    is_recurring = (col("first") < col("last")).alias("recurring")
    return (
        occurrences.groupBy(*FRAGMENT_KEY, "lead", "text")
        .agg(
            F.min(make_position(array_min("starts"))).alias("first"),
            F.max(make_position(array_max("starts"))).alias("last"),
        )
        .select(*FRAGMENT_KEY, "text", "lead", is_recurring, "first.*")
    )


def _scan_anchors(distinct_fragments: DataFrame, min_length: int) -> DataFrame:
    """Return the ``first`` position and ``repeats`` of each distinct fragment containing a repeat."""

    def scan_suffix_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        numpy_batches = (
            [column.to_numpy(zero_copy_only=False) for column in batch]
            for batch in batches
        )
        rows = (row for batch in numpy_batches for row in _iter_python_rows(batch))
        anchor_groups = (list(group) for _, group in groupby(rows, itemgetter(0)))
        repeat_rows = (
            row
            for group in anchor_groups
            for row in _find_repeats_at_anchor(group, min_length)
        )
        while output_rows := list(islice(repeat_rows, ROWS_PER_BATCH)):
            yield _rows_to_columns(output_rows, 5)

    by_anchor = distinct_fragments.repartition("anchor").sortWithinPartitions("anchor")
    position_type = "struct<doc_id: long, variant: int, start: int>"
    schema = f"anchor long, fragment_hash long, size int, first {position_type}, repeats {REPEATS_TYPE}"
    return map_batches(by_anchor, scan_suffix_arrays, schema)


def _find_repeats_at_anchor(rows: list[tuple], min_length: int) -> Iterator[tuple]:
    anchors, hashes, fragments, leads, is_recurring, *position_columns = zip(*rows)
    positions = list(zip(*position_columns))
    repeats_by_fragment = defaultdict(list)
    if len(rows) > 1:
        repeats = find_maximal_repeats(fragments, leads, is_recurring, min_length)
    else:
        repeats = [(fragments[0], [(0, 0)])] if is_recurring[0] else []
    for repeat, matches in repeats:
        repeat_id = xxhash.xxh3_64_intdigest(repeat) >> 1
        earliest = min(
            matches, key=lambda m: (positions[m[0]][:2], positions[m[0]][2] + m[1])
        )
        for match in matches:
            repeats_by_fragment[match[0]].append(
                (repeat_id, match[1], len(repeat), match == earliest)
            )
    for idx, fragment_repeats in repeats_by_fragment.items():
        yield anchors[0], hashes[idx], len(fragments[idx]), positions[
            idx
        ], fragment_repeats


def _remove_repeated_spans(
    docs: DataFrame, min_length: int, max_fragments: int, whole_characters: bool
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its ``kept`` bytes and ``removed`` spans."""
    with workspace(docs.sparkSession) as scratch:
        repeat_index = find_repeats(docs, scratch, min_length, max_fragments)
        spans = Scratch(docs.sparkSession).save(repeat_index.later_spans())

    def cut_spans(batch: pa.RecordBatch) -> Columns:
        texts = pc.fill_null(batch["text"].cast(pa.binary()), b"").to_pylist()
        removed_spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for row, start, end in _iter_python_rows(_merge_spans(batch["spans"])):
            removed_spans[row].append((start, end))
        deduped_texts = []
        for text, text_spans in zip(texts, removed_spans):
            boundaries = [
                0,
                *(offset for span in text_spans for offset in span),
                len(text),
            ]
            parts = [
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
            if whole_characters and text_spans:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            deduped_texts.append(b"".join(parts))
        return batch["row"], deduped_texts, removed_spans

    docs_with_spans = pack_row_struct(docs, *_document_key_columns()).join(
        spans, DOCUMENT_KEY, "left"
    )
    added_fields = StructType.fromDDL(
        "kept binary, removed array<struct<start: int, end: int>>"
    )
    schema = StructType([docs_with_spans.schema["row"], *added_fields])
    return map_texts(docs_with_spans.select("row", "spans"), cut_spans, schema)


def _merge_spans(spans: pa.ListArray) -> list[np.ndarray]:
    """Merge each row's overlapping or adjacent spans and return row, start and end arrays."""
    row_prefix = pc.list_parent_indices(spans).to_numpy() << 32
    start, end = (
        np.sort(row_prefix + column.to_numpy()) for column in spans.flatten().flatten()
    )
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] > end[:-1]
    return [
        *np.divmod(start[is_boundary[:-1]], 1 << 32),
        end[is_boundary[1:]] % (1 << 32),
    ]


def _iter_python_rows(columns: list[np.ndarray]) -> Iterator[tuple]:
    """Yield rows of Python values from column arrays, converting in batches to bound memory."""
    for start in range(0, len(columns[0]), ROWS_PER_BATCH):
        yield from zip(
            *(column[start : start + ROWS_PER_BATCH].tolist() for column in columns)
        )


def _rows_to_columns(rows: Iterable[tuple], width: int) -> list[tuple]:
    return list(zip(*rows)) or [()] * width
