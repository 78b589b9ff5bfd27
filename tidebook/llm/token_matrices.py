"""Sequence packing of token ids into fixed-width matrices for training."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tidebook.llm.arrays import to_list_array, concat_ranges, run_starts
from tidebook.llm.best_fit import best_fit_decreasing
from tidebook.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_batches,
    slice_batches_by_text_size,
)
from tidebook.llm.tokens import CHUNK_SCHEMA, SLICE_BYTES, TokenizerConfig, make_chunker

SEQUENCES_SCHEMA = (
    "n_tokens int, id_bytes int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_starts array<long>"
)
CELLS_PER_BATCH = 1 << 20


def pack_token_matrices(
    docs_df: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int = 4096,
    pad_id: int | None = None,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Tokenize documents and pack them into rows of ``capacity`` tokens using best-fit decreasing.

    Only documents longer than a row are split, and nothing is truncated. Each task packs pools of
    about ``pool_tokens`` tokens as it reads them, avoiding a shuffle. Returns one row per sequence:

    * ``sequence_id``: unique but not consecutive;
    * ``input_ids``: ``n_tokens`` ids, padded to ``capacity`` with ``pad_id`` (default: the EOS id);
    * ``position_ids``: one position per id, reset to 0 for each segment and 0 in the padding;
    * ``id_bytes``: 2 or 4, the width of the unsigned little-endian integers in those two columns,
      which form row-major matrices when the rows are concatenated;
    * ``cu_seqlens``: 0 followed by the end offset of each segment;
    * ``doc_ids`` and ``doc_starts``: each segment's document and its token offset in that document.

    Null or empty text yields a segment containing only the EOS id. Every row is packed, including
    duplicates and rows with a null id. Chunks of equal length are packed in input order. Empty
    input yields no sequences.
    """
    pad_token_id = tokenizer_config.end_id if pad_id is None else pad_id
    id_dtype = (
        "<u2"
        if max(tokenizer_config.largest_id(), pad_token_id, capacity - 1) < 1 << 16
        else "<u4"
    )
    chunk_batch = make_chunker(
        docs_df.sparkSession, tokenizer_config, capacity, id_dtype
    )
    schema = ddl_to_arrow_schema(CHUNK_SCHEMA)
    pool_bytes = pool_tokens * np.dtype(id_dtype).itemsize

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = slice_batches_by_text_size(batches, SLICE_BYTES)
        chunk_batches = (
            pa.record_batch(list(chunk_batch(batch)), schema=schema) for batch in slices
        )
        for pool in _coalesce_batches(chunk_batches, pool_bytes):
            yield from _pack_token_matrices(pool, capacity, pad_token_id, id_dtype)

    sequences_df = map_batches(
        docs_df.select("doc_id", "text"), pack_partition, SEQUENCES_SCHEMA
    )
    return sequences_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_token_matrices(sequences_df: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to the new directory ``path`` and read them back."""
    sequences_df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return sequences_df.sparkSession.read.schema(sequences_df.schema).parquet(path)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= pool_bytes:
            pool, buffered = pa.concat_batches(buffered), []
            yield pool
    if buffered:
        yield pa.concat_batches(buffered)


def _pack_token_matrices(
    pool: pa.RecordBatch, capacity: int, pad_id: int, id_dtype: str
) -> Iterator[Columns]:
    """Bin-pack a pool of chunks and yield the padded sequences in batches."""
    lengths = pool["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    sort_order = np.lexsort((offsets, bins))
    batch_starts = run_starts(bins[sort_order] * capacity // CELLS_PER_BATCH)
    for start, end in pairwise([*batch_starts, len(sort_order)]):
        chunk_indices = sort_order[start:end]
        chunks = pool.take(chunk_indices)
        row_indices = bins[chunk_indices] - bins[chunk_indices[0]]
        chunk_offsets = offsets[chunk_indices]
        chunk_lengths = lengths[chunk_indices]
        flat_indices = concat_ranges(
            row_indices * capacity + chunk_offsets, chunk_lengths
        )
        input_ids = np.full((row_indices[-1] + 1, capacity), pad_id, id_dtype)
        input_ids.ravel()[flat_indices] = np.frombuffer(
            b"".join(chunks["ids"].to_pylist()), id_dtype
        )
        position_ids = np.zeros_like(input_ids)
        position_ids.ravel()[flat_indices] = concat_ranges(
            np.zeros_like(chunk_lengths), chunk_lengths
        )
        row_bounds = np.append(run_starts(row_indices), len(row_indices))
        segment_ends = (chunk_offsets + chunk_lengths).astype(np.int32)
        yield (
            segment_ends[row_bounds[1:] - 1],
            np.full(len(input_ids), input_ids.itemsize),
            [row.tobytes() for row in input_ids],
            [row.tobytes() for row in position_ids],
            to_list_array(
                np.insert(segment_ends, row_bounds[:-1], 0),
                row_bounds + np.arange(len(row_bounds)),
            ),
            to_list_array(chunks["doc_id"], row_bounds),
            to_list_array(chunks["start"], row_bounds),
        )
