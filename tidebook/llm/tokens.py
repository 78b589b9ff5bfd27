"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tidebook.llm.arrays import (
    lengths_to_bounds,
    flatten_utf8,
    parent_row_indices,
    concat_ranges,
)
from tidebook.llm.tasks import Columns, map_texts

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Trade-off: each slice rehashes the cached words, but needs about 20x its size in working memory.
SLICE_BYTES = 4_500_000
CACHED_WORDS = 1_500_000
MAX_CACHE_BYTES = 32 << 20
WORDS_PER_BATCH = 4096

LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PLAIN_WORD_PATTERN = re.compile(f" [{LETTERS}]+")


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` file and the EOS token id appended to each document.

    With ``by_word``, each distinct word is encoded once per worker instead of once per occurrence.
    The ids are identical as long as no token spans from a printable character into whitespace or
    from a letter into punctuation, or has more than one leading space. This holds for word-level
    and GPT-2 style byte-level BPE tokenizers; disable it for others.
    """

    path: str
    end_id: int
    by_word: bool = True

    @classmethod
    def named(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> TokenizerConfig:
        """Create a config for ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), end_id
        )

    def largest_id(self) -> int:
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())


class CachingEncoder:
    """A tokenizer wrapper with a bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self._model = by_word, self._tokenizer.model
        # Added tokens such as <|endoftext|> are matched first, so they must reach the tokenizer intact.
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = set(string.punctuation).difference(*added_tokens)
        self._is_mark = np.array([chr(byte) in delimiters for byte in range(256)])
        has_wordlike_token = any(
            PLAIN_WORD_PATTERN.fullmatch(f" {token.strip()}a") for token in added_tokens
        )
        self._plain_form = (
            _build_char_translation_table(self._tokenizer)
            if by_word and not has_wordlike_token
            else None
        )
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and each text's bounds. Nulls yield no ids."""
        data, text_bounds = flatten_utf8(texts)
        word_bounds = (
            _find_word_boundaries(data, text_bounds, self._is_mark)
            if self._by_word
            else text_bounds
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        )
        cache_indices = self._look_up(words)
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[np.searchsorted(word_bounds, text_bounds)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        while len(self._words) > CACHED_WORDS or self._words.nbytes > MAX_CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._words = self._words[: len(self._words) // 2]
            self._bounds = self._bounds[: len(self._words) + 1]
            self._ids = self._ids[: self._bounds[-1]]
        matches = pc.fill_null(pc.index_in(words, value_set=self._words), -1)
        cache_indices = matches.to_numpy().copy()
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss).dictionary_encode()
        cache_indices[is_miss] = len(self._words) + new_words.indices.to_numpy()
        self._learn(new_words.dictionary)
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids, bounds = [self._ids], [self._bounds]
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = (
                words.slice(start, WORDS_PER_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = list(map(self._encode_word, batch))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            bounds.append(bounds[-1][-1] + np.cumsum(list(map(len, encoded))))
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(bounds)

    def _encode_word(self, word: str) -> list[int]:
        if self._plain_form and PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._plain_form))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _build_char_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each ``PLAIN_WORD_PATTERN`` character to its normalized, pre-tokenized form.

    The table lets matching words be passed directly to the tokenizer's model, which takes a third
    of the time. Returns None if there is no pre-tokenizer or it would split such a word.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if not tokenizer.pre_tokenizer or len(pre_tokenize(f" {LETTERS}")) != 1:
        return None
    (prefix,) = pre_tokenize(" a")
    char_map = {
        letter: pre_tokenize(f" a{letter}")[0].removeprefix(prefix)
        for letter in LETTERS
    }
    return str.maketrans({" ": prefix.removesuffix(char_map["a"]), **char_map})


def _find_word_boundaries(
    data: np.ndarray, text_bounds: np.ndarray, is_delimiter: np.ndarray
) -> np.ndarray:
    """Return the byte offsets that split texts into words, each with its leading whitespace.

    Trailing punctuation is treated as a separate word to reduce the number of distinct words.
    """
    # In UTF-8, 0xC3 is the lead byte of accented Latin-1 letters and the multiply and divide signs.
    is_accented = data == 0xC3
    is_accented[1:] |= is_accented[:-1] & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_printable = (data > 0x20) & (data < 0x7F) | is_accented
    is_space = data == 0x20
    is_letter = ((data | 0x20) - ord("a") < 26) | is_accented
    is_boundary = np.zeros(len(data) + 1, bool)
    word_ends = 1 + np.flatnonzero(is_letter[:-1] & is_printable[1:] & ~is_letter[1:])
    is_boundary[word_ends] = is_delimiter[data[word_ends]]
    is_boundary[1:-1] |= is_printable[:-1] & (is_space[1:] | (data[1:] == 0x0A))
    is_boundary[:-2] |= is_space[:-1] & is_printable[1:]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def make_chunker(
    spark: SparkSession, tokenizer_config: TokenizerConfig, capacity: int, id_dtype: str
) -> Callable[[pa.RecordBatch], Columns]:
    """Return a function mapping a document batch to ``CHUNK_SCHEMA`` columns with ``id_dtype`` ids."""
    if capacity < 1:
        raise ValueError("capacity must be positive")
    # Workers retain broadcast values between tasks, so an encoder cached there is reused too.
    broadcast_state = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_config.path).read_text("utf-8")}
    )
    end_id = tokenizer_config.end_id
    by_word = tokenizer_config.by_word

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["file"], by_word
            )
        ids, bounds = broadcast_state.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype(id_dtype, copy=False)
        doc_lengths = np.diff(bounds) + 1
        chunk_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
        doc_indices = parent_row_indices(chunk_bounds)
        chunk_indices = np.arange(len(doc_indices)) - chunk_bounds[doc_indices]
        chunk_lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        byte_offsets = (lengths_to_bounds(chunk_lengths) * ids.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
        return (
            batch["doc_id"].take(doc_indices),
            chunk_indices,
            chunk_indices * capacity,
            chunk_lengths,
            packed_ids,
        )

    return chunk_batch


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_config: TokenizerConfig, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` tokens, without truncation.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one chunk containing
    only the EOS id. Every row is processed, including duplicates and rows with a null id. Empty
    input yields no chunks.
    """
    chunker = make_chunker(docs_df.sparkSession, tokenizer_config, capacity, "<u4")
    return map_texts(
        docs_df.select("doc_id", "text"), chunker, CHUNK_SCHEMA, SLICE_BYTES
    )
