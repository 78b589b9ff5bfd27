"""Language identification using rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). Letters are lower-cased, any run
of other characters collapses to one space, and n-grams are one to three characters long.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tidebook.llm.arrays import lengths_to_bounds, run_starts
from tidebook.llm.tasks import Columns, map_texts, pack_row_struct

UNDETERMINED = "und"
CHARACTER_BITS = 21
SPACE = ord(" ")
MAX_LANGUAGES = 1000

LanguageProfiles = Mapping[str, Sequence[str]]


def learn_profiles(labelled_docs: DataFrame, size: int = 400) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over its untruncated texts.

    Rows with a null language or no letters are ignored, and empty input yields no profiles.
    Frequency ties are broken by n-gram length (shortest first), then by code point order.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        languages = pc.unique(batch["lang"])
        text_groups = (
            batch["text"].filter(pc.equal(batch["lang"], lang)) for lang in languages
        )
        grams, counts = zip(
            *(
                _count_ngrams(np.concatenate(list(_extract_ngrams(group))))
                for group in text_groups
            )
        )
        lang = languages.take(
            np.repeat(
                np.arange(len(languages)), [len(lang_grams) for lang_grams in grams]
            )
        )
        return lang, np.concatenate(grams), np.concatenate(counts)

    texts = labelled_docs.filter(col("lang").isNotNull()).select("lang", "text")
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    profile_rows = (
        map_texts(texts, count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "gram", row_number().over(frequency_window).alias("rank"))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        lang: [_decode_ngram(gram) for gram in grams]
        for lang, grams in sorted(profile_rows)
    }


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is nearest to the text's, and its ``score``.

    Uses the out-of-place distance between the text's most frequent n-grams and the language's
    ranking, with the maximum penalty for missing n-grams. The score is
    ``1 - distance / max_distance``. Ties go to the first language in code point order.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if there are no
    profiles. Each row is classified independently on its full text, so duplicate rows and null ids
    need no special handling. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    predictions = _predict_languages(docs.drop("lang_pred", "score"), profiles)
    return predictions.select("row.*", "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    The default threshold rejects text that matches no profile, such as text in another script, but
    accepts even a few words of a known language.
    """
    is_target_language = col("lang_pred").isin(
        list(profiles if languages is None else languages)
    )
    predictions = _predict_languages(docs, profiles)
    return predictions.filter(is_target_language & (col("score") >= min_score)).select(
        "row.*"
    )


class RankTable:
    """Lookup table of per-language ranks for every n-gram that appears in any profile."""

    def __init__(self, profiles: LanguageProfiles) -> None:
        self._languages = sorted(profiles)
        self._size = max(map(len, profiles.values()), default=0)
        encoded_profiles = [
            np.array([_encode_ngram(g) for g in profiles[lang]])
            for lang in self._languages
        ]
        # The last entry is a sentinel for out-of-vocabulary n-grams.
        self._grams = np.unique(
            np.concatenate([*encoded_profiles, [np.iinfo(np.int64).max]])
        )
        self._ranks = np.full(
            (len(self._grams), len(encoded_profiles)), 2 * self._size, np.int32
        )
        for lang_index, grams in enumerate(encoded_profiles):
            self._ranks[np.searchsorted(self._grams, grams), lang_index] = np.arange(
                len(grams)
            )

    def nearest(self, ngrams: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not self._size:
            return UNDETERMINED, 0.0
        grams, counts = _count_ngrams(ngrams)
        top_grams = grams[np.argsort(-counts, kind="stable")[: self._size]]
        indices = np.searchsorted(self._grams, top_grams)
        indices[self._grams[indices] != top_grams] = -1
        rank_diffs = np.abs(self._ranks[indices].T - np.arange(len(top_grams)))
        distances = np.minimum(rank_diffs, self._size).sum(axis=1)
        best = distances.argmin()
        return self._languages[best], 1 - int(distances[best]) / (
            len(top_grams) * self._size
        )


def _predict_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    rank_table = RankTable(profiles)

    def rank_ngrams(batch: pa.RecordBatch) -> Columns:
        return batch["row"], *zip(
            *map(rank_table.nearest, _extract_ngrams(batch["text"]))
        )

    packed_docs = pack_row_struct(docs)
    schema = StructType(
        [
            packed_docs.schema["row"],
            *StructType.fromDDL("lang_pred string, score double"),
        ]
    )
    return map_texts(packed_docs, rank_ngrams, schema)


def _extract_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's n-grams as bit-packed code points, or an empty array if it has no letters."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    bounds = lengths_to_bounds([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    char_map = np.full(code_points.max() + 1, SPACE)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        # Keep combining marks, since many scripts use them for vowels.
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    for start, end in pairwise(bounds.tolist()):
        if not is_letter.take(code_points[start:end]).any():
            yield np.empty(0, np.int64)
            continue
        chars = char_map.take(code_points[start:end])
        keep_mask = chars != SPACE
        unigrams = chars[keep_mask]
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        chars = chars[keep_mask]
        bigrams = chars[:-1] << CHARACTER_BITS | chars[1:]
        yield np.concatenate(
            [unigrams, bigrams, bigrams[:-1] << CHARACTER_BITS | chars[2:]]
        )


def _count_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngrams.sort()
    starts = run_starts(ngrams)
    return ngrams[starts], np.diff(starts, append=len(ngrams))


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(char) << CHARACTER_BITS * position
        for position, char in enumerate(gram[::-1])
    )


def _decode_ngram(packed: int) -> str:
    prefix, last_code_point = divmod(packed, 1 << CHARACTER_BITS)
    return (_decode_ngram(prefix) if prefix else "") + chr(last_code_point)
