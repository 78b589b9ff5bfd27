"""Compute and compare text fingerprints based on similarity digests."""

from base64 import b64decode, b64encode
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tidebook.llm import digest
from tidebook.llm.tasks import (
    limit_arrow_batch_size,
    slice_batches_by_text_size,
    pack_row_struct,
)


def fingerprint(text: Column | str) -> Column:
    """Return the Base64-encoded digest of the full text. Its size grows with the text length.

    Equal texts have equal fingerprints, and a null or empty text yields the empty string. The
    result depends only on the text, not on ids, duplicate rows or other columns.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return _encode_base64(*_digests(texts))

    return arrow_udf(fingerprint_texts, "string")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1. Nulls are treated as empty."""

    def compare_fingerprints(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        digests = (
            (b64decode(value or "") for value in side.to_pylist())
            for side in (left_values, right_values)
        )
        return pa.array(map(digest.likeness, *digests), pa.float64())

    return arrow_udf(compare_fingerprints, "double")(left, right)


def compare_texts(docs: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``, such as older versions.

    Adds the text's ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and their
    :func:`fingerprint_similarity` as ``near_<name>``, replacing existing columns with those names.
    Requires no shuffle, and each distinct text in a batch is digested once across all columns.

    Null texts are treated as empty, and texts are never truncated. Each input row yields one output
    row regardless of its id, including duplicates; empty input yields empty output.
    """
    result_schema = StructType().add("fingerprint", "string")
    for name in other_cols:
        result_schema.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
    result_cols = result_schema.names

    def compare_digests(*texts: pa.Array) -> pa.Array:
        text_digests, *other_digest_columns = _digests(*texts)
        columns = [_encode_base64(text_digests)]
        for other_digests in other_digest_columns:
            scores = pa.array(
                map(digest.likeness, text_digests, other_digests), pa.float64()
            )
            columns += [_encode_base64(other_digests), scores]
        return pa.StructArray.from_arrays(columns, result_cols)

    limit_arrow_batch_size(docs.sparkSession)
    comparison = arrow_udf(compare_digests, result_schema)("text", *other_cols).alias(
        "compared"
    )
    return pack_row_struct(docs.drop(*result_cols), comparison).select(
        "row.*", "compared.*"
    )


def _digests(*columns: pa.Array) -> list[list[bytes]]:
    """Return the digests of equal-length text columns, computed once per distinct text."""
    encoded = pc.fill_null(pa.concat_arrays(columns), "").dictionary_encode()
    batches = slice_batches_by_text_size(
        [pa.record_batch({"text": encoded.dictionary})]
    )
    digests_by_code = [
        text_digest
        for batch in batches
        for text_digest in digest.compute_digests(batch["text"])
    ]
    codes = encoded.indices.to_numpy().reshape(len(columns), -1)
    return [[digests_by_code[code] for code in column] for column in codes.tolist()]


def _encode_base64(digests: list[bytes]) -> pa.Array:
    return pa.array(map(b64encode, digests), pa.string())
