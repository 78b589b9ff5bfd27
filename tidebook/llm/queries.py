"""Predefined corpus jobs over the tables at ``<data_dir>/<table>.parquet``.

Each job applies one operator to a full table and returns a report of its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from tidebook.llm.fingerprints import compare_texts
from tidebook.llm.language import identify_languages, learn_profiles
from tidebook.llm.mixing import assign_cyclic_weights, mix_sources
from tidebook.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tidebook.llm.neighbours import build_index
from tidebook.llm.pattern_packing import pack_by_patterns
from tidebook.llm.quality import fit_quality_model, score_quality
from tidebook.llm.repeats import remove_repeats
from tidebook.llm.sharding import shard_by_bytes, document_size_bytes
from tidebook.llm.tasks import held_out
from tidebook.llm.token_matrices import pack_token_matrices, write_token_matrices
from tidebook.llm.tokens import TokenizerConfig, tokenize_and_chunk
from tidebook.scratch import new_scratch_path

SEQUENCE_TOKENS = 4096
GOOD_SCORE = 0.7


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of 4-word shingles and keep one per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(words=4, percent=80)
    )


def token_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as packed sequences of byte-level BPE ids and return what was written."""
    tokenizer_config = TokenizerConfig.named("byte_bpe_50k.json", end_id=50256)
    sequences = pack_token_matrices(
        read_table(spark, data_dir), tokenizer_config, SEQUENCE_TOKENS
    )
    return write_token_matrices(sequences, output or new_scratch_path(spark))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3 and count the words used from each document."""
    docs = read_table(spark, data_dir)
    return mix_sources(docs, assign_cyclic_weights(docs)).usage()


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into 16 size-balanced shards and return each document's shard and slot."""
    return shard_by_bytes(
        read_table(spark, data_dir).select("doc_id", "text"), 16
    ).select(
        "doc_id",
        document_size_bytes().alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split of the labels and score every document."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document so later versions can be compared without the original text."""
    return compare_texts(read_table(spark, data_dir).select("doc_id", "text"), []).drop(
        "text"
    )


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return each chunk's position and checksum."""
    return build_packing_manifest(read_table(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for every 20th id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on the training split and predict the language of every document."""
    docs = read_table(spark, data_dir)
    profiles = learn_profiles(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report what was removed."""
    n_bytes = length(_text_bytes()).cast("long")
    return remove_repeats(
        read_table(spark, data_dir).select("doc_id", "text"), 100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's packed position. A checksum replaces the token ids to avoid shuffling them."""
    chunks = tokenize_and_chunk(
        docs, TokenizerConfig.named("word_bpe_49k.json", end_id=1), SEQUENCE_TOKENS
    )
    chunk_metadata = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_by_patterns(chunk_metadata, SEQUENCE_TOKENS)


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")
