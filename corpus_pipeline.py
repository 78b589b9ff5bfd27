"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.llm.language import filter_by_language, learn_profiles
from tidebook.llm.mixing import assign_cyclic_weights, mix_sources
from tidebook.llm.near_duplicates import drop_near_duplicates
from tidebook.llm.queries import build_packing_manifest, read_table
from tidebook.llm.repeats import strip_repeats_from_text
from tidebook.llm.tasks import held_out
from tidebook.scratch import Scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's languages."""
    return filter_by_language(docs, learn_profiles(docs.filter(~held_out())))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 100 bytes, keeping the first occurrence of each."""
    return strip_repeats_from_text(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to cyclic weights of 1, 2, 3. Copies keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs)).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4096 tokens."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, with a Parquet table after each."""
    docs = read_table(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return Scratch(spark).save(STAGES[-1][1](spark, docs, sf_dir))
