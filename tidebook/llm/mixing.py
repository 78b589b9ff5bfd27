"""Mix sources to target weights on a low-discrepancy schedule, using only built-in functions.

Each source is treated as a stream of words: its documents are shuffled, and reshuffled for each
further epoch, until its target is met. The stream is split into fixed-size blocks. Each slot of the
mix selects a source by looking up its van der Corput point in the cumulative weights, and a
source's n-th slot gets its n-th block. Any contiguous range of the mix therefore contains the
sources in close to their target proportions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidebook.functions.numbers import integer_divide
from tidebook.llm.tasks import (
    WORD_PATTERN,
    get_shuffle_partitions,
    pack_row_struct,
    unpack_row_with_text,
    word_count,
)
from tidebook.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    add_running_sums,
)
from tidebook.scratch import Scratch

POINTS_PER_CELL = 1 << 16
DOCUMENT_KEY = ["id_key", "row_hash"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    ``documents`` has one row per distinct document, with its ``size``, its source's ``source_size``
    and ``target``, and its input row count in ``rows``. ``segments`` defines the mix and should be
    read in ``slot`` and ``offset`` order. Each segment covers ``words`` words of ``doc_id`` starting
    at ``first_word``, and ``visit`` is the document's repetition index. Slots are not contiguous.
    """

    documents: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and total words ``taken``."""
        words_taken = self.segments.groupBy(*DOCUMENT_KEY).agg(
            F.sum("words").alias("taken")
        )
        return self.documents.join(words_taken, DOCUMENT_KEY, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` selected for the mix, once per repetition.

        The last document sampled from each source is truncated where the source reaches its target.
        """
        visits = Scratch(docs.sparkSession).save(
            self.segments.groupBy(*DOCUMENT_KEY, "visit", "size").agg(
                F.sum("words").alias("words")
            )
        )
        rows = pack_row_struct(docs, *_document_key_columns())
        if not self.documents.filter(col("rows") > 1).isEmpty():
            rows = rows.dropDuplicates(DOCUMENT_KEY)
        text = col("row.text")
        num_words = col("words")
        tokens = regexp_extract_all(text, lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0)
        truncated_text = array_join(F.slice(tokens, 1, num_words.cast("int")), "")
        output_text = when(num_words < col("size"), truncated_text).otherwise(text)
        return unpack_row_with_text(
            rows.join(broadcast_if_small(visits), DOCUMENT_KEY), output_text
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    order = asc_nulls_last("source")
    sources = _assign_range_partitions(
        docs.select("source").distinct(), order, Scratch(docs.sparkSession)
    )
    numbered = add_running_sums(
        sources.withColumn("one", lit(1)), [], order, col("range"), ["one"]
    )
    cycle_index = ((col("cum_one") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` of all words, shared out by the ``weight`` of each ``source``.

    No source gives more than ``max_repeats`` times its size; the excess goes to the others by
    weight. Each source then gives its target, rounded to a word.

    A null source is a source like any other, and one without a positive weight gives nothing. A
    text that is null or has no words is never taken. Repeated rows are one document that is visited
    once per row in each pass. A null id is allowed. Ties and shuffles go by seeded hashes, so
    reruns agree, and an empty table gives an empty mix.
    """
    scratch = Scratch(docs.sparkSession)
    doc_sizes = scratch.save(
        docs.select(
            *_document_key_columns(),
            "doc_id",
            "source",
            _source_key(),
            word_count().alias("size"),
        )
        .groupBy(*DOCUMENT_KEY, "doc_id", "source", "source_key", "size")
        .agg(count("*").alias("rows"))
    )
    weighted = _assign_range_partitions(
        _join_source_weights(doc_sizes, weights), col("source_key"), scratch
    )
    sources = scratch.save(
        _compute_quotas(_compute_targets(weighted, fraction, max_repeats), block_words)
    )
    documents = skew_aware_join(doc_sizes, sources, ["source_key"], DOCUMENT_KEY)
    segments = (
        _blocks(documents, block_words, seed)
        .join(_build_schedule(sources), ["source_no", "turn"])
        .select(
            "slot",
            "offset",
            "source",
            "doc_id",
            "visit",
            "first_word",
            "words",
            "size",
            *DOCUMENT_KEY,
        )
    )
    return MixPlan(documents, segments)


def _document_key_columns() -> list[Column]:
    """Return non-null ``DOCUMENT_KEY`` columns that distinguish rows by both id and content."""
    doc_id = col("doc_id")
    row_hash = xxhash64(doc_id.isNull(), doc_id, _source_key(), "text")
    return [coalesce(doc_id, lit(0)).alias("id_key"), row_hash.alias("row_hash")]


def _source_key() -> Column:
    return coalesce(concat(lit("+"), "source"), lit("")).alias("source_key")


def _assign_range_partitions(
    sources: DataFrame, order: Column, scratch: Scratch
) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``range``.

    This avoids sorting all sources in a single task. Spark picks range boundaries by random
    sampling, so the result is materialized to give every consumer the same partition ids.
    """
    partitioned = sources.repartitionByRange(order)
    return scratch.save(partitioned.withColumn("range", spark_partition_id()))


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's ``source_size`` and ``weight``; non-positive weights become null."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    return (
        doc_sizes.groupBy("source_key")
        .agg(F.sum(col("size") * col("rows")).alias("source_size"))
        .join(source_weights.filter(col("weight") > 0), "source_key", "left")
    )


def _compute_targets(
    sources: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: each source gets its weight times a shared level, capped.

    Each iteration runs one aggregation and raises the level to redistribute the excess from capped
    sources. It at least halves either that excess or the uncapped weight, so convergence is fast.
    """
    weight = col("weight")
    cap = col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_words = F.sum("source_size") * fraction - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_level = sources.agg(
            remaining_words / F.sum(when(~is_capped, weight))
        ).first()[0]
        if next_level is None or not next_level > level:
            break
        level = next_level
    target = least(cap, coalesce(weight * level, lit(0.0)))
    return sources.withColumn("target", target).drop("weight")


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota and its interval of the cumulative weights, in blocks."""
    quota = floor(col("target") + 0.5)
    sum_columns = {"blocks": ceil(quota / block_words), "one": lit(1)}
    with_blocks = targets.withColumns(sum_columns)
    return add_running_sums(
        with_blocks, [], col("source_key"), col("range"), list(sum_columns)
    ).select(
        "source_key",
        "source_size",
        "target",
        col("cum_one").alias("source_no"),
        quota.alias("quota"),
        (col("cum_blocks") - col("blocks")).alias("first_point"),
        col("cum_blocks").alias("end_point"),
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign each slot a source and a block index (``turn``) within that source.

    Scaled by 2^k, the first 2^k van der Corput points are the bit-reversal permutation of the
    integers below 2^k. Every source therefore gets exactly one slot per block. Points past the last
    block are skipped.
    """
    total_blocks = sources.agg(F.max("end_point")).first()[0] or 0
    num_bits = max(1, (total_blocks - 1).bit_length())
    point = conv(reverse(lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(1 << num_bits).select(
        col("id").alias("slot"),
        point.alias("point"),
        integer_divide(point, POINTS_PER_CELL).alias("cell"),
    )
    first_point = col("first_point")
    last_point = col("end_point") - 1
    cell_ids = sequence(
        integer_divide(first_point, POINTS_PER_CELL),
        integer_divide(last_point, POINTS_PER_CELL),
    )
    source_cells = sources.filter(first_point <= last_point).select(
        "source_no", "first_point", "end_point", explode(cell_ids).alias("cell")
    )
    slots = (
        points.join(broadcast_if_small(source_cells), "cell")
        .filter(col("point").between(first_point, last_point))
        .select("slot", "source_no", lit(1).alias("one"))
    )
    bucket = shiftright("slot", num_bits // 2)
    ranked = add_running_sums(slots, ["source_no"], col("slot"), bucket, ["one"])
    return ranked.select("slot", "source_no", (col("cum_one") - 1).alias("turn"))


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's stream, up to its quota, into document segments per block (``turn``)."""
    size = col("size")
    quota = col("quota")
    row_count = col("rows")
    num_epochs = ceil(quota / col("source_size"))
    visits = (
        documents.filter((size > 0) & (quota > 0))
        .withColumn("visit", explode(sequence(lit(0), num_epochs * row_count - 1)))
        .withColumn("pass", expr("visit div rows"))
        .withColumn("draw", xxhash64(lit(seed), "visit", *DOCUMENT_KEY))
    )
    bucket_bits = (16 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    bucket = shiftright("draw", 64 - bucket_bits)
    sort_key = struct("draw", *DOCUMENT_KEY)
    with_cum_size = add_running_sums(
        visits, ["source_no", "pass"], sort_key, bucket, ["size"]
    )
    doc_start = col("pass") * col("source_size") + col("cum_size") - size
    doc_end = least(doc_start + size, quota)
    block_indices = sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    block_start = col("turn") * block_words
    segment_start = greatest(doc_start, block_start)
    return (
        with_cum_size.filter(doc_start < quota)
        .withColumn("turn", explode(block_indices))
        .withColumns(
            {
                "offset": segment_start - block_start,
                "first_word": segment_start - doc_start,
                "words": least(doc_end, block_start + block_words) - segment_start,
            }
        )
    )
