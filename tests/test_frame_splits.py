"""Tests that each task computing history frames reads a bounded split of the stored orders."""

from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from tests.support.compare import values
from tests.support.tables import frame, marker, order
from tidebook.jobs.archive import ARCHIVE
from tidebook.operators.frames import build_poll_frames
from tidebook.schemas import RAW_POLLS
from tidebook.scratch import Scratch
from tidebook.sources.store import publish_table


def test_single_large_file_is_split_across_multiple_tasks(spark, output, monkeypatch):
    monkeypatch.setattr("tidebook.sources.store.ROW_GROUP_BYTES", 16 << 10)
    monkeypatch.setattr("tidebook.operators.dispersion.SPLIT_BYTES", 32 << 10)
    sides_df = frame(
        spark, ARCHIVE, [order(0, poll_id=1, buy=buy) for buy in (True, False)]
    )
    ids = explode(sequence(lit(1), lit(25_000)).cast("array<string>"))
    orders_df = publish_table(
        output, ARCHIVE, sides_df.withColumn("id", ids).coalesce(1)
    )
    original_save, partition_sizes = Scratch.save, []

    def spy_save(scratch, df):
        partition_sizes.extend(
            values(orders_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", spy_save)
    frames_df = build_poll_frames(
        orders_df, frame(spark, RAW_POLLS, [marker(1, 1)]), Scratch(spark)
    )
    assert values(frames_df, "all_count") == [50_000] and max(partition_sizes) < 15_000
