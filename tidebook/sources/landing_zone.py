"""Landing zone that stores raw fetched polls unmodified, for scanners to read and replay."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, octet_length

from tidebook import filesystem
from tidebook.operators.keyset import KeySet
from tidebook.schemas import BIGINT, FEED_POLLS, MARKER_KEY, STRING, TableSchema
from tidebook.sources.feed import FETCHED_PAGES
from tidebook.sources.store import PartFolder, TableStore

LANDED_MARKERS = TableSchema(
    "landed_markers",
    dict(FEED_POLLS.types, page_count=BIGINT, body_bytes=BIGINT, pages_part=STRING),
)
RECEIPT_SCHEMA = "poll_id BIGINT"


class LandingZone(PartFolder):
    """Stores raw pages, a log of fully landed markers, and a *receipt* file per complete poll.

    Receipts are written last and atomically, so a stream of receipts contains only complete polls.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._receipts = f"{self.location}/receipts"
        filesystem.make_directory(spark, self._receipts)

    def markers(self) -> DataFrame:
        """Return the landed markers with their page counts and total body sizes."""
        return TableStore(self.spark, self.location).read(LANDED_MARKERS)

    def land(self, markers: DataFrame, pages: DataFrame) -> None:
        """Write all pages for ``markers``, then commit the markers atomically."""
        part = f"landing-{uuid.uuid4().hex}"
        store = TableStore(self.spark, self.location)
        self.write_part(FETCHED_PAGES, part, pages)
        page_stats = (
            self.read_parts(FETCHED_PAGES, [part])
            .groupBy(*MARKER_KEY)
            .agg(
                count("*").alias("page_count"),
                F.sum(octet_length("body")).alias("body_bytes"),
            )
        )
        landed_markers = markers.join(page_stats, MARKER_KEY, "left").fillna(0)
        store.append_log(
            LANDED_MARKERS, landed_markers.withColumn("pages_part", lit(part))
        )
        store.publish()
        store.expire()

    def announce(self, poll_ids: list[int]) -> None:
        """Write receipts to mark polls complete. A poll that has gained regions gets a new one."""
        region_counts = (
            self.markers()
            .filter(col("poll_id").isin(poll_ids))
            .groupBy("poll_id")
            .count()
        )
        for poll_id, region_count in sorted(region_counts.collect()):
            path = f"{self._receipts}/{poll_id:020d}-{region_count}.json"
            if not filesystem.exists(self.spark, path):
                filesystem.create_text(
                    self.spark, path, json.dumps({"poll_id": poll_id})
                )

    def newest_poll(self) -> list[int]:
        """Return a list containing the highest landed poll id, or an empty list if none exists."""
        return [row.poll_id for row in self.markers().orderBy(desc("poll_id")).take(1)]

    def receipt_stream(self, polls_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(RECEIPT_SCHEMA)
        return reader.option("maxFilesPerTrigger", polls_per_batch).json(self._receipts)

    def polls(self, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the markers and pages for a batch of ``receipts``, without listing other parts."""
        poll_keys = KeySet(receipts, "poll_id")
        markers = poll_keys.select(self.markers())
        parts = [
            row.pages_part for row in markers.select("pages_part").distinct().collect()
        ]
        pages = poll_keys.select(self.read_parts(FETCHED_PAGES, parts))
        return markers.select(FEED_POLLS.columns), pages.drop("part")
