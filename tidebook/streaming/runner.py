"""Helpers for starting ``foreachBatch`` streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    interval: float | None,
) -> StreamingQuery:
    """Call ``process_batch`` with new or updated rows of ``stream_df`` every ``interval`` seconds.

    With ``None``, the query processes all available data and stops. In both modes, a restart from
    the same ``checkpoint_location`` resumes the query, replaying at most the interrupted batch.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(process_batch)
    )
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{round(interval * 1000)} milliseconds")
    with _with_default_conf(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.start()


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
