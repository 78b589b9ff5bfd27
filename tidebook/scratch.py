"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidebook import filesystem
from tidebook.session import ROW_GROUP_BYTES, is_single_process


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave that setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidebook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tidebook-{uuid.uuid4().hex}"


class Scratch:
    """A dedicated directory for one job's intermediate results.

    Materializing a table truncates its lineage, lets it survive executor loss, and gives Spark size
    statistics for choosing a join strategy. As a context manager, it deletes the directory on exit.
    Otherwise the directory remains until the application ends, so results can be read later.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._system, self._own_folder = filesystem.resolve_path(spark, self._folder)
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` and return a DataFrame that reads the result."""
        return self._saved(df)

    def save_by(self, df: DataFrame, column: str) -> DataFrame:
        """Like :meth:`save`, but partition by a low-cardinality ``column`` to enable pruning."""
        return self._saved(df, column).select(df.columns)

    def _saved(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            *partition_cols
        ).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._own_folder, True)
        self._system.cancelDeleteOnExit(self._own_folder)
