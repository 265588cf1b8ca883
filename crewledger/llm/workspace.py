"""Temporary storage for an operator's intermediate tables."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crewledger.sources.files import SharedPath
from crewledger.sources.scratch import scratch_path


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that is deleted when the ``with`` block ends.

    Its tables cut the lineage and survive the loss of executors. A result that is to outlive the
    block must be written elsewhere, with ``materialize``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_path(spark, "workspace")
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        SharedPath(self._spark, self._folder).delete()

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the workspace and read it back, so it is computed only once."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def measured_table(self, df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Like ``table``, but also return an integer metric observed on write (0 if null)."""
        observation = Observation()
        table = self.table(df.observe(observation, metric.alias("value")))
        return table, observation.get["value"] or 0
