"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crewledger.sources.files import SharedPath

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access and that survives executor loss."""
    return f"{_temporary_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch tables to a temporary directory that is deleted on exit."""
    temp_dir = scratch_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        SharedPath(spark, temp_dir).delete()


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _local_temp_folder()).rstrip('/')}/{sc.applicationId}"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="crewledger-")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, so it is computed once.

    This truncates the lineage and survives executor loss. Unlike caching, it also gives the
    optimizer accurate size statistics, and each downstream read benefits from column pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_exprs)), observation.get
