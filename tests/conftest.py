from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crewledger import build_session
from crewledger.operators.skew import MIN_SLICE_ROWS_CONF
from tests.records import write_company


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Skip checksum files, which would double the cost of the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Allow two attempts per task, so that failed tasks are retried as on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session with non-default settings that uses cluster-scale plans on small data.

    Automatic broadcast joins and partition coalescing are disabled, and even small groups are
    split into slices.
    """
    session = spark.newSession()
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        MIN_SLICE_ROWS_CONF: "2",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample deliveries", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def company(tmp_path: Path):
    """Provide a factory that writes rows as a new twelve-table dataset and returns its path."""
    dataset_ids = count(1)
    return lambda **rows: write_company(
        tmp_path / f"delivery-{next(dataset_ids)}", **rows
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")
