from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from crewledger.llm.blocks import BLOCK_BYTES_CONF
from crewledger.llm.routing import FAN_OUT_CONF


@pytest.fixture(scope="session")
def spread(spark: SparkSession) -> SparkSession:
    """Return a session forcing many blocks, multi-hop routing and shuffle joins on small data."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_CONF, "20000")
    session.conf.set(FAN_OUT_CONF, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
