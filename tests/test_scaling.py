"""Tests for query plan properties that small results cannot reveal: pushdown and skew handling."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from crewledger.operators.joins import lookup, salted_lookup, with_known_size
from crewledger.operators.skew import MIN_SLICE_ROWS_CONF
from crewledger.operators.windows import with_running_totals
from crewledger.reports.cost_breakdown import (
    cost_by_historical_department,
    cost_change_bridge,
)
from crewledger.reports.employee_pay import (
    accrual_by_employee,
    salary_segment_migration,
)
from crewledger.reports.employees import employee_core
from crewledger.reports.overview import latest_payments
from crewledger.reports.turnover import headcount_monthly
from tests.costs import measured
from tests.results import final_plan

ROWS = 120_000


@pytest.fixture(scope="module")
def scaled_down(spark):
    """Create a session with size thresholds low enough to treat ``ROWS`` rows as a large table."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.maxMetadataStringLength": "1000",
        MIN_SLICE_ROWS_CONF: "500",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def half_on_one_key(scaled_down):
    return scaled_down.range(0, ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 5000) AS key", "xxhash64(id) AS payload"
    )


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts().max() / ROWS


def test_lookup_against_aggregate_splits_hot_key(half_on_one_key):
    key_counts = half_on_one_key.groupBy("key").count()
    assert largest_task_share(half_on_one_key.join(key_counts, "key", "left")) > 0.5
    assert largest_task_share(lookup(half_on_one_key, key_counts, "key")) < 0.1


def test_aggregation_after_lookup_does_not_disable_skew_join(half_on_one_key):
    joined = lookup(half_on_one_key, half_on_one_key.groupBy("key").count(), "key")
    aggregated = joined.groupBy("key").agg(F.max("payload"), F.max("count"))
    assert "skew=true" in final_plan(aggregated)


def test_salting_splits_hot_key_when_aqe_cannot(half_on_one_key):
    # AQE splits skewed partitions by map task, so it cannot split the output of a single task.
    df = half_on_one_key.coalesce(1)
    lookup_df = df.sparkSession.range(1, 5000, 3).selectExpr(
        "id AS key", "-id AS value"
    )
    unsalted = lookup(df, lookup_df, "key")
    salted = salted_lookup(df, lookup_df, "key")
    assert largest_task_share(unsalted) > 0.5
    assert largest_task_share(salted) < 0.1
    assert salted.orderBy("id").toArrow() == unsalted.orderBy("id").toArrow()


def test_salting_preserves_matches_when_join_key_types_differ(half_on_one_key):
    lookup_df = half_on_one_key.sparkSession.range(5000).selectExpr(
        "CAST(id AS int) AS key"
    )
    assert salted_lookup(half_on_one_key, lookup_df, "key", "inner").count() == ROWS


def test_salting_is_skipped_for_broadcast_join(spark):
    df = spark.range(ROWS * 5).selectExpr("id", "id % 2 AS key")
    joined = salted_lookup(df, spark.range(2).toDF("key"), "key", "left_anti")
    assert "_salt" not in final_plan(joined)


def test_self_join_with_small_aggregate_avoids_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    df = session.range(ROWS).selectExpr("id", "id % 3 AS key")
    joined = lookup(df, with_known_size(df.groupBy("key").count()), "key")
    assert "ShuffleQueryStage" not in final_plan(joined.filter("id = count"))


def test_running_totals_split_skewed_group(half_on_one_key):
    totals = with_running_totals(half_on_one_key, ["key"], ["id"], {"number": lit(1)})
    assert largest_task_share(totals) < 0.1


@pytest.mark.parametrize(
    "report",
    [
        accrual_by_employee,
        cost_by_historical_department,
        employee_core,
        headcount_monthly,
        salary_segment_migration,
    ],
)
def test_report_plans_avoid_unscalable_operators(
    scaled_down, data_dir, tmp_path, report
):
    with measured(scaled_down, tmp_path / "log") as metrics:
        report(scaled_down, str(data_dir / "sf0.001")).collect()
    assert metrics.scanned
    for node, child in pairwise(metrics.nodes):
        assert (
            not node.startswith(("Broadcast", "CartesianProduct"))
            and "Python" not in node
        )
        assert "SinglePartition" not in node or "functions=[partial_" in child


def test_scan_uses_date_filter_pushdown_and_column_pruning(scaled_down, data_dir):
    plan = final_plan(cost_change_bridge(scaled_down, str(data_dir / "sf0.001")))
    assert "GreaterThanOrEqual(payment_date,2026-02-01)" in plan
    assert "ReadSchema: struct<id:bigint,position_id:bigint>" in plan


def test_latest_payments_avoids_global_sort_and_pushes_down_date_filter(
    scaled_down, data_dir
):
    plan = final_plan(latest_payments(scaled_down, str(data_dir / "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    assert "GreaterThanOrEqual(payment_date" in plan
