"""Tests that high-cardinality aggregations scale by adding tasks while task size stays bounded."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from crewledger.operators.partitions import num_tasks_for_table
from crewledger.operators.skew import MIN_SLICE_ROWS_CONF
from crewledger.payroll.audits import duplicate_payments
from crewledger.payroll.statements import prorated_salaries
from crewledger.reports.cost_breakdown import cost_by_historical_department
from crewledger.sources.scratch import materialize
from crewledger.sources.warehouse import open_tables
from tests.costs import measured

ROWS_PER_TASK = 1000


@pytest.fixture(scope="module")
def narrow(spark):
    """Create a session with far too few shuffle partitions for the data volume."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.crewledger.taskRows", str(ROWS_PER_TASK))
    return session


def make_employee_tables(spark, num_employees):
    """Build tables for ``num_employees`` employees, each with one open salary version."""
    ids = spark.range(num_employees)
    return {
        "employees": ids.selectExpr(
            "id",
            "101L AS position_id",
            "DATE '2024-01-01' AS hire_date",
            "date(NULL) dismiss_date",
        ),
        "salary_history": ids.selectExpr(
            "id",
            "id AS employee_id",
            "101L AS position_id",
            "CAST(100 AS decimal(18,2)) AS salary_amount",
            "DATE '2024-01-01' AS date_from",
            "date(NULL) AS date_to",
        ),
    }


def make_payroll(spark, num_employees):
    """Build a payroll with one salary payment per employee on each of 24 days in one quarter."""
    return spark.range(0, 24 * num_employees, numPartitions=2).selectExpr(
        "id",
        "id div 24 AS employee_id",
        "'Salary' AS payment_type",
        "CAST(100 AS decimal(18,2)) AS amount",
        "date_add(DATE '2025-01-01', int(id % 24)) AS payment_date",
        "bigint(NULL) AS bonus_type_id",
    )


@pytest.mark.parametrize("people", [250, 1000])
def test_salary_proration_bounds_groups_per_task(narrow, tmp_path, people):
    with measured(narrow, tmp_path / "log") as metrics:
        result = prorated_salaries(
            narrow, make_employee_tables(narrow, people), today=date(2025, 12, 31)
        )
        assert result.toArrow()["earned"].to_pylist() == [100] * 24 * people
    assert 0 < metrics.most_groups < 2 * ROWS_PER_TASK
    assert metrics.shuffled < 12 * people


@pytest.mark.parametrize("people", [250, 1000])
def test_historical_cost_report_bounds_groups_per_task(
    narrow, company, tmp_path, people
):
    tables = {**open_tables(narrow, company()), **make_employee_tables(narrow, people)}
    tables["payroll"] = make_payroll(narrow, people)
    with measured(narrow, tmp_path / "log") as metrics:
        department_costs = cost_by_historical_department(narrow, tables).collect()
    assert department_costs == [
        ("Board", date(2025, 1, 1), 24 * people, 2400 * people, 0)
    ]
    assert 0 < metrics.most_groups < 2 * ROWS_PER_TASK


def test_payroll_without_size_statistics_is_partitioned_by_row_count(
    narrow, company, tmp_path
):
    payments = make_payroll(narrow, 250)
    tables = {**open_tables(narrow, company()), **make_employee_tables(narrow, 250)}
    tables["payroll"] = narrow.createDataFrame(payments.rdd, payments.schema)
    with measured(narrow, tmp_path / "log") as metrics:
        assert cost_by_historical_department(narrow, tables).first().payments == 6000
    assert 0 < metrics.most_groups < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("people", [250, 1000])
def test_duplicate_detection_bounds_groups_per_task(narrow, tmp_path, people):
    payments = make_payroll(narrow, people)
    duplicate_df = payments.filter("id = 24").withColumn("id", col("id") + 10**6)
    with measured(narrow, tmp_path / "log") as metrics:
        duplicates = duplicate_payments(
            narrow, {"payroll": payments.union(duplicate_df)}
        ).collect()
    assert duplicates == [(24, 1, "Salary", 100, date(2025, 1, 1), None, 2, 100)]
    assert 0 < metrics.most_groups < 2 * ROWS_PER_TASK


def test_skewed_duplicates_are_split_across_tasks_and_fully_counted(spark, tmp_path):
    session = spark.newSession()
    day = date(2025, 1, 1)
    session.conf.set("spark.crewledger.taskRows", str(ROWS_PER_TASK))
    session.conf.set(MIN_SLICE_ROWS_CONF, "500")
    skewed_employee_id = expr(
        "CASE WHEN id >= 12000 THEN -1 WHEN id = 9 THEN 8 ELSE id END"
    )
    payments = make_payroll(session, 1000).withColumn("payment_date", lit(day))
    tables = {
        "payroll": materialize(payments.withColumn("employee_id", skewed_employee_id))
    }
    with measured(session, tmp_path / "log") as metrics:
        duplicates = duplicate_payments(session, tables).collect()
    assert sorted(duplicates) == [
        (8, 8, "Salary", 100, day, None, 2, 100),
        (12_000, -1, "Salary", 100, day, None, 12_000, 1_199_900),
    ]
    assert metrics.largest_task < 4 * ROWS_PER_TASK


def test_task_count_scales_with_rows_and_plateaus_at_bypass_threshold(narrow):
    scale_factors = [50, 300, 1600, 1601, 50_000]
    task_counts = [
        num_tasks_for_table(narrow.range(factor * ROWS_PER_TASK))
        for factor in scale_factors
    ]
    assert task_counts == [50, 200, 200, 1601, 50_000]
