"""Employee pay rankings, segments and peer comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    element_at,
    lag,
    lit,
    when,
)

from crewledger import policy
from crewledger.functions.dates import (
    accrual_quarter_number,
    calendar_years_between,
    quarter_start,
    is_in_period,
)
from crewledger.functions.money import growth_rate, ratio, total_paid, truncate_amount
from crewledger.functions.people import full_name, is_active
from crewledger.operators.departments import get_current_positions, with_department
from crewledger.operators.joins import lookup, with_known_size
from crewledger.operators.numbering import number_rows_within_group, with_ntile
from crewledger.operators.windows import with_running_totals
from crewledger.policy import Period
from crewledger.sources.scratch import materialize, materialize_with_metrics
from crewledger.sources.snapshot import read_payments_in_periods
from crewledger.sources.warehouse import Source, open_tables


def accrual_by_employee(
    spark: SparkSession,
    source: Source,
    *,
    current: Period = policy.CURRENT_ACCRUAL,
    previous: Period = policy.PREVIOUS_ACCRUAL,
    today: date = policy.TODAY,
    segments: Sequence[str] = policy.PAY_SEGMENTS,
    adjacent_only: bool = False,
) -> DataFrame:
    """Report each employee's quarterly pay, growth, pay segment and department budget share.

    Segments are equal-sized company-wide buckets, with ties broken by ascending id. Growth is
    relative to the ``previous`` period. An employee with no payments in that period falls back
    to all their other payments. With ``adjacent_only`` those are neither used nor read.
    """
    tables = open_tables(spark, source)
    in_current = is_in_period("payment_date", current)
    in_previous = is_in_period("payment_date", previous)
    payments = (
        read_payments_in_periods(tables, current, previous)
        if adjacent_only
        else tables["payroll"]
    )
    employee_totals = (
        payments.groupBy("employee_id")
        .agg(
            total_paid(in_current).alias("now"),
            coalesce(total_paid(in_previous), total_paid(~in_current)).alias("before"),
        )
        .withColumn("quarter_total", truncate_amount("now"))
        .filter(col("quarter_total") > 0)
        .join(get_current_positions(tables), "employee_id")
    )
    quarterly_pay, metrics = materialize_with_metrics(
        with_department(employee_totals, tables, "left").select(
            "employee_id",
            "department_name",
            "position_name",
            "quarter_total",
            growth_rate("now", "before").alias("qoq_rate"),
            lit(current.first).alias("quarter"),
        ),
        rows=count("*"),
    )
    segmented_pay = _with_segments(
        quarterly_pay, "quarter_total", len(segments), "segment", metrics["rows"]
    )
    budgets = quarterly_pay.groupBy("department_name").agg(
        F.sum("quarter_total").alias("budget")
    )
    employees = tables["employees"].select(
        col("id").alias("employee_id"),
        full_name().alias("full_name"),
        calendar_years_between("hire_date", today).alias("seniority_years"),
    )
    return (
        lookup(
            segmented_pay, with_known_size(budgets), "department_name", match_nulls=True
        )
        .join(employees, "employee_id")
        .select(
            "employee_id",
            "full_name",
            "department_name",
            "position_name",
            "seniority_years",
            "quarter_total",
            "qoq_rate",
            element_at(lit(list(segments)), col("segment")).alias("salary_segment"),
            ratio("quarter_total", "budget").alias("dept_budget_share"),
        )
        .orderBy("department_name", desc("quarter_total"), "employee_id")
    )


def _with_segments(
    df: DataFrame, amount_col: str, segments: int, output_col: str, row_count: int
) -> DataFrame:
    """Assign ntile segments per ``quarter``, ordered by descending amount, then employee id."""
    with_sort_key = df.withColumn("negated", -col(amount_col))
    return with_ntile(
        with_sort_key,
        "quarter",
        ["negated", "employee_id"],
        segments,
        output_col,
        row_count,
    )


def salary_segment_migration(
    spark: SparkSession, source: Source, *, segments: int = len(policy.PAY_SEGMENTS)
) -> DataFrame:
    """Count transitions between company-wide pay quartiles across consecutive accrual quarters.

    Segment 1 is the highest paid. ``from_segment`` is 0 for employees with no earnings in the
    previous quarter.
    """
    quarterly_pay, metrics = materialize_with_metrics(
        open_tables(spark, source)["payroll"]
        .groupBy("employee_id", accrual_quarter_number("payment_date").alias("quarter"))
        .agg(truncate_amount(total_paid()).alias("earned"))
        .filter(col("earned") > 0),
        rows=count("*"),
    )

    employee_window = Window.partitionBy("employee_id").orderBy("quarter")
    is_consecutive = lag("quarter").over(employee_window) == col("quarter") - 1
    from_segment = when(
        is_consecutive, lag("to_segment").over(employee_window)
    ).otherwise(0)
    return (
        _with_segments(quarterly_pay, "earned", segments, "to_segment", metrics["rows"])
        .withColumn("from_segment", from_segment)
        .groupBy(
            quarter_start("quarter").alias("quarter_start"),
            "from_segment",
            "to_segment",
        )
        .agg(count("*").alias("people"), F.sum("earned").alias("total_amount"))
    )


def salary_rank_in_department(spark: SparkSession, source: Source) -> DataFrame:
    """Dense-rank active employees by descending salary within each department.

    Only distinct salaries are ranked, which avoids sorting every row of a large department.
    Null salaries rank last, and employees without a department form one group.
    """
    tables = open_tables(spark, source)
    join_keys = ["department_name", "salary"]
    employees = with_department(
        tables["employees"].filter(is_active()), tables, "left"
    ).select(col("id").alias("employee_id"), *join_keys)
    ranks = number_rows_within_group(
        employees.select(*join_keys).distinct(),
        ["department_name"],
        [desc("salary")],
        "salary_rank",
    )
    return lookup(
        employees,
        with_known_size(ranks.drop("group_size")),
        join_keys,
        match_nulls=True,
    )


def pay_versus_position_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each active employee's salary with the exact median for their position.

    The median is derived from a cumulative count over the position's distinct salaries, so no
    task has to hold all rows for a position.
    """
    join_keys = ["position_id", "salary"]
    employees = (
        open_tables(spark, source)["employees"]
        .filter(is_active() & col("position_id").isNotNull() & (col("salary") > 0))
        .select(col("id").alias("employee_id"), *join_keys)
    )
    salary_counts = materialize(
        employees.groupBy(*join_keys).agg(count("*").alias("people"))
    )
    position_counts = salary_counts.groupBy("position_id").agg(
        F.sum("people").alias("peers")
    )
    running_counts = with_running_totals(
        salary_counts, ["position_id"], ["salary"], {"up_to": col("people")}
    )
    running_counts = running_counts.withColumn(
        "peers_below", col("up_to") - col("people")
    )

    # The midpoint falls within one salary's cumulative range, or on the boundary between two.
    medians = (
        lookup(running_counts, with_known_size(position_counts), "position_id")
        .filter(col("peers").between(col("peers_below") * 2, col("up_to") * 2))
        .groupBy("position_id", "peers")
        .agg(avg("salary").cast("decimal(19,3)").alias("median_salary"))
    )
    return lookup(
        lookup(employees, running_counts, join_keys),
        with_known_size(medians),
        "position_id",
    ).select(
        "employee_id",
        *join_keys,
        "peers",
        "median_salary",
        ratio(col("salary") * 2, col("median_salary") * 2, places=4, digits=28).alias(
            "pay_ratio"
        ),
        "peers_below",
    )
