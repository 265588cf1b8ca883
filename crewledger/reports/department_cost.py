"""Quarterly department payroll costs on a cash and an accrual basis.

The cash basis assigns a payment to the quarter in which it was paid, the accrual basis to the
quarter in which it was earned. A raise therefore shows in full on the accrual basis first.
Payments are attributed to the employee's current department and excluded if there is none.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    to_json,
    when,
)

from crewledger import policy
from crewledger.functions.dates import (
    calendar_period,
    month_number,
    quarter_number,
    quarter_of_month,
    quarter_start,
    is_in_period,
)
from crewledger.functions.money import (
    growth_rate,
    ratio,
    total_or_zero,
    integer_divide,
    truncate_amount,
)
from crewledger.operators.departments import (
    get_current_positions,
    aggregate_pay_by_department,
    with_department,
)
from crewledger.operators.joins import fits_broadcast
from crewledger.policy import Period
from crewledger.schema import MONEY_TOTAL
from crewledger.sources.scratch import materialize, materialize_with_metrics
from crewledger.sources.snapshot import Tables, read_payments_in_periods
from crewledger.sources.warehouse import Source, open_tables


def cashflow_by_department(
    spark: SparkSession,
    source: Source,
    *,
    quarter: date = policy.CASH_QUARTER_START,
    adjacent_only: bool = False,
) -> DataFrame:
    """Report cash paid per department in the calendar quarter containing the date ``quarter``.

    Growth is relative to the department's most recent prior quarter with payments. With
    ``adjacent_only`` it is null unless that is the immediately preceding quarter.
    """
    current_quarter = calendar_period(quarter, months=3)
    previous_start = calendar_period(
        current_quarter.first - timedelta(days=1), months=3
    ).first
    return _build_quarter_report(
        open_tables(spark, source),
        period=quarter_number("payment_date") - quarter_number(lit(quarter)),
        recent=[Period(previous_start, current_quarter.last)],
        fallback=None if adjacent_only else col("payment_date") < previous_start,
    )


def accrual_by_department(
    spark: SparkSession,
    source: Source,
    *,
    current: Period = policy.CURRENT_ACCRUAL,
    previous: Period = policy.PREVIOUS_ACCRUAL,
    adjacent_only: bool = False,
) -> DataFrame:
    """Report accrued pay per department for a quarter, specified by its payment date range.

    Growth is relative to the ``previous`` period. A department with no payments in that period
    falls back to all its other payments, or gets null growth with ``adjacent_only``.
    """
    in_current = is_in_period("payment_date", current)
    in_previous = is_in_period("payment_date", previous)
    return _build_quarter_report(
        open_tables(spark, source),
        period=when(in_current, 0).when(in_previous, -1).otherwise(-2),
        recent=[current, previous],
        fallback=None if adjacent_only else ~(in_current | in_previous),
    )


def _build_quarter_report(
    tables: Tables, period: Column, recent: Sequence[Period], fallback: Column | None
) -> DataFrame:
    """Compare department costs in ``period`` 0 with the latest prior period that has payments.

    The baseline is nearly always period -1, so initially only those two periods (``recent``) are
    read. The ``fallback`` payments can span years and are included only if a department has no
    baseline.
    """
    is_current = col("period") == 0
    current_departments, previous_departments = (
        collect_set(when(cond, col("department_name")))
        for cond in (is_current, ~is_current)
    )
    costs, metrics = materialize_with_metrics(
        aggregate_pay_by_department(
            read_payments_in_periods(tables, *recent), tables, period
        ),
        without_comparison=to_json(
            array_except(current_departments, previous_departments)
        ),
    )
    if fallback is not None and (
        fallback_departments := json.loads(metrics["without_comparison"])
    ):
        employees = with_department(get_current_positions(tables), tables)
        employees = employees.filter(col("department_name").isin(fallback_departments))
        employee_ids = materialize(employees.select("employee_id"))
        fallback_payments = tables["payroll"].filter(fallback)
        # If the ids are too large to broadcast, aggregating all payments is cheaper than a shuffle join.
        if fits_broadcast(employee_ids):
            fallback_payments = fallback_payments.join(
                employee_ids, "employee_id", "left_semi"
            )
        costs = costs.union(
            aggregate_pay_by_department(fallback_payments, tables, period)
        )

    # Compute the lag before the filter, as growth needs prior periods; compute shares after it.
    previous_total = lag("total_amount").over(
        Window.partitionBy("department_name").orderBy("period")
    )
    budget = F.sum("quarter_total").over(Window.partitionBy("period"))
    return (
        costs.withColumns(
            {"before": previous_total, "quarter_total": truncate_amount("total_amount")}
        )
        .filter(is_current)
        .withColumn("budget", budget)
        .select(
            "department_name",
            "staff_count",
            "quarter_total",
            growth_rate("total_amount", "before").alias("qoq_rate"),
            integer_divide("quarter_total", col("staff_count") * 3).alias(
                "avg_monthly_pay"
            ),
            ratio("quarter_total", "budget").alias("budget_share"),
        )
        .orderBy(desc("quarter_total"), "department_name")
    )


def cashflow_quarterly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report each department's quarterly cash payroll with QoQ and YoY growth rates.

    Gaps between quarters with payments are zero-filled, so the lags align with the calendar.
    """
    tables = open_tables(spark, source)
    quarterly_totals = aggregate_pay_by_department(
        tables["payroll"], tables, quarter_number("payment_date")
    )

    next_period = lead("period").over(
        Window.partitionBy("department_name").orderBy("period")
    )
    has_payments = col("quarter") == col("period")
    measures = ("staff_count", "total_amount")
    filled_quarters = (
        quarterly_totals.withColumn("until", coalesce(next_period - 1, "period"))
        .withColumn("quarter", explode(sequence("period", "until")))
        .withColumns(
            {name: when(has_payments, col(name)).otherwise(0) for name in measures}
        )
    )

    department_window = Window.partitionBy("department_name").orderBy("quarter")
    return filled_quarters.withColumns(
        {
            "quarter_before": lag("total_amount", 1).over(department_window),
            "year_before": lag("total_amount", 4).over(department_window),
            "budget": F.sum("total_amount").over(Window.partitionBy("quarter")),
        }
    ).select(
        "department_name",
        quarter_start("quarter").alias("quarter_start"),
        *measures,
        growth_rate("total_amount", "quarter_before", places=4, digits=28).alias(
            "qoq_rate"
        ),
        growth_rate("total_amount", "year_before", places=4, digits=28).alias(
            "yoy_rate"
        ),
        ratio("total_amount", "budget", places=4, digits=28).alias("budget_share"),
    )


def cash_versus_accrual(spark: SparkSession, source: Source) -> DataFrame:
    """Compare cash-basis and accrual-basis payroll per department and quarter."""
    tables = open_tables(spark, source)
    cash_quarter = quarter_of_month("period")
    accrual_quarter = quarter_of_month(col("period") - policy.ACCRUAL_LAG_MONTHS)
    quarter = col("quarter")
    return (
        aggregate_pay_by_department(
            tables["payroll"], tables, month_number("payment_date")
        )
        .withColumn("quarter", explode(sequence(accrual_quarter, cash_quarter)))
        .groupBy("department_name", quarter_start(quarter).alias("quarter_start"))
        .agg(
            total_or_zero("total_amount", quarter == cash_quarter).alias("cash_total"),
            total_or_zero("total_amount", quarter == accrual_quarter).alias(
                "accrual_total"
            ),
        )
        .withColumn(
            "difference", (col("accrual_total") - col("cash_total")).cast(MONEY_TOTAL)
        )
    )
