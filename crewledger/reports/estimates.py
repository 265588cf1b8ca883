"""Sketch-based reports that trade exact results for a cheap single-pass approximation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from crewledger import policy
from crewledger.functions.columns import clamp
from crewledger.functions.dates import (
    month_number,
    month_start,
    quarter_number,
    quarter_start,
)
from crewledger.functions.money import total_paid, truncate_amount
from crewledger.operators.departments import (
    get_current_positions,
    aggregate_pay_by_employee,
    with_department,
)
from crewledger.operators.joins import salted_lookup
from crewledger.policy import Period
from crewledger.schema import MONEY, SALARY
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import read_payments_in_periods
from crewledger.sources.warehouse import Source, open_tables, open_warehouse

# 2^14 registers give a standard error of 0.8% in 16 KB per department and month.
_SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1/1000.
_RANK_ACCURACY = 1000


def approx_people_paid(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate the distinct count of employees paid per department by month, quarter and year.

    One HyperLogLog sketch per department and month is stored as ``people_paid_monthly``. Longer
    periods are computed by merging those sketches, without rescanning the payroll table.
    """
    warehouse = open_warehouse(spark, source, target)
    with warehouse.change() as txn:
        employee_pay = aggregate_pay_by_employee(
            txn["payroll"], txn, month_number("payment_date")
        )
        monthly_sketches = employee_pay.groupBy(
            "department_name", month_start("period").alias("month_start")
        ).agg(
            F.sum("payments").alias("payments"),
            hll_sketch_agg("employee_id", _SKETCH_BITS).alias("people"),
        )
        txn.replace("people_paid_monthly", monthly_sketches)
    return estimate_payees_by_period(warehouse.tables["people_paid_monthly"])


def estimate_payees_by_period(
    monthly_sketches: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Merge stored monthly sketches into an estimate for each calendar period of each grain."""
    periods = (
        struct(
            lit(grain).alias("grain"), trunc("month_start", grain).alias("period_start")
        )
        for grain in grains
    )
    return (
        monthly_sketches.select("*", inline(array(*periods)))
        .groupBy("department_name", "grain", "period_start")
        .agg(
            F.sum("payments").alias("payments"),
            hll_sketch_estimate(hll_union_agg("people")).alias("people_estimate"),
        )
    )


def approx_pay_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 95),
) -> DataFrame:
    """Estimate percentiles of the positive salary payments per department and quarter."""
    tables = open_tables(spark, source)
    amount = col("amount")
    salaries = tables["payroll"].filter((col("payment_type") == SALARY) & (amount > 0))
    probabilities = [percentile / 100 for percentile in percentiles]
    salary_stats = (
        salted_lookup(salaries, get_current_positions(tables), "employee_id", "inner")
        .transform(with_department, tables)
        .groupBy("department_name", quarter_number("payment_date").alias("quarter"))
        .agg(
            count("*").alias("payments"),
            F.min(amount).alias("lowest"),
            F.max(amount).alias("highest"),
            percentile_approx(
                amount.cast("double"), probabilities, _RANK_ACCURACY
            ).alias("estimates"),
        )
    )
    # The sketch stores doubles, so rounding can put a very large amount outside the group's range.
    estimates = (
        clamp(
            coalesce(col("estimates")[index].try_cast(MONEY), "highest"),
            col("lowest"),
            col("highest"),
        ).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return salary_stats.select(
        "department_name",
        quarter_start("quarter").alias("quarter_start"),
        "payments",
        *estimates,
    )


def approx_salary_segments(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = policy.CURRENT_ACCRUAL,
    segments: int = len(policy.PAY_SEGMENTS),
) -> DataFrame:
    """Assign employees to company-wide pay quartiles using approximate thresholds.

    Segment 1 is the highest paid. Unlike an exact ntile, this needs no sort and always assigns
    equal pay to the same segment.
    """
    tables = open_tables(spark, source)
    employee_totals = materialize(
        read_payments_in_periods(tables, period)
        .groupBy("employee_id")
        .agg(truncate_amount(total_paid()).alias("quarter_total"))
        .filter(col("quarter_total") > 0)
        .join(tables["employees"].select(col("id").alias("employee_id")), "employee_id")
    )
    probabilities = [i / segments for i in range(1, segments)]
    thresholds = employee_totals.agg(
        percentile_approx("quarter_total", probabilities, _RANK_ACCURACY)
    ).first()[0]
    below_threshold_flags = (
        (col("quarter_total") < threshold).cast("int") for threshold in thresholds or ()
    )
    return employee_totals.withColumn("segment", sum(below_threshold_flags, lit(1)))
