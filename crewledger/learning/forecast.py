"""Forecast each department's monthly payroll from all of its earlier months.

Regular pay is modelled as a level and a constant growth rate. Both are medians, so that a month
with a mistyped amount does not distort the forecast:

* Growth is the median year-over-year change, which includes annual raises, or the month-over-month
  change if the history is short. It is shrunk toward zero, more strongly with fewer months.
* The level is the weighted median of all months, each projected forward at that growth rate.
  Recent months weigh most, but the last one alone has less than half of the total weight.

Quarterly and annual bonuses are forecast as a share of regular pay, estimated from the same
calendar month of all earlier years.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lead,
    lit,
    log,
    median,
    nullifzero,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from crewledger import policy
from crewledger.functions.dates import month_number, month_of, month_start
from crewledger.functions.money import total, total_or_zero, total_paid
from crewledger.operators.departments import with_current_department
from crewledger.schema import ANNUAL_BONUS, QUARTERLY_BONUS
from crewledger.sources.scratch import materialize
from crewledger.sources.warehouse import Source, open_tables

# Weight of the zero-growth prior, in months of observations.
_GROWTH_PRIOR_MONTHS = 2
# A month's weight in the level, relative to that of the following month.
_RECENCY_DECAY = 0.6
# How far the denominator of a seasonal share is shrunk toward the median monthly regular pay.
_SEASON_SHRINKAGE = 0.25


def payroll_cost_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = policy.CURRENT_ACCRUAL.first,
    months: int = 3,
) -> DataFrame:
    """Return each department's forecast and actual payroll over a horizon of ``months`` months.

    The forecast uses only payments from before ``first_month``, and covers the departments that
    have at least one.
    """
    if not 1 <= months <= 12:
        raise ValueError("the forecast covers 1 to 12 months")
    tables = open_tables(spark, source)
    origin = month_of(first_month)
    offset = col("offset")
    is_seasonal = col("bonus_type_id").isin(QUARTERLY_BONUS, ANNUAL_BONUS)
    # Month offsets are relative to the first forecast month.
    monthly_totals = materialize(
        tables["payroll"]
        .filter(col("payment_date") < month_start(lit(origin + months)))
        .groupBy("employee_id", (month_number("payment_date") - origin).alias("offset"))
        .agg(total_paid().alias("paid"), total_paid(is_seasonal).alias("seasonal"))
        .transform(with_current_department, tables)
        .groupBy("department_name", "offset")
        .agg(total("paid").alias("paid"), total_or_zero("seasonal").alias("seasonal"))
    )

    history = _build_monthly_history(monthly_totals)
    forecast = col("level") * exp(col("growth") * offset) * (1 + zeroifnull("share"))
    return (
        _fit_trends(history)
        .withColumn("offset", explode(sequence(lit(0), lit(months - 1))))
        .join(_compute_seasonal_shares(history), ["department_name", "offset"], "left")
        .join(monthly_totals, ["department_name", "offset"], "left")
        .select(
            "department_name",
            month_start(offset + origin).alias("month_start"),
            coalesce("paid", lit(0)).alias("actual_total"),
            F.round(forecast, 2).alias("forecast_total"),
        )
    )


def _build_monthly_history(monthly_totals: DataFrame) -> DataFrame:
    """Return gap-filled monthly ``regular`` and ``seasonal`` pay per department, floored at 0."""
    offset = col("offset")
    dept_window = Window.partitionBy("department_name")
    next_paid_offset = lead(offset, default=0).over(dept_window.orderBy(offset))
    components = {"regular": col("paid") - col("seasonal"), "seasonal": col("seasonal")}
    amounts = (
        greatest(
            when(col("month") == offset, component.cast("double")), lit(0.0)
        ).alias(name)
        for name, component in components.items()
    )
    return (
        monthly_totals.filter(offset < 0)
        .withColumn("until", next_paid_offset - 1)
        .withColumn("month", explode(sequence(offset, "until")))
        .select("department_name", col("month").alias("offset"), *amounts)
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit the monthly log ``growth`` of regular pay and its ``level`` at offset 0 by department."""
    offset = col("offset")
    dept_window = Window.partitionBy("department_name")
    log_pay = log("regular")
    log_changes = {
        f"change_over_{lag}": (
            log_pay - F.lag(log_pay, lag).over(dept_window.orderBy(offset))
        )
        / lag
        for lag in (12, 1)
    }
    observed_growth = coalesce(
        *(median(name).over(dept_window) for name in log_changes)
    )
    n_paid_months = count(log_pay).over(dept_window)
    growth = observed_growth * n_paid_months / (n_paid_months + _GROWTH_PRIOR_MONTHS)
    weight = F.pow(_RECENCY_DECAY, -offset)
    cumulative_weight = F.sum(weight).over(dept_window.orderBy("carried"))
    return (
        history.withColumns(log_changes)
        .withColumn("growth", zeroifnull(growth))
        .withColumn("carried", zeroifnull(exp(log_pay - col("growth") * offset)))
        .withColumn(
            "in_upper_half", 2 * cumulative_weight >= F.sum(weight).over(dept_window)
        )
        .filter("in_upper_half")
        .groupBy("department_name", "growth")
        .agg(F.min("carried").alias("level"))
    )


def _compute_seasonal_shares(history: DataFrame) -> DataFrame:
    """Compute seasonal pay as a ``share`` of regular pay per department and ``offset`` (0-11)."""
    nonzero_pay = nullifzero("regular")
    median_pay = median(nonzero_pay).over(Window.partitionBy("department_name"))
    base = (1 - _SEASON_SHRINKAGE) * col("regular") + _SEASON_SHRINKAGE * median_pay
    return (
        history.withColumn("base", base)
        .groupBy("department_name", pmod("offset", lit(12)).alias("offset"))
        .agg(try_divide(F.sum("seasonal"), F.sum("base")).alias("share"))
    )
