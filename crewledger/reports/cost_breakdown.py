"""Department payroll cost breakdowns and variance analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, year

from crewledger import policy, schema
from crewledger.functions.columns import clamp, first_match
from crewledger.functions.dates import (
    calendar_years_between,
    quarter_number,
    quarter_start,
    is_in_period,
)
from crewledger.functions.money import growth_rate, total, total_or_zero, total_paid
from crewledger.functions.people import fits_history_percent, is_active
from crewledger.operators.departments import (
    get_current_positions,
    with_current_department,
    with_department,
)
from crewledger.operators.joins import Salting
from crewledger.operators.partitions import num_tasks_for_table
from crewledger.operators.timeline import (
    covers,
    latest_version_value,
    join_version_as_of,
)
from crewledger.policy import Indexation, Period
from crewledger.sources.snapshot import read_payments_in_periods
from crewledger.sources.warehouse import Source, open_tables
from crewledger.staffing.raises import build_indexation_update, preview_terms_update

UNASSIGNED = "(unassigned)"

_BONUS_COLUMNS = {
    "monthly_bonus": schema.MONTHLY_BONUS,
    "quarterly_bonus": schema.QUARTERLY_BONUS,
    "annual_bonus": schema.ANNUAL_BONUS,
    "merit_bonus": schema.MERIT_BONUS,
}


def bonus_mix_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each department's annual payroll into salary, bonus types and other pay.

    Other pay includes misspelt payment types and unknown bonus types, so the categories sum to
    the total.
    """
    tables = open_tables(spark, source)
    is_bonus = col("payment_type") == schema.BONUS
    conditions = {"salary_total": col("payment_type") == schema.SALARY}
    conditions |= {
        name: is_bonus & (col("bonus_type_id") == type_id)
        for name, type_id in _BONUS_COLUMNS.items()
    }
    category_cols = [*conditions, "other_total"]
    category_index = first_match(
        ((cond, i) for i, cond in enumerate(conditions.values())), len(conditions)
    )
    return (
        tables["payroll"]
        .withColumn("part", category_index)
        .groupBy("employee_id", year("payment_date").alias("pay_year"))
        .agg(
            *(
                total_paid(col("part") == i).alias(name)
                for i, name in enumerate(category_cols)
            )
        )
        .transform(with_current_department, tables)
        .groupBy("department_name", "pay_year")
        .agg(
            *(total_or_zero(name).alias(name) for name in category_cols),
            count(coalesce(*_BONUS_COLUMNS)).alias("bonus_recipients"),
        )
    )


def cost_change_bridge(
    spark: SparkSession,
    source: Source,
    *,
    current: Period = policy.CURRENT_ACCRUAL,
    previous: Period = policy.PREVIOUS_ACCRUAL,
) -> DataFrame:
    """Break down each department's payroll change from ``previous`` (q1) to ``current`` (q2).

    Joiners were paid only in the later period and leavers only in the earlier one. The change
    for all other employees is split into salary and other pay. The four effects sum to the
    difference between the totals.
    """
    tables = open_tables(spark, source)
    in_q1 = is_in_period("payment_date", previous)
    in_q2 = is_in_period("payment_date", current)

    def sum_salaries(in_period: Column) -> Column:
        is_salary = col("payment_type") == schema.SALARY
        return coalesce(total_paid(in_period & is_salary), lit(0))

    employee_totals = (
        read_payments_in_periods(tables, previous, current)
        .groupBy("employee_id")
        .agg(
            total_paid(in_q1).alias("q1"),
            total_paid(in_q2).alias("q2"),
            (sum_salaries(in_q2) - sum_salaries(in_q1)).alias("salary_change"),
        )
    )
    q1 = col("q1")
    q2 = col("q2")
    salary_change = col("salary_change")
    paid_in_both = q1.isNotNull() & q2.isNotNull()
    return (
        with_current_department(employee_totals, tables)
        .groupBy("department_name")
        .agg(
            total_or_zero(q1).alias("q1_total"),
            total_or_zero(q2, q1.isNull()).alias("joiner_effect"),
            total_or_zero(-q1, q2.isNull()).alias("leaver_effect"),
            total_or_zero(salary_change, paid_in_both).alias("salary_effect"),
            total_or_zero(q2 - q1 - salary_change, paid_in_both).alias("other_effect"),
            total_or_zero(q2).alias("q2_total"),
        )
    )


def cost_by_historical_department(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate quarterly payroll by each employee's department as of the payment date.

    The standard reports attribute all past pay to the current department. ``moved_amount`` is
    the amount they attribute differently. Every payment is counted exactly once, as unassigned
    if no department matches.
    """
    tables = open_tables(spark, source)
    salting = Salting.sampled(tables["payroll"], ["employee_id"])
    join_keys = ["employee_id", "_salt"]
    # Shuffle the payments once; the daily aggregation and both joins reuse the partitioning.
    daily_totals = (
        salting.scatter(tables["payroll"])
        .repartition(num_tasks_for_table(tables["payroll"]), *join_keys)
        .groupBy(*join_keys, "payment_date")
        .agg(count("*").alias("payments"), total_paid().alias("amount"))
    )
    history = tables["salary_history"]
    daily_with_position = join_version_as_of(
        daily_totals, "payment_date", history, ["position_id"], salting
    )
    position_totals = (
        daily_with_position.join(
            salting.copy(get_current_positions(tables).toDF("employee_id", "now")),
            join_keys,
            "left",
        )
        .groupBy(
            "position_id", "now", quarter_number("payment_date").alias("quarter_start")
        )
        .agg(F.sum("payments").alias("payments"), total("amount").alias("amount"))
    )
    historical_costs = with_department(position_totals, tables, "left").selectExpr(
        "department_name AS charged_to",
        "now AS position_id",
        "quarter_start",
        "payments",
        "amount",
    )
    department_changed = col("charged_to") != col("department_name")
    return (
        with_department(historical_costs, tables, "left")
        .fillna(UNASSIGNED, ["charged_to", "department_name"])
        .groupBy("charged_to", "quarter_start")
        .agg(
            F.sum("payments").alias("payments"),
            total("amount").alias("total_amount"),
            total_or_zero("amount", department_changed).alias("moved_amount"),
        )
        .withColumnRenamed("charged_to", "department_name")
        .withColumn("quarter_start", quarter_start("quarter_start"))
    )


def raise_effect_by_tenure(
    spark: SparkSession,
    source: Source,
    *,
    before: date = date(2026, 2, 28),
    after: date = date(2026, 5, 31),
    top_band: int = max(policy.INDEXATION.raises),
) -> DataFrame:
    """Report a past salary review's raise count and monthly cost by department and tenure band.

    Only active employees with a salary history version effective on both dates are included, so
    hires and leavers do not distort the comparison.
    """
    tables = open_tables(spark, source)
    effective_at_start = covers(lit(before))
    effective_at_end = covers(lit(after))
    salaries = (
        tables["salary_history"]
        .filter(effective_at_start | effective_at_end)
        .groupBy(col("employee_id").alias("id"))
        .agg(
            latest_version_value("salary_amount", effective_at_start).alias("old"),
            latest_version_value("salary_amount", effective_at_end).alias("new"),
        )
        .dropna()
    )
    tenure_band = clamp(calendar_years_between("hire_date", after), 0, top_band)
    return (
        with_department(
            tables["employees"].filter(is_active()).join(salaries, "id"), tables
        )
        .groupBy("department_name", tenure_band.alias("tenure_band"))
        .agg(
            count("*").alias("people"),
            count_if(col("new") > col("old")).alias("raised"),
            total("old").alias("salary_before"),
            total("new").alias("salary_after"),
        )
        .withColumn(
            "growth_rate",
            growth_rate("salary_after", "salary_before", places=4, digits=28),
        )
    )


def raise_budget_preview(
    spark: SparkSession,
    source: Source,
    *,
    indexation: Indexation = policy.INDEXATION,
    today: date = policy.TODAY,
) -> DataFrame:
    """Compute the cost of a salary indexation per department as a dry run.

    Employees without a department are grouped in a separate row. ``lowered`` counts those whose
    individual override is below their salary. The actual run is rejected if and only if there
    are ``blockers``. ``raise_exceptions`` lists the employees in both categories.
    """
    tables = open_tables(spark, source)
    old_salary = col("old_salary")
    new_salary = col("salary")
    return (
        with_department(
            preview_terms_update(tables, build_indexation_update(indexation, today)),
            tables,
            "left",
        )
        .groupBy("department_name")
        .agg(
            count("*").alias("people"),
            count_if(new_salary > old_salary).alias("raised"),
            count_if(new_salary < old_salary).alias("lowered"),
            count_if("invalid").alias("blockers"),
            total_or_zero(old_salary).alias("salary_before"),
            total_or_zero(new_salary).alias("salary_after"),
        )
        .withColumn(
            "growth_rate",
            growth_rate("salary_after", "salary_before", places=4, digits=28),
        )
    )


def raise_exceptions(
    spark: SparkSession,
    source: Source,
    *,
    indexation: Indexation = policy.INDEXATION,
    today: date = policy.TODAY,
) -> DataFrame:
    """List employees for whom a salary indexation would lower pay or fail validation.

    The ``problem`` is the first of ``no_salary``, ``bonus_too_large``, ``changed_today`` and
    ``lowered`` that applies. All except ``lowered`` block the entire indexation.
    """
    preview = preview_terms_update(
        open_tables(spark, source), build_indexation_update(indexation, today)
    )
    problem = (
        when(col("salary").isNull(), "no_salary")
        .when(~fits_history_percent("bonus_percent"), "bonus_too_large")
        .when(col("invalid"), "changed_today")
        .otherwise("lowered")
    )
    return preview.filter("invalid OR salary < old_salary").select(
        col("id").alias("employee_id"),
        "old_salary",
        col("salary").alias("new_salary"),
        problem.alias("problem"),
    )
