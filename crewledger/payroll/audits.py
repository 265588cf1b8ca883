"""Audits of posted payments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, datediff, lit, when

from crewledger import policy
from crewledger.functions.columns import first_match
from crewledger.functions.dates import calendar_period, explode_days, is_in_period
from crewledger.functions.money import total_paid
from crewledger.functions.people import is_employed_on
from crewledger.operators.joins import Salting, fits_broadcast, salted_lookup
from crewledger.operators.partitions import num_tasks_for_table
from crewledger.operators.timeline import get_versions_as_of
from crewledger.schema import BONUS, MONEY_TOTAL, MONTHLY_BONUS, PAYROLL, SALARY
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import read_payments_in_periods
from crewledger.sources.warehouse import Source, open_tables


def duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate payments that differ only by id, and compute the excess amount paid."""
    payroll_df = open_tables(spark, source)["payroll"]
    dedup_cols = PAYROLL.columns[1:]
    num_tasks = num_tasks_for_table(payroll_df)
    salting = Salting.sampled(payroll_df, dedup_cols)

    def aggregate_duplicates(df: DataFrame, *keys: str) -> DataFrame:
        # Most payments are unique, so map-side aggregation would buffer a task's entire input.
        grouped = df.repartition(num_tasks, *keys).groupBy(*keys)
        return grouped.agg(F.min("id").alias("id"), F.sum("copies").alias("copies"))

    payments_df = payroll_df.withColumn("copies", lit(1))
    is_duplicate = col("copies") > 1
    if salting.hot:
        # Pre-aggregate by salt when a payment has too many duplicates for one task.
        partial_counts_df = aggregate_duplicates(
            salting.scatter(payments_df), *dedup_cols, "_salt"
        )
        payments_df = partial_counts_df.filter(is_duplicate | salting.hot.is_hot)
    excess = (col("amount") * (col("copies") - 1)).cast(MONEY_TOTAL)
    return (
        aggregate_duplicates(payments_df, *dedup_cols)
        .filter(is_duplicate)
        .select(
            col("id").alias("first_id"),
            *dedup_cols,
            "copies",
            excess.alias("excess_amount"),
        )
    )


def payments_outside_employment(
    spark: SparkSession,
    source: Source,
    *,
    bonus_delay_days: int = policy.BONUS_DELAY_DAYS,
) -> DataFrame:
    """Find salaries and monthly bonuses with a pay date before hire or after dismissal.

    A monthly bonus is checked against its associated pay date, not its delayed payment date.
    """
    tables = open_tables(spark, source)
    is_salary = col("payment_type") == SALARY
    is_monthly_bonus = (col("payment_type") == BONUS) & (
        col("bonus_type_id") == MONTHLY_BONUS
    )
    delay = when(is_salary, 0).otherwise(bonus_delay_days)
    regular_payments_df = (
        tables["payroll"]
        .filter(is_salary | is_monthly_bonus)
        .withColumn("pay_date", date_sub("payment_date", delay))
    )
    employees_df = tables["employees"].select(
        col("id").alias("employee_id"), "hire_date", "dismiss_date"
    )
    if not fits_broadcast(employees_df):
        # Prefilter to the few employees whose earliest or latest pay date is out of range.
        date_ranges_df = regular_payments_df.groupBy("employee_id").agg(
            F.min("pay_date").alias("earliest"), F.max("pay_date").alias("latest")
        )
        is_out_of_range = ~(is_employed_on("earliest") & is_employed_on("latest"))
        employees_df = materialize(
            employees_df.join(date_ranges_df, "employee_id").filter(is_out_of_range)
        )
    days_early = datediff("hire_date", "pay_date")
    days_late = datediff("pay_date", "dismiss_date")
    return (
        salted_lookup(regular_payments_df, employees_df, "employee_id", "inner")
        .filter(~is_employed_on("pay_date"))
        .select(
            col("id").alias("payment_id"),
            "employee_id",
            "payment_date",
            "amount",
            when(days_early > 0, "before_hire")
            .otherwise("after_dismissal")
            .alias("problem"),
            when(days_early > 0, days_early).otherwise(days_late).alias("days_outside"),
        )
    )


def salary_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    pay_dates: Sequence[date] = (*policy.FIRST_PAY_DATES, *policy.SECOND_PAY_DATES),
) -> DataFrame:
    """Reconcile each month's salary payments against the salary effective on its pay date.

    A finding is ``no_version``, ``missed``, ``underpaid`` or ``overpaid``; months that match are
    omitted. At most one pay date per month is allowed.
    """
    pay_date_by_month = {calendar_period(day, months=1): day for day in pay_dates}
    if not pay_date_by_month or len(pay_date_by_month) != len(set(pay_dates)):
        raise ValueError("reconciliation needs pay dates, at most one per month")
    tables = open_tables(spark, source)
    join_keys = ["employee_id", "pay_date"]

    due_df = (
        tables["employees"]
        .withColumn("pay_date", explode_days(pay_dates))
        .filter(is_employed_on("pay_date"))
        .select(col("id").alias("employee_id"), "pay_date")
    )
    expected_df = get_versions_as_of(
        tables["salary_history"], pay_dates, ["salary_amount"]
    ).toDF(*join_keys, "expected_amount")
    pay_date_cases = [
        (is_in_period("payment_date", month), day)
        for month, day in pay_date_by_month.items()
    ]
    paid_df = (
        read_payments_in_periods(tables, *pay_date_by_month)
        .filter(col("payment_type") == SALARY)
        .groupBy("employee_id", first_match(pay_date_cases).alias("pay_date"))
        .agg(count("*").alias("payments"), total_paid().alias("paid_amount"))
    )
    finding = (
        when(col("expected_amount").isNull(), "no_version")
        .when(col("payments") == 0, "missed")
        .when(col("paid_amount") < col("expected_amount"), "underpaid")
        .when(col("paid_amount") > col("expected_amount"), "overpaid")
    )
    return (
        due_df.join(expected_df, join_keys, "left")
        .join(paid_df, join_keys, "left")
        .withColumns(
            {name: coalesce(name, lit(0)) for name in ("payments", "paid_amount")}
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )
