"""Per-employee payment and earnings statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    day,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    when,
    year,
    zeroifnull,
)

from crewledger import policy
from crewledger.functions.dates import month_number, month_start
from crewledger.functions.money import ratio
from crewledger.operators.partitions import num_tasks_for_rows
from crewledger.operators.timeline import overlaps, build_effective_intervals
from crewledger.operators.windows import with_running_totals
from crewledger.policy import Period
from crewledger.sources.warehouse import Source, open_tables


def year_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return every payment with its sequence number and running total per payee and calendar year.

    A skewed key, such as a pooled payee with a large share of all payments, is split across tasks.
    """
    payments_df = open_tables(spark, source)["payroll"].select(
        col("id").alias("payment_id"),
        "employee_id",
        "payment_date",
        "amount",
        year("payment_date").alias("year"),
    )
    return with_running_totals(
        payments_df,
        group=["employee_id", "year"],
        order=["payment_date", "payment_id"],
        amounts={"payment_no": lit(1), "year_to_date": col("amount")},
    ).drop("year")


def prorated_salaries(
    spark: SparkSession,
    source: Source,
    *,
    today: date = policy.TODAY,
    period: Period | None = None,
) -> DataFrame:
    """Prorate each employee's monthly salary by day, using employment dates and salary history.

    Pay runs pay a full month or nothing. This computes the amount earned instead: each day employed
    accrues the effective salary divided by the number of days in that month. It covers every day
    up to ``today``, unless a ``period`` is given.
    """
    tables = open_tables(spark, source)
    period_start, period_end = map(
        lit, (period.first, period.last) if period else (None, today)
    )
    # greatest and least skip nulls, so an open bound falls back to the other argument.
    start = greatest("hire_date", period_start)
    end = least("dismiss_date", period_end)
    employees_df = tables["employees"].filter(start <= end)
    total_months = employees_df.agg(
        F.sum(month_number(end) - month_number(start) + 1)
    ).first()[0]
    num_tasks = num_tasks_for_rows(spark, total_months or 0)
    # Repartition before exploding into months, so the join and aggregation reuse the partitioning.
    employee_months_df = (
        employees_df.repartition(num_tasks, "id")
        .withColumn("month", explode(sequence(month_number(start), month_number(end))))
        .select(
            col("id").alias("employee_id"),
            greatest(start, month_start("month")).alias("first_day"),
            least(end, last_day(month_start("month"))).alias("last_day"),
        )
    )
    history_df = tables["salary_history"].filter(
        overlaps(coalesce(period_start, "date_from"), period_end)
    )
    intervals_df = build_effective_intervals(
        history_df, ["salary_amount"]
    ).withColumnRenamed("employee_id", "owner")
    join_condition = (col("employee_id") == col("owner")) & overlaps(
        "first_day", "last_day"
    )

    overlap_days = (
        datediff(least("last_day", "date_to"), greatest("first_day", "date_from")) + 1
    )
    days_covered = when(col("version_id").isNotNull(), overlap_days).otherwise(0)
    days_employed = datediff("last_day", "first_day") + 1
    return (
        employee_months_df.join(
            intervals_df.repartition(num_tasks, "owner"), join_condition, "left"
        )
        .groupBy(*employee_months_df.columns)
        .agg(
            F.sum(days_covered).alias("covered"),
            F.sum(days_covered * col("salary_amount")).alias("weighted"),
        )
        .select(
            "employee_id",
            trunc("first_day", "month").alias("month_start"),
            days_employed.alias("days_employed"),
            (days_employed - col("covered")).cast("int").alias("days_without_terms"),
            ratio(zeroifnull("weighted"), day(last_day("first_day")), 2, 18).alias(
                "earned"
            ),
        )
    )
