"""Employee turnover, headcount and retention reports.

Department reports use each employee's current position and exclude those without a department.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
)

from crewledger import policy
from crewledger.functions.columns import clamp
from crewledger.functions.dates import (
    month_number,
    month_of,
    month_start,
    quarter_number,
    quarter_start,
)
from crewledger.functions.money import ratio
from crewledger.functions.people import is_employed_on
from crewledger.operators.departments import with_department
from crewledger.policy import Period
from crewledger.sources.warehouse import Source, open_tables
from crewledger.staffing.dismissals import get_latest_log_entries


def churn_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Report each department's churn rate (dismissals / all-time hires), highest first."""
    tables = open_tables(spark, source)
    return (
        with_department(tables["employees"], tables)
        .groupBy(col("department_name").alias("department"))
        .agg(
            count("*").alias("total_ever"),
            count("dismiss_date").alias("total_dismissed"),
        )
        .withColumn("churn_rate", ratio("total_dismissed", "total_ever"))
        .orderBy(desc("churn_rate"), "department")
    )


def churn_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate dismissals by department and reason, with average tenure and late entry counts.

    The dismissal log is deduplicated to the latest entry per employee.
    """
    tables = open_tables(spark, source)
    employees = tables["employees"].select(
        col("id").alias("employee_id"), "position_id", "hire_date"
    )
    leavers = get_latest_log_entries(tables["dismissed_employees"]).join(
        employees, "employee_id"
    )
    reasons = tables["dismissal_reasons"].withColumnRenamed("id", "dismissal_reason_id")
    is_logged_late = col("operation_date").cast("date") > col("logged_date")
    return (
        with_department(leavers, tables)
        .groupBy("department_name", "dismissal_reason_id")
        .agg(
            count("*").alias("leavers"),
            F.sum(datediff("logged_date", "hire_date")).alias("service_days"),
            count_if(is_logged_late).alias("logged_late"),
        )
        .withColumn(
            "all_leavers", F.sum("leavers").over(Window.partitionBy("department_name"))
        )
        .join(reasons, "dismissal_reason_id", "left")
        .select(
            "department_name",
            "dismissal_reason_id",
            "reason_name",
            "leavers",
            ratio("leavers", "all_leavers").alias("reason_share"),
            ratio("service_days", "leavers").alias("avg_service_days"),
            "logged_late",
        )
    )


def headcount_monthly(
    spark: SparkSession,
    source: Source,
    *,
    months: Period = Period(date(2022, 1, 1), date(2026, 7, 31)),
) -> DataFrame:
    """Report monthly opening and closing headcount, hires, leavers and turnover per department.

    Headcount is a running sum of hire and dismissal events, so each employee produces at most
    two rows regardless of tenure. Employees dismissed before their hire date are excluded.
    """
    tables = open_tables(spark, source)
    first_month = month_of(months.first)
    last_month = month_of(months.last)
    employees = with_department(
        tables["employees"].filter(is_employed_on("hire_date")), tables
    )
    # Clamp out-of-range events to the months immediately before and after the range.
    event_counts = (
        employees.select(
            "department_name",
            posexplode(array("hire_date", "dismiss_date")).alias("leaves", "day"),
        )
        .filter(col("day").isNotNull())
        .groupBy(
            "department_name",
            clamp(month_number("day"), first_month - 1, last_month + 1).alias("month"),
        )
        .agg(F.sum(1 - col("leaves")).alias("hires"), F.sum("leaves").alias("leavers"))
    )
    counts_by_month = map_from_entries(
        collect_list(struct("month", struct("hires", "leavers")))
    )
    month_counts = try_element_at("moves", "month")
    filled_months = (
        event_counts.groupBy("department_name")
        .agg(counts_by_month.alias("moves"))
        .withColumn("month", explode(sequence(lit(first_month - 1), lit(last_month))))
        .withColumns(
            {
                name: coalesce(month_counts[name], lit(0))
                for name in ("hires", "leavers")
            }
        )
        .drop("moves")
    )

    net_change = col("hires") - col("leavers")
    closing_count = F.sum(net_change).over(
        Window.partitionBy("department_name").orderBy("month")
    )
    return (
        filled_months.withColumn("closing_count", closing_count)
        .filter(col("month") >= first_month)
        .select(
            "department_name",
            month_start("month").alias("month_start"),
            (col("closing_count") - net_change).alias("opening_count"),
            "hires",
            "leavers",
            "closing_count",
        )
        .withColumn(
            "turnover_rate",
            ratio("leavers", col("opening_count") + col("hires"), places=4),
        )
    )


def cohort_retention(
    spark: SparkSession,
    source: Source,
    *,
    today: date = policy.TODAY,
    milestones: Sequence[int] = (3, 6, 12, 24, 36),
) -> DataFrame:
    """Report the retention rate of each quarterly hire cohort at each milestone.

    Milestones are in months since hire. An employee counts toward one only once it is reached.
    """
    return (
        open_tables(spark, source)["employees"]
        .withColumn("cohort_start", quarter_start(quarter_number("hire_date")))
        .withColumn("months", explode(lit(sorted(set(milestones)))))
        .withColumn("milestone", add_months("hire_date", "months"))
        .filter(col("milestone") <= today)
        .groupBy("cohort_start", "months")
        .agg(
            count("*").alias("observed"),
            count_if(is_employed_on("milestone")).alias("retained"),
        )
        .withColumn("retention_rate", ratio("retained", "observed", places=4))
    )
