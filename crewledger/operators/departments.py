"""Join employees and payments to departments.

Employees are linked to departments only through their position. Departments are identified by
name, so two with exactly the same name are treated as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from crewledger.functions.money import total, total_paid
from crewledger.sources.snapshot import Tables


def with_department(rows: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add ``position_name`` and ``department_name`` to rows that have a ``position_id``.

    An inner join drops rows without a department; a left join keeps them.
    """
    positions = tables["positions"].withColumnRenamed("id", "position_id")
    departments = tables["departments"].withColumnRenamed("id", "department_id")
    return rows.join(positions, "position_id", how).join(
        departments, "department_id", how
    )


def get_current_positions(tables: Tables) -> DataFrame:
    return tables["employees"].select(col("id").alias("employee_id"), "position_id")


def with_current_department(
    totals: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add the current position and department to rows already aggregated by ``employee_id``."""
    return with_department(
        totals.join(get_current_positions(tables), "employee_id", how), tables, how
    )


def aggregate_pay_by_employee(
    payments: DataFrame, tables: Tables, period: Column
) -> DataFrame:
    """Count ``payments`` and sum ``amount`` per employee and period, adding the current department.

    Aggregating before the join reduces the largest table on the map side and avoids skew: an
    employee with millions of payments contributes only one row per period.
    """
    totals = payments.groupBy("employee_id", period.alias("period")).agg(
        count("*").alias("payments"), total_paid().alias("amount")
    )
    return with_current_department(totals, tables).select(
        *totals.columns, "department_name"
    )


def aggregate_pay_by_department(
    payments: DataFrame, tables: Tables, period: Column
) -> DataFrame:
    """Return paid headcount (``staff_count``) and ``total_amount`` per department and period."""
    return (
        aggregate_pay_by_employee(payments, tables, period)
        .groupBy("department_name", "period")
        .agg(count("*").alias("staff_count"), total("amount").alias("total_amount"))
    )
