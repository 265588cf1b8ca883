"""Denormalised employee view for ad-hoc analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from crewledger import policy
from crewledger.functions.dates import calendar_years_between
from crewledger.functions.people import full_name, is_active, short_name
from crewledger.operators.departments import with_department
from crewledger.operators.joins import salted_lookup
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Source, open_tables


def employee_core(
    spark: SparkSession,
    source: Source,
    *,
    today: date = policy.TODAY,
    view_name: str = "employee_core",
) -> DataFrame:
    """Return each employee's name, position, department, manager, pay, age and status.

    The result is also registered as a temporary view for SQL queries. Employees without a
    position or manager are included, and seniority is not capped at the dismissal date.
    """
    tables = open_tables(spark, source)
    view = _build_employee_details(
        tables["employees"], tables["employees"], tables, today
    )
    view.createOrReplaceTempView(view_name)
    return view


def create_views(
    spark: SparkSession, source: Source, *, today: date = policy.TODAY
) -> None:
    """Register all source tables and ``employee_core`` as temporary SQL views."""
    tables = open_tables(spark, source)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    employee_core(spark, tables, today=today)


def employee_preview(
    spark: SparkSession, source: Source, *, today: date = policy.TODAY, count: int = 5
) -> DataFrame:
    """Return the employee view for the ``count`` lowest ids without computing the full view."""
    tables = open_tables(spark, source)
    employees = tables["employees"]
    preview_employees = employees.orderBy("id").limit(count)
    managers = employees.join(
        preview_employees.select(col("manager_id").alias("id")), "id", "semi"
    )
    # There are at most `count` managers; the limit exposes that bound to the query planner.
    return _build_employee_details(
        preview_employees, managers.limit(count), tables, today
    ).orderBy("employee_id")


def _build_employee_details(
    employees: DataFrame, managers: DataFrame, tables: Tables, today: date
) -> DataFrame:
    manager_names = managers.select(
        col("id").alias("manager_id"), short_name().alias("manager_name")
    )
    return with_department(
        salted_lookup(employees, manager_names, "manager_id"), tables, "left"
    ).select(
        col("id").alias("employee_id"),
        full_name().alias("full_name"),
        "email",
        "position_name",
        "department_name",
        coalesce("manager_name", lit(policy.NO_MANAGER)).alias("manager_short_name"),
        col("salary").alias("current_salary"),
        "bonus_percent",
        calendar_years_between("birthday", today).alias("age"),
        calendar_years_between("hire_date", today).alias("seniority_years"),
        "hire_date",
        when(is_active(), policy.EMPLOYED).otherwise(policy.DISMISSED).alias("status"),
    )
