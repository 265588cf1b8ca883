"""Reports on the structure and cost of the management hierarchy.

The foreign key on ``manager_id`` prevents neither cycles nor dismissed managers, and bulk loads
can leave dangling references, so each report documents how it handles these cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from crewledger import policy
from crewledger.functions.money import ratio, total_or_zero, total_paid
from crewledger.functions.people import is_active
from crewledger.operators.hierarchy import (
    find_roots,
    find_cycle_members,
    compute_subtree_totals,
)
from crewledger.operators.joins import lookup, with_known_size
from crewledger.policy import Period
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import read_payments_in_periods
from crewledger.sources.warehouse import Source, open_tables


def manager_team_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the headcount, salary cost and churn of each manager's direct reports.

    Unknown managers and self-referencing ``manager_id`` values are ignored.
    """
    employees = open_tables(spark, source)["employees"]
    managers = employees.select(
        col("id").alias("manager_id"), (~is_active()).alias("manager_dismissed")
    )
    teams = (
        employees.filter(col("manager_id") != col("id"))
        .groupBy("manager_id")
        .agg(
            count("*").alias("total_ever"),
            count_if(is_active()).alias("active_reports"),
            total_or_zero("salary", is_active()).alias("active_salary"),
            ratio(count("dismiss_date"), count("*")).alias("churn_rate"),
        )
    )
    return managers.join(teams, "manager_id")


def chain_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's root manager and depth in the management hierarchy.

    ``chain_end`` is ``top`` if the root has no manager, ``dangling`` if its manager is unknown,
    and ``loop`` if the chain contains a cycle.
    """
    employees = open_tables(spark, source)["employees"]
    roots = find_roots(employees.select("id", "manager_id"))
    chain_end = (
        when(col("root_id").isNull(), "loop")
        .when(col("exit_id").isNull(), "top")
        .otherwise("dangling")
    )
    return employees.join(roots, "id", "left").select(
        col("id").alias("employee_id"),
        "root_id",
        col("depth").cast("int"),
        chain_end.alias("chain_end"),
    )


def subtree_rollup(
    spark: SparkSession, source: Source, *, period: Period = policy.CURRENT_ACCRUAL
) -> DataFrame:
    """Roll up headcount and a period's payroll over each employee's entire subtree.

    A subtree includes its root employee. Employees whose management chain contains a cycle are
    excluded.
    """
    tables = open_tables(spark, source)
    costs = (
        read_payments_in_periods(tables, period)
        .groupBy(col("employee_id").alias("id"))
        .agg(total_paid().alias("cost"))
    )
    measures = {
        "people": lit(1).cast("bigint"),
        "active_people": is_active().cast("bigint"),
        "quarter_cost": coalesce("cost", lit(0)),
    }
    employees = tables["employees"].join(costs, "id", "left").withColumns(measures)
    return compute_subtree_totals(
        materialize(employees.select("id", "manager_id", *measures)), list(measures)
    ).select(
        col("id").alias("employee_id"),
        "people",
        "active_people",
        col("levels_below").cast("int"),
        "quarter_cost",
    )


def manager_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find employees who belong to a management cycle of any length."""
    edges = open_tables(spark, source)["employees"].select("id", "manager_id")
    cycle_members = find_cycle_members(edges)
    cycle_lengths = cycle_members.groupBy("cycle_id").agg(
        count("*").alias("cycle_length")
    )
    return lookup(
        edges.join(cycle_members, "id"), with_known_size(cycle_lengths), "cycle_id"
    ).withColumnRenamed("id", "employee_id")


def nearest_active_manager(spark: SparkSession, source: Source) -> DataFrame:
    """Find an acting manager for active employees whose direct manager was dismissed.

    The acting manager is the nearest active ancestor. It is null if the chain ends or enters a
    cycle before reaching one, or if it leads back to the employee.
    """
    employees = open_tables(spark, source)["employees"]
    active = employees.filter(is_active())
    dismissed = employees.filter(~is_active()).select("id", "manager_id")

    # Traversing only dismissed employees stops each chain at its first non-dismissed manager.
    active_ids = active.select(col("id").alias("exit_id"))
    active_ancestors = lookup(find_roots(dismissed), active_ids, "exit_id", "left_semi")
    dismissed_managers = dismissed.join(active_ancestors, "id", "left").select(
        col("id").alias("manager_id"), "exit_id", "depth"
    )
    has_acting_manager = col("exit_id") != col("id")
    return lookup(active, dismissed_managers, "manager_id", "inner").select(
        col("id").alias("employee_id"),
        "manager_id",
        when(has_acting_manager, col("exit_id")).alias("acting_manager_id"),
        when(has_acting_manager, col("depth") + 2).cast("int").alias("links_up"),
    )
