"""Manager assignment from an id mapping or position-based rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit, struct

from crewledger import policy
from crewledger.functions.columns import first_match
from crewledger.operators.constraints import enforce_constraints
from crewledger.operators.joins import flag_unknown_keys, union_all
from crewledger.operators.updates import update_where
from crewledger.policy import ManagerRule
from crewledger.schema import EMPLOYEES
from crewledger.sources.draft import Draft
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize
from crewledger.sources.warehouse import Source, open_tables, open_warehouse


def assign_managers_by_id(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    initial: Mapping[int, int | None] = policy.FOUNDER_MANAGERS,
) -> DataFrame:
    """Overwrite all manager assignments from a mapping; unmapped employees get a null manager.

    The mapping is ``initial``, overridden by the manager assignments in ``employee_changes``.
    Returns each employee's old and new manager.
    """
    manager_changes = (
        open_tables(spark, source)["employee_changes"]
        .filter(array_contains("assigned", "manager_id"))
        .select("employee_id", "manager_id", "changed_at", col("id").alias("change_id"))
    )
    entries = union_all([manager_changes, build_manager_entries(spark, initial)])
    warehouse = open_warehouse(spark, source, target)
    result = warehouse.run(
        "assign managers by id", lambda draft: set_managers(draft, entries)
    )
    return result.reports["reporting_lines"].select(
        col("id").alias("employee_id"), "old_manager_id", "listed", "manager_id"
    )


def build_manager_entries(
    spark: SparkSession, managers: Mapping[int, int | None]
) -> DataFrame:
    """Convert an employee-to-manager mapping to ``set_managers`` entries with null timestamps."""
    column_types = {
        "employee_id": "bigint",
        "manager_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
    }
    return create_literal_df(
        spark, ((*pair, None, None) for pair in managers.items()), column_types
    )


def set_managers(draft: Draft, entries: DataFrame) -> None:
    """Set each employee's manager from their latest valid entry, or to null if there is none.

    Entries are ordered by ``changed_at`` and ``change_id``, nulls first. Those with an unknown
    employee or manager are ignored. Adds the ``reporting_lines`` and ``ignored_entries`` reports.
    """
    employees = draft["employees"]
    entries = flag_unknown_keys(entries, "employee_id", employees, "unknown_employee")
    entries = materialize(
        flag_unknown_keys(entries, "manager_id", employees, "unknown_manager")
    )
    has_unknown_key = col("unknown_employee") | col("unknown_manager")
    draft.add_report("ignored_entries", entries.filter(has_unknown_key).distinct())

    latest_entries = (
        entries.filter(~has_unknown_key)
        .groupBy(col("employee_id").alias("id"))
        .agg(F.max(struct("changed_at", "change_id", "manager_id")).alias("entry"))
    )
    updated = employees.join(latest_entries, "id", "left").withColumns(
        {
            "old_manager_id": col("manager_id"),
            "listed": col("entry").isNotNull(),
            "manager_id": col("entry.manager_id"),
        }
    )
    draft.replace("employees", updated.drop("entry"), report="reporting_lines")


def assign_managers_by_position(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Sequence[ManagerRule] = policy.MANAGER_RULES,
) -> DataFrame:
    """Assign managers by position, leaving positions without a rule unchanged.

    Returns each employee's old and new manager, and whether the update was ``applied``.
    """
    warehouse = open_warehouse(spark, source, target)
    result = warehouse.run(
        "assign managers by position",
        lambda draft: set_managers_by_position(draft, rules),
    )
    if result.applied:
        reporting_lines = result.reports["reporting_lines"]
    else:
        reporting_lines = warehouse.tables["employees"].withColumn(
            "old_manager_id", col("manager_id")
        )
    return reporting_lines.select(
        col("id").alias("employee_id"),
        "position_id",
        "old_manager_id",
        "manager_id",
        lit(result.applied).alias("applied"),
    )


def set_managers_by_position(draft: Draft, rules: Sequence[ManagerRule]) -> None:
    """Apply the first rule for each position and add the ``reporting_lines`` report.

    Dismissed employees are included. A vacant manager position yields a null manager. The whole
    update is rejected if a rule that matches any employee resolves to multiple managers or to a
    manager who does not exist.
    """
    employees = draft["employees"]
    position_col = col("position_id")
    rule_by_position = {rule.position_id: rule for rule in reversed(rules)}
    referenced_positions = {
        rule.holder_of for rule in rules if rule.holder_of is not None
    } | set(rule_by_position)
    stats_by_position = {
        row.position_id: row
        for row in employees.filter(position_col.isin(sorted(referenced_positions)))
        .groupBy(position_col)
        .agg(count("*").alias("holders"), F.min("id").alias("holder_id"))
        .collect()
    }

    manager_by_position = {}
    for position_id in sorted(stats_by_position.keys() & rule_by_position.keys()):
        rule = rule_by_position[position_id]
        manager_stats = stats_by_position.get(rule.holder_of)
        if manager_stats and manager_stats.holders > 1:
            draft.refuse(
                f"position {rule.holder_of} has {manager_stats.holders} holders"
            )
            return
        manager_by_position[position_id] = (
            manager_stats.holder_id if manager_stats else rule.manager_id
        )

    matches_any_rule = position_col.isin(list(manager_by_position))
    new_manager_id = first_match(
        (position_col == key, value) for key, value in manager_by_position.items()
    )
    original_employees = employees.withColumn("old_manager_id", col("manager_id"))
    updated = update_where(
        original_employees, matches_any_rule, {"manager_id": new_manager_id}
    )
    draft.replace("employees", updated, report="reporting_lines")
    enforce_constraints(
        draft, updated.filter(matches_any_rule), EMPLOYEES, ["manager_id"]
    )
