"""Rule-based hire date corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger import policy
from crewledger.functions.columns import any_of, first_match
from crewledger.operators.constraints import enforce_constraints
from crewledger.operators.updates import update_where
from crewledger.policy import HireDateRule
from crewledger.schema import EMPLOYEES
from crewledger.sources.draft import Draft
from crewledger.sources.warehouse import Source, open_warehouse


def correct_hire_dates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Sequence[HireDateRule] = policy.HIRE_DATE_RULES,
) -> DataFrame:
    """Override hire dates by position and, optionally, first name; the first matching rule wins.

    Returns each employee's old and new hire date, with the 1-based index of the matching rule.
    """
    warehouse = open_warehouse(spark, source, target)
    original_employees = warehouse.tables["employees"]
    result = warehouse.run(
        "correct hire dates", lambda draft: set_hire_dates(draft, rules)
    )
    result.require_applied()
    return preview_hire_date_corrections(original_employees, rules)


def set_hire_dates(draft: Draft, rules: Sequence[HireDateRule]) -> None:
    """Apply the rules to active and dismissed employees, and add the ``corrections`` report."""
    employees = draft["employees"]
    corrections = preview_hire_date_corrections(employees, rules).filter(
        col("rule_no").isNotNull()
    )
    draft.add_report("corrections", corrections)

    matches_any_rule = any_of(_matches_rule(rule) for rule in rules)
    updated = update_where(
        employees, matches_any_rule, {"hire_date": _corrected_date(rules)}
    )
    draft.replace("employees", updated)
    enforce_constraints(
        draft, updated.filter(matches_any_rule), EMPLOYEES, ["hire_date"]
    )


def preview_hire_date_corrections(
    employees: DataFrame, rules: Sequence[HireDateRule]
) -> DataFrame:
    """Return each employee's current and corrected hire date without applying the changes."""
    rule_no = first_match(
        (_matches_rule(rule), number) for number, rule in enumerate(rules, start=1)
    )
    return employees.select(
        col("id").alias("employee_id"),
        col("hire_date").alias("old_hire_date"),
        rule_no.cast("int").alias("rule_no"),
        _corrected_date(rules).alias("hire_date"),
    )


def _corrected_date(rules: Sequence[HireDateRule]) -> Column:
    return first_match(
        ((_matches_rule(rule), rule.hire_date) for rule in rules), col("hire_date")
    )


def _matches_rule(rule: HireDateRule) -> Column:
    condition = col("position_id") == rule.position_id
    if rule.first_name is not None:
        condition &= col("first_name") == rule.first_name
    if rule.lowest_id is not None:
        condition &= col("id") >= rule.lowest_id
    return condition
