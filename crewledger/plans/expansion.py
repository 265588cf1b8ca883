"""Company expansion job: apply the hiring plan, assign managers and correct hire dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crewledger import policy
from crewledger.policy import HireDateRule, ManagerRule, PlaceholderHire
from crewledger.sources.draft import Draft
from crewledger.sources.warehouse import Source, Warehouse, open_tables, open_warehouse
from crewledger.staffing.hire_dates import set_hire_dates
from crewledger.staffing.hiring import hire_planned
from crewledger.staffing.managers import set_managers_by_position


@dataclass(frozen=True)
class ExpansionConfig:
    """Rules for one expansion. In a warehouse, ``name`` distinguishes reruns from new expansions.

    Hire-date rules that filter by first name apply only to employees hired by this expansion.
    """

    name: str = "expansion"
    placeholder: PlaceholderHire = PlaceholderHire()
    manager_rules: Sequence[ManagerRule] = policy.MANAGER_RULES
    hire_date_rules: Sequence[HireDateRule] = policy.EXPANSION_HIRE_DATE_RULES


def company_expansion(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    expansion: ExpansionConfig = ExpansionConfig(),
) -> DataFrame:
    """Apply the hiring plan, assign managers by position and correct hire dates in one job.

    Returns one row per employee, existing or new. If the manager rules are rejected, managers are
    left unchanged and the job continues.
    """
    warehouse = open_warehouse(spark, source, target)
    hires_df, corrections_df = run_expansion(
        warehouse, open_tables(spark, source)["hiring_plan"], expansion
    )
    new_hire_flags_df = hires_df.select("id", lit(True).alias("is_new"))
    corrected_dates_df = corrections_df.select(
        col("employee_id").alias("id"), col("hire_date").alias("corrected_hire_date")
    )
    return (
        warehouse.tables["employees"]
        .join(new_hire_flags_df, "id", "left")
        .join(corrected_dates_df, "id", "left")
        .select(
            col("id").alias("employee_id"),
            col("is_new").isNotNull().alias("is_new"),
            "position_id",
            "salary",
            "manager_id",
            "corrected_hire_date",
        )
    )


def run_expansion(
    warehouse: Warehouse, plan_df: DataFrame, expansion: ExpansionConfig
) -> tuple[DataFrame, DataFrame]:
    """Run any pending stages, and return the hires and the hire-date corrections."""
    hiring_result = warehouse.run_once(
        f"{expansion.name}: hire",
        lambda draft: hire_planned(draft, plan_df, expansion.placeholder),
    )
    hires_df = hiring_result.require_applied().reports["hires"]

    warehouse.run_once(
        f"{expansion.name}: assign managers",
        lambda draft: set_managers_by_position(draft, expansion.manager_rules),
        retry_refused=False,
    )

    def correct_hire_dates(draft: Draft) -> None:
        min_hire_id = hires_df.agg(F.min("id")).first()[0]
        rules = [
            rule if rule.first_name is None else replace(rule, lowest_id=min_hire_id)
            for rule in expansion.hire_date_rules
            if rule.first_name is None or min_hire_id is not None
        ]
        set_hire_dates(draft, rules)

    correction_result = warehouse.run_once(
        f"{expansion.name}: correct hire dates", correct_hire_dates
    )
    return hires_df, correction_result.require_applied().reports["corrections"]
