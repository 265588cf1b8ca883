"""End-to-end pipeline, from lookup tables and initial employees to six months of payroll."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from crewledger.functions.money import total
from crewledger.operators.joins import union_all
from crewledger.plans.expansion import ExpansionConfig, run_expansion
from crewledger.plans.pay_cycle import PayCycleConfig, run_cycle
from crewledger.plans.provision import load_tables
from crewledger.schema import (
    BONUS_TYPES,
    DEPARTMENTS,
    DISMISSAL_REASONS,
    EMPLOYEES,
    POSITIONS,
)
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import StepResult, Source, Warehouse, open_tables
from crewledger.staffing.managers import build_manager_entries, set_managers

_INITIAL_TABLES = (DEPARTMENTS, POSITIONS, BONUS_TYPES, DISMISSAL_REASONS, EMPLOYEES)


def staff_lifecycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    founder_managers: Mapping[int, int | None] | None = None,
    expansion: ExpansionConfig = ExpansionConfig(),
    cycle: PayCycleConfig = PayCycleConfig(),
) -> DataFrame:
    """Provision a warehouse, expand the company and run a pay cycle, resuming if interrupted.

    Each stage is validated and published independently, and the resulting warehouse can be the
    source of any report. If ``founder_managers`` is given (e.g. ``policy.FOUNDER_MANAGERS``), it
    first replaces the reporting lines of the initial employees.

    The hiring plan is applied in full, so a single hire without a positive salary causes every
    pay run to be rejected. Returns each employee's record, their aggregates from the other
    tables, and ``refused_stages``, which lists the stages rejected because of that employee.
    """
    source_tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    warehouse.run_once(
        "provision starting tables",
        lambda draft: load_tables(draft, source_tables, _INITIAL_TABLES),
    ).require_applied()
    if founder_managers is not None:
        entries = build_manager_entries(spark, founder_managers)
        warehouse.run_once(
            "assign founders' managers", lambda draft: set_managers(draft, entries)
        )
    run_expansion(warehouse, source_tables["hiring_plan"], expansion)
    results = run_cycle(warehouse, cycle, check_lookups=True)
    return _summarize_careers(warehouse.tables).join(
        _rejected_stages_by_employee(results), "employee_id", "left"
    )


def _rejected_stages_by_employee(results: Mapping[str, StepResult]) -> DataFrame:
    rejection_dfs = []
    for stage, result in results.items():
        if (
            "payments" in result.reports
            and "status" in result.reports["payments"].columns
        ):
            invalid_df = (
                result.reports["payments"]
                .filter("status = 'invalid'")
                .select("employee_id")
            )
        elif "review" in result.reports:
            invalid_df = (
                result.reports["review"]
                .filter("invalid")
                .selectExpr("id AS employee_id")
            )
        else:
            continue
        rejection_dfs.append(
            invalid_df.filter(lit(not result.applied)).withColumn("stage", lit(stage))
        )
    stages = array_join(sort_array(collect_set("stage")), ", ")
    return (
        union_all(rejection_dfs)
        .groupBy("employee_id")
        .agg(stages.alias("refused_stages"))
    )


def _summarize_careers(tables: Tables) -> DataFrame:
    aggregations_by_table = {
        "dismissed_employees": {"dismissals_logged": count("*")},
        "salary_history": {"history_versions": count("*")},
        "payroll": {"payments": count("*"), "total_paid": total("amount")},
    }
    summary_df = tables["employees"].select(
        col("id").alias("employee_id"),
        "position_id",
        "manager_id",
        "hire_date",
        "dismiss_date",
        "salary",
    )
    for table_name, aggregations in aggregations_by_table.items():
        employee_totals_df = (
            tables[table_name]
            .groupBy("employee_id")
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        summary_df = summary_df.join(
            employee_totals_df, "employee_id", "left"
        ).withColumns({name: coalesce(name, lit(0)) for name in aggregations})
    return summary_df
