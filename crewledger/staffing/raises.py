"""Promotions and raises: bulk updates to employment terms, tracked in salary history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from crewledger import policy
from crewledger.functions.columns import first_match
from crewledger.functions.dates import calendar_years_between
from crewledger.functions.people import fits_history, is_active
from crewledger.history.versions import build_open_versions, record_versions
from crewledger.operators.joins import flag_unknown_keys
from crewledger.operators.updates import conform_to_schema, update_where
from crewledger.policy import Indexation, Promotion
from crewledger.schema import MONEY
from crewledger.sources.draft import Draft
from crewledger.sources.literals import create_literal_df
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import StepResult, Source, open_warehouse, step_name


@dataclass(frozen=True)
class TermsUpdate:
    """An update that sets ``values`` on employees matching ``condition``, effective from ``day``.

    The values may reference the ``override`` column, which holds the employee's salary from
    ``overrides``.
    """

    day: date
    condition: Column
    values: Mapping[str, Column]
    overrides: Mapping[int, Decimal | int] | str | None = None

    def with_overrides(self, employees: DataFrame) -> DataFrame:
        """Left join salary overrides, if configured, onto employees as the ``override`` column."""
        if self.overrides is None:
            return employees
        spark = employees.sparkSession
        column_types = {"employee_id": "bigint", "salary": "decimal(38,9)"}
        if isinstance(self.overrides, str):
            stored_overrides = conform_to_schema(
                spark.read.parquet(self.overrides).select(*column_types), column_types
            )
            salary_overrides = stored_overrides.groupBy("employee_id").agg(
                F.max("salary")
            )
        else:
            salary_overrides = create_literal_df(
                spark, self.overrides.items(), column_types
            )
        return employees.join(salary_overrides.toDF("id", "override"), "id", "left")


def promote_by_tenure(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    promotion: Promotion = policy.PROMOTION,
    today: date = policy.TODAY,
) -> DataFrame:
    """Atomically move employees with enough tenure from one position to another at a fixed salary.

    Dismissed employees are included, and higher salaries are lowered to the fixed salary. Returns
    one row per eligible employee.
    """
    result = open_warehouse(spark, source, target).run_once(
        step_name(f"promote on {today}", promotion),
        lambda draft: apply_terms_update(
            draft, build_promotion_update(promotion, today)
        ),
    )
    return _format_review_report(
        result, "tenure_years", "old_salary", "new_position_id", "new_salary"
    )


def index_salaries(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    indexation: Indexation = policy.INDEXATION,
    today: date = policy.TODAY,
) -> DataFrame:
    """Atomically raise active employees' salaries by tenure, with per-employee overrides.

    Returns one row per active employee. Reruns with the same parameters are idempotent.
    """
    result = open_warehouse(spark, source, target).run_once(
        step_name(f"raise on {today}", indexation),
        lambda draft: apply_terms_update(
            draft, build_indexation_update(indexation, today)
        ),
    )
    return _format_review_report(result, "tenure_years", "old_salary", "new_salary")


def build_promotion_update(promotion: Promotion, effective_date: date) -> TermsUpdate:
    """Build a position and salary update for employees with enough tenure on ``effective_date``."""
    is_eligible = (col("position_id") == promotion.from_position) & (
        calendar_years_between("hire_date", effective_date) > promotion.years_over
    )
    values = {
        "position_id": lit(promotion.to_position).cast("bigint"),
        "salary": lit(promotion.salary).try_cast(MONEY),
    }
    return TermsUpdate(effective_date, is_eligible, values)


def build_indexation_update(
    indexation: Indexation, effective_date: date
) -> TermsUpdate:
    """Build a salary update for active employees.

    Uses the employee's override if present, otherwise the raise for their highest tenure band.
    """
    tenure = calendar_years_between("hire_date", effective_date)
    bands = sorted(indexation.raises.items(), reverse=True)
    raise_amount = first_match(
        ((tenure >= years, amount) for years, amount in bands), otherwise=0
    )
    salary = coalesce("override", col("salary") + raise_amount)
    return TermsUpdate(
        effective_date,
        is_active(),
        {"salary": salary.try_cast(MONEY)},
        indexation.salaries,
    )


def preview_terms_update(
    tables: Tables, update: TermsUpdate, strict: bool = True
) -> DataFrame:
    """Return the employees affected by an update, with their new terms and an ``invalid`` flag.

    A row is invalid if its salary is null. When ``strict``, it is also invalid if its bonus percent
    does not fit the history schema, its new position is unknown or a history version already
    starts on the effective date.
    """
    starts_on_effective_date = col("date_from") == update.day
    is_open = col("date_to").isNull()
    version_counts = (
        tables["salary_history"]
        .filter(is_open | starts_on_effective_date)
        .groupBy(col("employee_id").alias("id"))
        .agg(
            count_if(is_open).alias("open_versions"),
            count_if(starts_on_effective_date).alias("today"),
        )
    )
    updated = (
        update.with_overrides(tables["employees"].filter(update.condition))
        .withColumns({"old_salary": col("salary"), **update.values})
        .join(version_counts, "id", "left")
        .fillna(0, ["open_versions", "today"])
    )
    is_invalid = col("salary").isNull()
    if strict:
        is_invalid = ~fits_history() | (col("today") > 0)
        if "position_id" in update.values:
            updated = flag_unknown_keys(
                updated, "position_id", tables["positions"], "unknown_position"
            )
            is_invalid |= col("unknown_position")
    return updated.select(
        "id",
        calendar_years_between("hire_date", update.day).alias("tenure_years"),
        "old_salary",
        "salary",
        "bonus_percent",
        "position_id",
        "open_versions",
        is_invalid.alias("invalid"),
    )


def apply_terms_update(draft: Draft, update: TermsUpdate, strict: bool = True) -> None:
    """Update matching employees and add a history version for each, even if no values changed.

    Any invalid row rejects the whole update and is flagged in the ``review`` report. When not
    ``strict``, an employee whose bonus does not fit the history schema is updated without a new
    version, and a new version supersedes an existing one that starts on the same date.
    """
    draft.add_report("review", preview_terms_update(draft, update, strict))
    review = draft.report("review")
    if not review.filter("invalid").isEmpty():
        draft.refuse("some of the new terms are invalid")
        return
    employees = update.with_overrides(draft["employees"])
    draft.replace("employees", update_where(employees, update.condition, update.values))
    versions = build_open_versions(review, lit(update.day))
    versions = draft.with_new_ids("salary_history", versions, ["employee_id"])
    record_versions(draft, versions, earliest=versions)


def _format_review_report(result: StepResult, *columns: str) -> DataFrame:
    status = when(col("invalid"), "invalid").otherwise(
        "applied" if result.applied else "blocked"
    )
    column_renames = {
        "id": "employee_id",
        "salary": "new_salary",
        "position_id": "new_position_id",
    }
    return (
        result.reports["review"]
        .withColumnsRenamed(column_renames)
        .select("employee_id", *columns, "open_versions", status.alias("status"))
    )
