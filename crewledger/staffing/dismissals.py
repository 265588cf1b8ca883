"""Employee dismissals, modeled as soft deletes: log an entry and set the employee's dismissal date.

No rows are deleted. A dismissal does not close salary history or reassign direct reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, max_by, when

from crewledger import policy
from crewledger.functions.columns import any_of
from crewledger.functions.dates import timestamp_ntz_literal, is_in_period
from crewledger.operators.constraints import run_checks, enforce_constraints
from crewledger.operators.joins import salted_lookup
from crewledger.operators.updates import update_where
from crewledger.policy import Cohort
from crewledger.schema import DISMISSED_EMPLOYEES
from crewledger.sources.draft import Draft
from crewledger.sources.warehouse import Source, open_tables, open_warehouse, step_name


def dismiss_cohort(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cohorts: Sequence[Cohort] = policy.DISMISSAL_COHORTS,
    dismiss_date: date = policy.DISMISSAL_DATE,
    now: datetime = policy.NOW,
) -> DataFrame:
    """Dismiss employees matching each cohort's position and hire period; return the log entries.

    Previously dismissed employees also get a new entry and date. Raises ``StepRefused`` without
    making changes if a dismissal reason is unknown.
    """
    result = open_warehouse(spark, source, target).run_once(
        step_name(f"dismiss on {dismiss_date}", tuple(cohorts)),
        lambda draft: dismiss(draft, cohorts, dismiss_date, now),
    )
    return result.require_applied().reports["dismissals"]


def dismiss(
    draft: Draft,
    cohorts: Sequence[Cohort],
    dismiss_date: date,
    now: datetime,
    check_reasons: bool = True,
) -> None:
    """Append log entries in cohort order, set dismissal dates and add the ``dismissals`` report."""
    employees = draft["employees"]
    cohort_conditions = [
        (
            (col("position_id") == cohort.position_id)
            & is_in_period("hire_date", cohort.hired),
            index,
        )
        for index, cohort in enumerate(cohorts)
    ]
    reason_ids = lit([cohort.reason_id for cohort in cohorts]).cast("array<bigint>")
    members = run_checks(employees, cohort_conditions, "cohort").select(
        "cohort",
        col("id").alias("employee_id"),
        lit(dismiss_date).alias("dismiss_date"),
        timestamp_ntz_literal(now).alias("operation_date"),
        get(reason_ids, col("cohort").cast("int")).alias("dismissal_reason_id"),
        col("dismiss_date").alias("previous_dismiss_date"),
    )
    entries = draft.with_new_ids(
        "dismissed_employees", members, ["cohort", "employee_id"]
    ).select(*DISMISSED_EMPLOYEES.columns, "previous_dismiss_date")
    if check_reasons:
        enforce_constraints(
            draft, entries, DISMISSED_EMPLOYEES, ["dismissal_reason_id"]
        )
    if draft.refusal:
        return
    draft.append("dismissed_employees", entries, report="dismissals")
    in_any_cohort = any_of(is_member for is_member, _ in cohort_conditions)
    updated = update_where(
        employees, in_any_cohort, {"dismiss_date": lit(dismiss_date)}
    )
    draft.replace("employees", updated)


def apply_dismissals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update each employee's dismissal date from their latest log entry.

    Uses both the source log and any entries that jobs have added to the warehouse log. Returns
    each employee's old and new date with the applied ``log_id``. Entries for unknown employees
    are skipped and listed in the step's ``unknown_employees`` report.
    """
    source_log = open_tables(spark, source)["dismissed_employees"]
    result = open_warehouse(spark, source, target).run(
        "apply dismissals", lambda draft: sync_dismissal_dates(draft, source_log)
    )
    return result.reports["dismissal_dates"].select(
        col("id").alias("employee_id"), "old_dismiss_date", "dismiss_date", "log_id"
    )


def sync_dismissal_dates(draft: Draft, source_log: DataFrame) -> None:
    """Set dismissal dates from each employee's latest entry across the draft and source logs.

    Adds the ``dismissal_dates`` and ``unknown_employees`` reports.
    """
    employees = draft["employees"]
    log = draft.get("dismissed_employees", source_log)
    if not log.sameSemantics(source_log):
        log = log.unionByName(source_log.join(log, ["id", "employee_id"], "left_anti"))
    draft.add_report("unknown_employees", find_orphan_log_entries(log, employees))
    latest_entries = get_latest_log_entries(log).withColumnRenamed("employee_id", "id")
    updated = employees.join(latest_entries, "id", "left").withColumns(
        {
            "old_dismiss_date": col("dismiss_date"),
            "dismiss_date": coalesce("logged_date", "dismiss_date"),
        }
    )
    columns = [*employees.columns, "old_dismiss_date", "log_id"]
    draft.replace("employees", updated.select(*columns), report="dismissal_dates")


def dismissal_log_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the dismissal log with the dates on the employee records.

    The ``problem`` column is ``unknown_employee``, ``not_applied`` (date only in the log),
    ``not_logged`` (date only on the employee record) or ``date_differs``.
    """
    tables = open_tables(spark, source)
    employees = tables["employees"].select(
        "id", col("id").alias("employee_id"), col("dismiss_date").alias("stored_date")
    )
    stored_date = col("stored_date")
    logged_date = col("logged_date")
    mismatch_type = (
        when(col("id").isNull(), "unknown_employee")
        .when(stored_date.isNull(), "not_applied")
        .when(logged_date.isNull(), "not_logged")
        .otherwise("date_differs")
    )
    return (
        employees.join(
            get_latest_log_entries(tables["dismissed_employees"]), "employee_id", "full"
        )
        .filter(~stored_date.eqNullSafe(logged_date))
        .select(
            "employee_id",
            mismatch_type.alias("problem"),
            stored_date,
            logged_date,
            "log_rows",
        )
        .fillna(0, ["log_rows"])
    )


def get_latest_log_entries(log: DataFrame) -> DataFrame:
    """Return the latest entry (highest id) and the ``log_rows`` count for each ``employee_id``.

    A later entry supersedes an earlier one, even if its dismissal date is earlier.
    """
    return log.groupBy("employee_id").agg(
        count("*").alias("log_rows"),
        F.max("id").alias("log_id"),
        max_by("dismiss_date", "id").alias("logged_date"),
        max_by("operation_date", "id").alias("operation_date"),
        max_by("dismissal_reason_id", "id").alias("dismissal_reason_id"),
    )


def find_orphan_log_entries(log: DataFrame, employees: DataFrame) -> DataFrame:
    employee_ids = employees.select(col("id").alias("employee_id"))
    return salted_lookup(log, employee_ids, "employee_id", "left_anti")
