"""Validate employee changes and derive salary history versions from the accepted ones.

Changes are ordered by (``changed_at``, ``id``). Each sets the columns in its ``assigned`` list,
nulls included, and is *tracked* if the history records any of them. A change is rejected
entirely if it references an unknown employee, position or manager. A tracked change is also
rejected if the resulting terms are invalid for the history, or if its date is not after the
start of every version the employee has at that point.

These rules are sequential, but can be evaluated without looping over each employee's changes.
An accepted change always leaves valid terms, so only the first one depends on the stored values:
it must correct any that are invalid. From the next day on, the first valid change of each day is
accepted. An aggregation therefore keeps two candidates per employee and day, and the only
ordered pass is over an employee's days, regardless of how many changes they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    equal_null,
    expr,
    lag,
    last,
    lead,
    struct,
    when,
)

from crewledger.functions.columns import any_of
from crewledger.functions.people import fits_history, fits_history_percent
from crewledger.history.versions import TRACKED_HISTORY_COLUMNS, TRACKED_COLUMNS
from crewledger.operators.joins import (
    flag_unknown_keys,
    lookup,
    salted_lookup,
    union_all,
)
from crewledger.operators.updates import update_where
from crewledger.schema import EMPLOYEE_CHANGES, SALARY_HISTORY
from crewledger.sources.snapshot import Tables

ASSIGNABLE_COLUMNS = (*TRACKED_COLUMNS, "manager_id")

INVALID_TERMS = "invalid_terms"
NOT_AFTER_LAST_VERSION = "not_after_last_version"

_EMPLOYEE_DAY_KEY = ("employee_id", "date_from")
_CHANGE_ORDER = ("changed_at", "id")


def assigns_column(column: str) -> Column:
    """Return whether a change's ``assigned`` list contains the exact column name."""
    return expr(f"array_contains(assigned, '{column}') IS TRUE")


def is_tracked() -> Column:
    return any_of(assigns_column(column) for column in TRACKED_COLUMNS)


def get_initial_state(tables: Tables) -> DataFrame:
    """Return each employee's ``stored`` tracked values and latest version date, ``last_start``."""
    last_starts = (
        tables["salary_history"]
        .groupBy("employee_id")
        .agg(F.max("date_from").alias("last_start"))
    )
    return (
        tables["employees"]
        .select(
            col("id").alias("employee_id"), struct(*TRACKED_COLUMNS).alias("stored")
        )
        .join(last_starts, "employee_id", "left")
    )


def validate_changes(
    changes: DataFrame, initial_state: DataFrame, tables: Tables
) -> DataFrame:
    """Add a ``fault`` column with the validation errors that do not depend on other changes.

    ``initial_state`` comes from ``get_initial_state``. Position and manager references are
    checked against ``tables``.
    """
    flagged = flag_unknown_keys(
        changes, "position_id", tables["positions"], "unknown_position"
    )
    flagged = flag_unknown_keys(
        flagged, "manager_id", tables["employees"], "unknown_manager"
    )
    validation_error = (
        when(col("stored").isNull(), "unknown_employee")
        .when(
            assigns_column("position_id") & col("unknown_position"), "unknown_position"
        )
        .when(assigns_column("manager_id") & col("unknown_manager"), "unknown_manager")
        .when(assigns_column("salary") & col("salary").isNull(), INVALID_TERMS)
        .when(
            assigns_column("bonus_percent") & ~fits_history_percent("bonus_percent"),
            INVALID_TERMS,
        )
        .when(
            is_tracked() & (col("date_from") <= col("last_start")),
            NOT_AFTER_LAST_VERSION,
        )
    )
    return (
        salted_lookup(flagged, initial_state, "employee_id")
        .withColumn("date_from", col("changed_at").cast("date"))
        .select(
            *EMPLOYEE_CHANGES.columns,
            "date_from",
            "stored",
            validation_error.alias("fault"),
        )
    )


def select_candidate_changes(validated: DataFrame) -> DataFrame:
    """Return the validated changes that could create a version, whatever else arrives later.

    Per employee and day, keep the first error-free tracked change that gives valid terms when
    applied to the stored values, and the first that does not. The reduction is idempotent and
    unaffected by duplicate rows, so the candidates are the only state a stream needs to keep.
    """
    other_columns = [
        name
        for name in validated.columns
        if name not in (*_EMPLOYEE_DAY_KEY, *_CHANGE_ORDER)
    ]
    return (
        validated.filter(col("fault").isNull() & is_tracked())
        .groupBy(*_EMPLOYEE_DAY_KEY, _is_valid_as_first_change())
        .agg(F.min(struct(*_CHANGE_ORDER, *other_columns)).alias("first"))
        .select(*_EMPLOYEE_DAY_KEY, "first.*")
    )


def get_latest_manager_changes(validated: DataFrame) -> DataFrame:
    """Return each employee's latest valid manager-only change, which overwrites earlier ones."""
    other_columns = [
        name
        for name in validated.columns
        if name not in ("employee_id", *_CHANGE_ORDER)
    ]
    return (
        validated.filter(
            col("fault").isNull() & ~is_tracked() & assigns_column("manager_id")
        )
        .groupBy("employee_id")
        .agg(F.max(struct(*_CHANGE_ORDER, *other_columns)).alias("last"))
        .select("employee_id", "last.*")
    )


def build_accepted_versions(validated: DataFrame) -> DataFrame:
    """Return the accepted tracked changes with the terms and dates of the versions they create.

    ``id`` is renamed to ``change_id``, and ``is_first`` flags each employee's earliest change.
    """
    employee_window = Window.partitionBy("employee_id").orderBy(*_CHANGE_ORDER)
    running_window = employee_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    accepted = (
        select_candidate_changes(validated)
        .withColumn("repaired", F.max(_is_valid_as_first_change()).over(running_window))
        .filter("repaired")
        .withColumn("last_day", lag("date_from").over(employee_window))
        .filter(~equal_null("last_day", "date_from"))
    )

    def forward_fill(name: str) -> Column:
        # Wrapping the value in a struct distinguishes "set to null" from "not set".
        last_assigned = last(
            when(assigns_column(name), struct(name)), ignorenulls=True
        ).over(running_window)
        value = coalesce(last_assigned, struct(f"stored.{name}"))[name]
        return value.try_cast(SALARY_HISTORY.types[TRACKED_COLUMNS[name]])

    version_columns = {
        history_name: forward_fill(name)
        for name, history_name in TRACKED_COLUMNS.items()
    }
    version_columns["date_to"] = date_sub(lead("date_from").over(employee_window), 1)
    version_columns["is_first"] = col("last_day").isNull()
    return (
        accepted.withColumns(version_columns)
        .drop("salary", "stored", "fault", "repaired", "last_day")
        .withColumnRenamed("id", "change_id")
    )


def _is_valid_as_first_change() -> Column:
    """Return whether applying a change to the stored values gives terms valid for the history."""
    salary, bonus_percent = (
        when(assigns_column(name), col(name)).otherwise(col(f"stored.{name}"))
        for name in ("salary", "bonus_percent")
    )
    return fits_history(salary, bonus_percent)


def with_rejection_reason(validated: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the changes with a rejection ``reason``, which is null for accepted changes."""
    accepted = versions.select(
        *_EMPLOYEE_DAY_KEY,
        struct("changed_at", col("change_id").alias("id")).alias("winner"),
    )
    sort_key = struct(*_CHANGE_ORDER)
    accepted_key = col("winner")
    reason = (
        when(
            col("fault").isNotNull() | ~is_tracked() | (sort_key == accepted_key),
            col("fault"),
        )
        .when(sort_key > accepted_key, NOT_AFTER_LAST_VERSION)
        .otherwise(INVALID_TERMS)
    )
    return lookup(validated, accepted, _EMPLOYEE_DAY_KEY).select(
        *EMPLOYEE_CHANGES.columns, reason.alias("reason")
    )


def with_final_values(
    employees: DataFrame, validated: DataFrame, versions: DataFrame
) -> DataFrame:
    """Update employees with their latest version's terms and their latest assigned manager."""
    untracked = validated.filter(col("fault").isNull() & ~is_tracked())
    manager = when(
        assigns_column("manager_id"), struct("changed_at", "change_id", "manager_id")
    )
    terms = when(col("date_to").isNull(), struct(*TRACKED_HISTORY_COLUMNS))
    accepted = [
        versions.withColumns({"manager": manager, "terms": terms}),
        untracked.withColumnRenamed("id", "change_id").withColumn("manager", manager),
    ]
    latest_values = (
        union_all(accepted)
        .groupBy(col("employee_id").alias("id"))
        .agg(F.max("manager").alias("manager"), F.max("terms").alias("terms"))
    )
    merged = update_where(
        employees.join(latest_values, "id", "left"),
        col("terms").isNotNull(),
        {
            name: col("terms")[history_name]
            for name, history_name in TRACKED_COLUMNS.items()
        },
    )
    has_manager_change = col("manager").isNotNull()
    return update_where(
        merged, has_manager_change, {"manager_id": col("manager.manager_id")}
    )
