"""Ad-hoc inserts and updates for changes that no job covers.

As with jobs, ids are generated, constraints are enforced, dependent tables are updated, and the
change is committed or rejected atomically. Unlike jobs, these operations are not idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import policy
from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.history.versions import TRACKED_COLUMNS
from crewledger.operators.constraints import enforce_column_types, enforce_constraints
from crewledger.operators.updates import conform_to_schema, update_from, update_where
from crewledger.schema import DISMISSED_EMPLOYEES, EMPLOYEES, STORED_TABLES, TableSchema
from crewledger.sources.draft import Draft
from crewledger.sources.snapshot import MissingTableError
from crewledger.sources.warehouse import StepResult, Source, Warehouse, open_warehouse
from crewledger.staffing.dismissals import get_latest_log_entries
from crewledger.staffing.raises import TermsUpdate, apply_terms_update


def insert(
    warehouse: Warehouse,
    table: TableSchema,
    rows: DataFrame,
    *,
    now: datetime = policy.NOW,
) -> StepResult:
    """Insert rows into a stored table, filling missing columns with null.

    If there is no ``id`` column, rows get the next sequential ids, ordered by their column values.
    Dismissal log entries default ``operation_date`` to ``now`` if that column is absent, and their
    dates are propagated to ``employees``. The ``inserted`` report contains the rows as stored.
    """
    _validate_columns(rows.columns, table.columns)
    step_name = f"insert into {table.name}"
    return warehouse.run(step_name, lambda draft: add_rows(draft, table, rows, now))


def add_rows(
    draft: Draft, table: TableSchema, rows: DataFrame, now: datetime = policy.NOW
) -> None:
    """Stage an ``insert`` in an existing draft."""
    is_dismissal_log = table == DISMISSED_EMPLOYEES
    if is_dismissal_log and "operation_date" not in rows.columns:
        rows = rows.withColumn("operation_date", timestamp_ntz_literal(now))
    keyed_df = (
        rows
        if "id" in rows.columns
        else draft.with_new_ids(table.name, rows, rows.columns)
    )
    enforce_column_types(draft, keyed_df, table)
    if draft.refusal:
        return
    draft.append(
        table.name, conform_to_schema(keyed_df, table.types), report="inserted"
    )
    inserted_df = draft.report("inserted")
    if is_dismissal_log:
        dismissals_df = get_latest_log_entries(inserted_df).select(
            "employee_id", "logged_date"
        )
        updated_df = update_from(
            draft["employees"], dismissals_df.toDF("id", "dismiss_date"), "id"
        )
        draft.replace("employees", updated_df)
    enforce_constraints(
        draft, inserted_df, table, table.columns if keyed_df is rows else None
    )


def update_employees(
    warehouse: Warehouse,
    where: Column,
    updates: Mapping[str, Column],
    *,
    today: date = policy.TODAY,
) -> StepResult:
    """Update employees matching ``where``, evaluating all ``updates`` against the original row.

    Setting salary, bonus percent or position creates a new history version effective ``today``
    for each matched employee. This is allowed only once per day.
    """
    _validate_columns(list(updates), EMPLOYEES.columns[1:])

    def apply_updates(draft: Draft) -> None:
        employees_df = draft["employees"]
        updated_df = employees_df.filter(where).withColumns(dict(updates))
        enforce_column_types(draft, updated_df, EMPLOYEES)
        if draft.refusal:
            return
        typed_updates = {
            name: expr.cast(EMPLOYEES.types[name]) for name, expr in updates.items()
        }
        if TRACKED_COLUMNS.keys() & updates:
            apply_terms_update(draft, TermsUpdate(today, where, typed_updates))
        else:
            draft.replace("employees", update_where(employees_df, where, typed_updates))
        if not draft.refusal:
            enforce_constraints(
                draft,
                conform_to_schema(updated_df, EMPLOYEES.types),
                EMPLOYEES,
                updates,
            )

    return warehouse.run("update employees", apply_updates)


def insert_file(
    spark: SparkSession,
    source: Source,
    target: str,
    *,
    table: str,
    rows: str,
    now: datetime = policy.NOW,
) -> DataFrame:
    """Insert the Parquet file or directory ``rows`` into a stored table and return the new rows."""
    schemas_by_name = {schema.name: schema for schema in STORED_TABLES}
    if table not in schemas_by_name:
        raise MissingTableError(f"no table {table!r} among {sorted(schemas_by_name)}")
    warehouse = open_warehouse(spark, source, target)
    result = insert(
        warehouse, schemas_by_name[table], spark.read.parquet(rows), now=now
    )
    return result.require_applied().reports["inserted"]


def edit_employees(
    spark: SparkSession,
    source: Source,
    target: str,
    *,
    where: str,
    assign: Sequence[str],
    today: date = policy.TODAY,
) -> DataFrame:
    """Update employees matching a SQL predicate and return the updated rows.

    Each ``assign`` entry has the form ``column=<SQL expression>``, e.g. ``salary=salary + 100``.
    """
    assignments = (entry.partition("=") for entry in assign)
    updates = {
        column.strip(): F.expr(expression) for column, _, expression in assignments
    }
    warehouse = open_warehouse(spark, source, target)
    matched_ids_df = warehouse.tables["employees"].filter(where).select("id")
    update_employees(warehouse, F.expr(where), updates, today=today).require_applied()
    return warehouse.tables["employees"].join(matched_ids_df, "id", "left_semi")


def _validate_columns(columns: list[str], allowed: list[str]) -> None:
    if unknown := sorted(set(columns) - set(allowed)):
        raise ValueError(
            f"cannot set {', '.join(unknown)}; the columns are {', '.join(allowed)}"
        )
