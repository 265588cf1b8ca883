"""Jobs that load and backfill the salary history from employee records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger.functions.people import fits_history
from crewledger.history.versions import build_open_versions
from crewledger.operators.updates import column_types, update_from
from crewledger.schema import SALARY_HISTORY
from crewledger.sources.draft import Draft
from crewledger.sources.warehouse import Source, open_warehouse


def initial_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert and return initial versions, effective on the hire date, for employees with none.

    Employees whose terms violate the history schema are listed in the step's ``misfits`` report.
    """

    def load_missing(draft: Draft) -> None:
        loaded_ids_df = (
            draft["salary_history"].select(col("employee_id").alias("id")).distinct()
        )
        _load_initial_versions(
            draft, draft["employees"].join(loaded_ids_df, "id", "left_anti")
        )

    result = open_warehouse(spark, source, target).run(
        "load missing history", load_missing
    )
    return result.reports["first_versions"].select(*SALARY_HISTORY.columns)


def rebuild(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Truncate the history, reset its ids and reload it from active and dismissed employees."""
    warehouse = open_warehouse(spark, source, target)
    warehouse.run("rebuild history", reload_history)
    return warehouse.tables["salary_history"]


def reload_history(draft: Draft) -> None:
    """Overwrite history with one open version per employee; report invalid rows as ``misfits``."""
    draft.create("salary_history", SALARY_HISTORY.types)
    _load_initial_versions(draft, draft["employees"])


def _load_initial_versions(draft: Draft, employees_df: DataFrame) -> None:
    invalid_df = employees_df.filter(~fits_history()).select(
        "id", "salary", "bonus_percent"
    )
    draft.add_report("misfits", invalid_df)
    versions_df = build_open_versions(employees_df, col("hire_date"))
    versions_df = draft.with_new_ids("salary_history", versions_df, ["employee_id"])
    draft.append("salary_history", versions_df, report="first_versions")


def backfill_position(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate a legacy history table by adding and backfilling ``position_id``.

    Historical positions are unknown, so every version gets the employee's current position. Only
    the legacy schema's columns are read from the source. Each step is committed separately, and
    a rerun resumes after the last completed step.
    """

    def load_legacy_history(draft: Draft) -> None:
        legacy_df = draft["salary_history"].drop("position_id")
        draft.create("salary_history", column_types(legacy_df))
        draft.append("salary_history", legacy_df)

    def add_column(draft: Draft) -> None:
        draft.add_column(
            "salary_history", "position_id", SALARY_HISTORY.types["position_id"]
        )

    def backfill_column(draft: Draft) -> None:
        positions_df = draft["employees"].select(
            col("id").alias("employee_id"), "position_id"
        )
        backfilled_df = update_from(
            draft["salary_history"], positions_df, "employee_id"
        )
        draft.replace("salary_history", backfilled_df)

    warehouse = open_warehouse(spark, source, target)
    warehouse.run_once("load history without positions", load_legacy_history)
    warehouse.run_once("add position to history", add_column)
    warehouse.run_once("fill position in history", backfill_column)
    return warehouse.tables["salary_history"]
