"""Incrementally update the salary history from a feed of employee changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from crewledger.history import replay
from crewledger.history.versions import record_versions
from crewledger.operators.joins import deduplicate_feed
from crewledger.schema import EMPLOYEE_CHANGES, SALARY_HISTORY
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize, materialize_with_metrics
from crewledger.sources.warehouse import Source, open_tables, open_warehouse

PROCESSED_CHANGES_TABLE = "judged_changes"


def apply_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply ``employee_changes`` to the salary history and return the full history.

    Each employee gets at most one new version per day; see ``history.replay`` for the rules.
    Employees are updated in the same step, so the next batch starts from the correct terms.
    """
    changes = open_tables(spark, source)["employee_changes"]
    warehouse = open_warehouse(spark, source, target)
    with warehouse.change() as draft:
        merge_changes(draft, changes)
    return key_versions_by_origin(warehouse.tables["salary_history"])


def merge_changes(draft: Draft, changes: DataFrame) -> None:
    """Merge unprocessed changes into ``employees`` and ``salary_history``.

    Every new change is appended to ``judged_changes``, with a ``reason`` if it was rejected.
    """
    new_changes, metrics = materialize_with_metrics(
        deduplicate_feed(changes, draft.get(PROCESSED_CHANGES_TABLE)).select(
            *EMPLOYEE_CHANGES.columns
        ),
        first_day=F.min(unix_date(col("changed_at").cast("date"))),
    )
    # Skip versions that start before the earliest change, as they cannot cause a rejection.
    min_change_date = date_from_unix_date(lit(metrics["first_day"]))
    initial_tables = {
        "employees": draft["employees"],
        "salary_history": draft["salary_history"].filter(
            col("date_from") >= min_change_date
        ),
    }
    validated = materialize(
        replay.validate_changes(
            new_changes, replay.get_initial_state(initial_tables), draft
        )
    )
    versions = draft.with_new_ids(
        "salary_history",
        replay.build_accepted_versions(validated),
        ["changed_at", "change_id"],
    )
    draft.add_column("salary_history", "change_id", "bigint")
    record_versions(draft, versions, earliest=versions.filter("is_first"))
    draft.append(
        PROCESSED_CHANGES_TABLE, replay.with_rejection_reason(validated, versions)
    )
    draft.replace(
        "employees", replay.with_final_values(draft["employees"], validated, versions)
    )


def key_versions_by_origin(history: DataFrame) -> DataFrame:
    """Key each version of a merged history by its origin: a ``stored`` row or a ``change``."""
    origin = when(col("change_id").isNull(), "stored").otherwise("change")
    return history.select(
        origin.alias("origin"),
        coalesce("change_id", "id").alias("origin_id"),
        *SALARY_HISTORY.columns[1:],
    )
