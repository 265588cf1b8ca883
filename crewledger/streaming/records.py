"""Streaming sync of employees, salary history and the dismissal log from two input streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from crewledger.history.replay import ASSIGNABLE_COLUMNS
from crewledger.operators.joins import union_all
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.dismissals import merge_dismissals, prepare_dismissals
from crewledger.streaming.runner import MicroBatch, start_merge_stream
from crewledger.streaming.salary_history import (
    following_other_jobs,
    merge_changes,
    prepare_changes,
)


def maintain_employee_records(
    changes: DataFrame,
    log: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply updates and dismissals as they arrive, making them visible to reports and pay runs.

    Combines the salary history and dismissal streams in one query that commits each micro-batch's
    employees, history and log atomically. A dismissal does not block employee changes, and is
    rejected if its employee or reason is unknown. Each rejected row is recorded once, with its
    ``reason``, in ``judged_changes`` or ``rejected_dismissals``.
    """
    feeds = {"change": changes, "entry": log}
    combined_stream = union_all(
        feed.select(struct("*").alias(name)) for name, feed in feeds.items()
    )
    return start_merge_stream(
        warehouse,
        "employee_records",
        combined_stream,
        _prepare_tables,
        _merge_batch,
        interval,
    )


def employee_records(tables: Tables) -> DataFrame:
    """Return each employee's terms, manager and dismissal date, with log and history summaries."""
    log = tables["dismissed_employees"]
    log_counts = log.groupBy("employee_id").agg(count("*").alias("log_rows"))
    history_summary = (
        tables["salary_history"]
        .groupBy("employee_id")
        .agg(count("*").alias("versions"), F.max("date_from").alias("terms_since"))
    )
    return (
        tables["employees"]
        .select(col("id").alias("employee_id"), *ASSIGNABLE_COLUMNS, "dismiss_date")
        .join(log_counts, "employee_id", "left")
        .join(history_summary, "employee_id", "left")
        .fillna(0, ["log_rows", "versions"])
    )


def _prepare_tables(draft: Draft) -> None:
    prepare_changes(draft)
    prepare_dismissals(draft)


def _merge_batch(draft: Draft, rows: DataFrame) -> None:
    """Apply both feeds with a single read and a single upsert of the affected employees."""
    combined_batch = MicroBatch(
        rows.selectExpr(
            "coalesce(change.employee_id, entry.employee_id) AS employee_id"
        )
    )
    if not combined_batch.size:
        return
    changes = MicroBatch(rows.dropna(subset="change").select("change.*"))
    dismissals = MicroBatch(rows.dropna(subset="entry").select("entry.*"))
    with following_other_jobs(draft):
        employees = materialize(combined_batch.touched(draft, "employees", "id"))
        updated = merge_dismissals(draft, dismissals, employees)
        draft.upsert("employees", merge_changes(draft, changes, updated), "id")
