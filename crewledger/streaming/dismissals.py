"""Streaming ingestion of dismissal log entries, keeping employee dismissal dates in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from crewledger.operators.joins import (
    flag_unknown_keys,
    deduplicate_feed,
    with_known_size,
)
from crewledger.operators.updates import update_where
from crewledger.schema import DISMISSED_EMPLOYEES
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Warehouse
from crewledger.staffing.dismissals import get_latest_log_entries
from crewledger.streaming.runner import MicroBatch, start_merge_stream

REJECTED_DISMISSALS = "rejected_dismissals"

_LOG_TABLE = DISMISSED_EMPLOYEES.name


def maintain_dismissals(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated log entries and set each employee's dismissal date from their latest.

    The latest entry is the one with the highest id, regardless of its reason or arrival order.
    Each micro-batch upserts only the affected employees. Entries for unknown employees are
    appended to ``rejected_dismissals``.
    """

    def merge_batch(draft: Draft, rows: DataFrame) -> None:
        batch = MicroBatch(rows)
        if not batch.size:
            return
        employees = materialize(batch.touched(draft, "employees", "id"))
        updated = merge_dismissals(draft, batch, employees, check_reasons=False)
        draft.upsert("employees", updated, "id")

    return start_merge_stream(
        warehouse, "dismissals", log, prepare_dismissals, merge_batch, interval
    )


def dismissal_status(tables: Tables) -> DataFrame:
    """Return each employee's dismissal date, latest ``log_id`` and ``log_rows`` count."""
    latest_entries = get_latest_log_entries(tables[_LOG_TABLE]).select(
        "employee_id", "log_id", "log_rows"
    )
    employees = tables["employees"].select(
        col("id").alias("employee_id"), "dismiss_date"
    )
    return employees.join(latest_entries, "employee_id", "left").fillna(0, ["log_rows"])


def prepare_dismissals(draft: Draft) -> None:
    """Create the tables that ``merge_dismissals`` appends to, if they do not exist."""
    for name, extra_columns in (
        (_LOG_TABLE, {}),
        (REJECTED_DISMISSALS, {"reason": "string"}),
    ):
        if name not in draft:
            draft.create(name, DISMISSED_EMPLOYEES.types | extra_columns)


def merge_dismissals(
    draft: Draft, batch: MicroBatch, employees: DataFrame, check_reasons: bool = True
) -> DataFrame:
    """Merge a micro-batch into the log and return ``employees`` with updated dismissal dates.

    ``employees`` must include the current row of every employee affected by the batch, and should
    be cheap to scan. The caller is responsible for writing the result.
    """
    if not batch.size:
        return employees
    log = draft[_LOG_TABLE]
    processed_ids = log.select("id").union(draft[REJECTED_DISMISSALS].select("id"))
    new_entries = deduplicate_feed(
        batch.rows, batch.narrow(processed_ids, "id", key="id")
    )
    validated = flag_unknown_keys(
        new_entries, "employee_id", employees, "stranger", among=batch.rows
    )
    rejection_reason = when(col("stranger"), "unknown_employee")
    if check_reasons:
        validated = flag_unknown_keys(
            validated, "dismissal_reason_id", draft["dismissal_reasons"], "vague"
        )
        rejection_reason = rejection_reason.when(col("vague"), "unknown_reason")
    validated = materialize(
        validated.select(*log.columns, rejection_reason.alias("reason"))
    )
    accepted = validated.filter(col("reason").isNull()).drop("reason")
    draft.append(_LOG_TABLE, accepted)
    draft.append(REJECTED_DISMISSALS, validated.dropna(subset="reason"))

    latest_entries = get_latest_log_entries(
        batch.narrow(log, "employee_id").union(accepted)
    )
    logged_dates = latest_entries.selectExpr(
        "employee_id AS id", "logged_date", "true AS is_logged"
    )
    joined = employees.join(with_known_size(logged_dates), "id", "left")
    updated = update_where(
        joined, col("is_logged"), {"dismiss_date": col("logged_date")}
    )
    return updated.select(*employees.columns)
