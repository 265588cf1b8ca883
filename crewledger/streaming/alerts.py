"""Streaming alerts for salary payments dated after a logged dismissal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import StreamingQuery

from crewledger.operators.joins import salted_lookup, union_all
from crewledger.policy import Period
from crewledger.schema import MONEY, SALARY
from crewledger.sources.draft import Draft
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.runner import MicroBatch, start_merge_stream

ALERTS = "payments_after_dismissal"
_SALARIES = "alert_stream_salaries"
_DISMISSALS = "alert_stream_dismissals"

_SALARY_TYPES = {
    "id": "bigint",
    "employee_id": "bigint",
    "amount": MONEY,
    "payment_date": "date",
}
_DISMISSAL_TYPES = {"log_id": "bigint", "employee_id": "bigint", "dismiss_date": "date"}
_ALERT_TYPES = {
    "payment_id": "bigint",
    "log_id": "bigint",
    "employee_id": "bigint",
    "amount": MONEY,
    "days_after": "int",
}


def maintain_dismissal_alerts(
    payments: DataFrame,
    log: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append alerts to ``payments_after_dismissal`` for salary payments dated after a dismissal.

    Both streams feed one query. Each matching payment and log entry pair produces an alert in the
    micro-batch where the second record arrives. All log entries are matched, including those that
    are later superseded.
    """
    salaries = payments.filter(col("payment_type") == SALARY)
    dismissals = log.withColumnRenamed("id", "log_id")
    combined_stream = union_all(
        [salaries.select(*_SALARY_TYPES), dismissals.select(*_DISMISSAL_TYPES)]
    )
    return start_merge_stream(
        warehouse,
        "dismissal_alerts",
        combined_stream,
        _prepare_tables,
        _merge_batch,
        interval,
    )


def _prepare_tables(draft: Draft) -> None:
    draft.create(ALERTS, _ALERT_TYPES)
    draft.create(_SALARIES, _SALARY_TYPES, month_of="payment_date")
    draft.create(_DISMISSALS, _DISMISSAL_TYPES)


def _merge_batch(draft: Draft, rows: DataFrame) -> None:
    dismissals = MicroBatch(rows.select(*_DISMISSAL_TYPES).dropna(subset="log_id"))
    if dismissals.size:
        min_dismiss_date = dismissals.rows.agg(F.min("dismiss_date")).first()[0]
        stored_salaries = draft.in_periods(
            _SALARIES, [Period(min_dismiss_date, date.max)]
        )
        draft.append(
            ALERTS,
            _build_alerts(
                dismissals.narrow(stored_salaries, "employee_id"), dismissals.rows
            ),
        )
        draft.append(_DISMISSALS, dismissals.rows)

    salaries = MicroBatch(rows.select(*_SALARY_TYPES).dropna(subset="id"))
    if salaries.size:
        draft.append(_SALARIES, salaries.rows)
        stored_dismissals = salaries.narrow(draft[_DISMISSALS], "employee_id")
        draft.append(ALERTS, _build_alerts(salaries.rows, stored_dismissals))


def _build_alerts(salaries: DataFrame, dismissals: DataFrame) -> DataFrame:
    return (
        salted_lookup(salaries, dismissals, "employee_id", "inner")
        .withColumnRenamed("id", "payment_id")
        .withColumn("days_after", datediff("payment_date", "dismiss_date"))
        .filter(col("days_after") > 0)
        .select(*_ALERT_TYPES)
    )
