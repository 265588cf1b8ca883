"""Streaming aggregation of payments by department and quarter."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from crewledger.functions.dates import calendar_period
from crewledger.functions.money import total_paid
from crewledger.operators.departments import with_current_department
from crewledger.operators.joins import union_all
from crewledger.schema import MONEY_TOTAL
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.runner import MicroBatch, start_merge_stream

DEPARTMENT_CASHFLOW = "department_cashflow"
_PAYEES = "cashflow_stream_payees"

_KEY_TYPES = {"department_name": "string", "quarter_start": "date"}
_MEASURE_TYPES = {
    "payments": "bigint",
    "total_amount": MONEY_TOTAL,
    "staff_count": "bigint",
}


def maintain_department_cashflow(
    payments: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into ``department_cashflow``; late payments update their own quarter.

    The distinct payee count is exact. A state table tracks the payees already counted for each
    department and quarter, and each batch adds only new ones. Only the quarters present in the
    batch are read from the state table.
    """
    return start_merge_stream(
        warehouse,
        "department_cashflow",
        payments,
        _prepare_tables,
        _merge_batch,
        interval,
        _aggregate_payments,
    )


def _prepare_tables(draft: Draft) -> None:
    draft.create(DEPARTMENT_CASHFLOW, _KEY_TYPES | _MEASURE_TYPES)
    draft.create(
        _PAYEES, _KEY_TYPES | {"employee_id": "bigint"}, month_of="quarter_start"
    )


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    quarter = trunc("payment_date", "quarter").alias("quarter_start")
    return payments.groupBy("employee_id", quarter).agg(
        count("*").alias("payments"), total_paid().alias("total_amount")
    )


def _merge_batch(draft: Draft, totals: DataFrame) -> None:
    batch = MicroBatch(totals)
    tables = ChainMap({"employees": batch.touched(draft, "employees", "id")}, draft)
    enriched_totals = with_current_department(totals, tables)
    payee_totals = materialize(
        enriched_totals.select(*totals.columns, "department_name")
    )
    quarter_starts = totals.agg(collect_set("quarter_start")).first()[0]
    quarters = [calendar_period(start, months=3) for start in quarter_starts]
    existing_payees = batch.narrow(draft.in_periods(_PAYEES, quarters), "employee_id")
    new_payees = payee_totals.select(existing_payees.columns).join(
        existing_payees, existing_payees.columns, "left_anti"
    )
    draft.append(_PAYEES, new_payees, report=_PAYEES)
    increments = [payee_totals, draft.report(_PAYEES).withColumn("staff_count", lit(1))]
    summary = (
        union_all([draft[DEPARTMENT_CASHFLOW], *increments])
        .groupBy(*_KEY_TYPES)
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_TYPES))
    )
    draft.replace(DEPARTMENT_CASHFLOW, summary)
