"""Streaming ingestion of payment requests, each validated and posted independently."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crewledger.operators.joins import deduplicate_feed
from crewledger.payroll.one_off import select_raw_requests, validate_payment_requests
from crewledger.schema import PAYMENT_REQUESTS, PAYROLL
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.runner import MicroBatch, start_merge_stream

POSTED_REQUESTS = "posted_requests"
INVALID_REQUESTS = "invalid_requests"


def maintain_payment_intake(
    requests: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each valid request to ``posted_requests`` exactly once, even if late or redelivered.

    Unlike in the batch job, an invalid request does not block the others. It is quarantined in
    ``invalid_requests`` with its raw values and the validation error in ``fault``.
    """
    return start_merge_stream(
        warehouse, "payment_intake", requests, _prepare_tables, _merge_batch, interval
    )


def _prepare_tables(draft: Draft) -> None:
    column_types = {
        name: data_type for name, data_type in PAYROLL.types.items() if name != "id"
    }
    draft.create(POSTED_REQUESTS, {"request_id": "bigint", **column_types})
    draft.create(INVALID_REQUESTS, {**PAYMENT_REQUESTS.types, "fault": "string"})


def _merge_batch(draft: Draft, rows: DataFrame) -> None:
    batch = MicroBatch(rows)
    processed_ids = (
        draft[INVALID_REQUESTS]
        .select("id")
        .union(draft[POSTED_REQUESTS].select("request_id"))
    )
    new_requests = deduplicate_feed(rows, batch.narrow(processed_ids, "id", key="id"))
    tables = ChainMap({"employees": batch.touched(draft, "employees", "id")}, draft)
    validated = materialize(validate_payment_requests(new_requests, tables))
    is_valid = col("fault").isNull()
    draft.append(
        POSTED_REQUESTS,
        validated.filter(is_valid).withColumnRenamed("id", "request_id"),
    )
    draft.append(
        INVALID_REQUESTS, select_raw_requests(validated.filter(~is_valid), "fault")
    )
