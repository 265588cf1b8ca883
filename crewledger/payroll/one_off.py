"""Off-cycle payments. These are not checked against employment dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from crewledger.functions.parsing import parse_amount, parse_date
from crewledger.operators.constraints import enforce_constraints
from crewledger.operators.joins import (
    flag_unknown_keys,
    lookup,
    deduplicate_feed,
    with_known_size,
)
from crewledger.policy import Award, Period
from crewledger.schema import BONUS, PAYMENT_REQUESTS, PAYROLL
from crewledger.sources.draft import Draft
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import Tables, read_payments_in_periods
from crewledger.sources.warehouse import Source, open_tables, open_warehouse

POSTED = "posted"


def post_payment_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse and validate manually entered payment requests, and post each batch atomically.

    Returns ``payment_verdicts``, which records every processed request. Those requests are never
    reprocessed. Rejected batches are stored with their raw values in ``refused_payment_requests``,
    and late-arriving requests for those batches are also blocked.
    """
    requests_df = open_tables(spark, source)["payment_requests"]
    warehouse = open_warehouse(spark, source, target)
    with warehouse.change() as draft:
        new_df = deduplicate_feed(
            requests_df, draft.get("payment_verdicts"), "request_id"
        )
        validated_df = materialize(validate_payment_requests(new_df, draft))
        rejected_batches_df = validated_df.filter(col("fault").isNotNull()).select(
            "batch_id"
        )
        if "refused_payment_requests" in draft:
            rejected_batches_df = rejected_batches_df.union(
                draft["refused_payment_requests"].select("batch_id")
            )
        blocked_df = rejected_batches_df.distinct().withColumn("block", lit("blocked"))

        status = coalesce("fault", "block", lit(POSTED))
        results_df = lookup(
            validated_df, with_known_size(blocked_df), "batch_id"
        ).withColumn("verdict", status)
        is_posted = col("verdict") == POSTED
        results_df = draft.with_new_ids(
            "payroll", results_df, [~is_posted, "id"], "number"
        )

        draft.append(
            "payroll", results_df.filter(is_posted).withColumn("id", col("number"))
        )
        draft.append(
            "refused_payment_requests",
            select_raw_requests(results_df.filter(~is_posted), "verdict"),
        )
        draft.append(
            "payment_verdicts",
            results_df.select(
                col("id").alias("request_id"),
                "batch_id",
                "amount",
                "payment_date",
                "verdict",
                when(is_posted, col("number")).alias("payment_id"),
            ),
        )
    return warehouse.tables["payment_verdicts"]


def validate_payment_requests(requests_df: DataFrame, tables: Tables) -> DataFrame:
    """Parse ``amount`` and ``payment_date``, and add the first error, if any, as ``fault``."""
    parsed_df = requests_df.withColumns(
        {
            "typed_amount": col("amount"),
            "typed_date": col("payment_date"),
            "amount": parse_amount("amount"),
            "payment_date": parse_date("payment_date"),
        }
    )
    flagged_df = flag_unknown_keys(
        parsed_df, "employee_id", tables["employees"], "unknown_employee"
    )
    flagged_df = flag_unknown_keys(
        flagged_df, "bonus_type_id", tables["bonus_types"], "unknown_bonus_type"
    )
    type_too_long = length("payment_type") > PAYROLL.max_lengths["payment_type"]
    error_code = (
        when(col("employee_id").isNull() | col("unknown_employee"), "bad_employee")
        .when(col("payment_type").isNull() | type_too_long, "bad_type")
        .when(col("amount").isNull() | (col("amount") == 0), "bad_amount")
        .when(col("payment_date").isNull(), "bad_date")
        .when(col("unknown_bonus_type"), "bad_bonus_type")
    )
    return flagged_df.select(*parsed_df.columns, error_code.alias("fault"))


def select_raw_requests(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the raw values of validated requests so that the sender can correct them."""
    raw_values = {"amount": col("typed_amount"), "payment_date": col("typed_date")}
    return validated_df.withColumns(raw_values).select(
        *PAYMENT_REQUESTS.columns, *extra_cols
    )


def pay_awards(draft: Draft, awards: Sequence[Award], check_types: bool = True) -> None:
    """Atomically append discretionary bonuses to ``payroll`` and report them as ``payments``.

    An award that matches an existing payment on every column except id is skipped.
    """
    columns = ["payment_type", *(field.name for field in fields(Award))]
    payments_df = create_literal_df(
        draft.spark,
        [
            (number, BONUS, *astuple(award))
            for number, award in enumerate(awards, start=1)
        ],
        {name: PAYROLL.types[name] for name in ("id", *columns)},
    )
    draft.add_report("payments", payments_df)
    cols_to_validate = [
        name for name in columns if check_types or name != "bonus_type_id"
    ]
    enforce_constraints(draft, payments_df, PAYROLL, cols_to_validate)
    if not draft.refusal:
        periods = (Period(award.payment_date, award.payment_date) for award in awards)
        existing_df = read_payments_in_periods(draft, *periods).join(
            payments_df, columns, "left_semi"
        )
        due_df = payments_df.join(existing_df, columns, "left_anti")
        draft.append("payroll", draft.with_new_ids("payroll", due_df, ["id"]))
