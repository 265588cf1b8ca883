"""Monthly payroll close: merge employee changes, then post outstanding payments."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from crewledger import policy
from crewledger.history.upkeep import merge_changes
from crewledger.operators.joins import union_all
from crewledger.payroll.runs import PayRun
from crewledger.schema import BONUS, SALARY
from crewledger.sources.draft import Draft
from crewledger.sources.warehouse import Source, open_tables, open_warehouse
from crewledger.staffing.dismissals import sync_dismissal_dates

logger = logging.getLogger(__name__)

_REPORTS = {SALARY: "salaries", BONUS: "bonuses"}


def monthly_payroll_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pay_dates: Sequence[date] = policy.CLOSING_PAY_DATES,
    step: str = "close",
) -> DataFrame:
    """Close each month in order, and return every salary and bonus with its status.

    Logged dismissals are synced to the employees table first. Each month then merges the changes
    dated up to its pay date and runs salaries and bonuses, skipping employees who already have that
    payment in the calendar month. A rejected run posts nothing and the close continues; rejected
    changes are recorded in ``judged_changes``. Each month's tables are committed atomically.

    A month already closed under this ``step`` name is skipped. Closing it again under another
    name posts only outstanding payments.
    """
    if not pay_dates:
        raise ValueError("a close needs at least one pay date")
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, source, target)
    initial_version = warehouse.version

    def close_month(pay_date: date, draft: Draft) -> None:
        if warehouse.version == initial_version:
            sync_dismissal_dates(draft, tables["dismissed_employees"])
        merge_changes(
            draft, tables["employee_changes"].filter(to_date("changed_at") <= pay_date)
        )
        for payment_type, report in _REPORTS.items():
            run = PayRun(payment_type, [pay_date], once_a_month=True)
            if rejection_reason := run.attempt(draft, report):
                logger.warning(
                    "the %s of %s were refused: %s", report, pay_date, rejection_reason
                )

    results = [
        warehouse.run_once(f"{step} {day}", partial(close_month, day))
        for day in sorted(set(pay_dates))
    ]
    return union_all(
        result.reports[name] for result in results for name in _REPORTS.values()
    ).select(
        "employee_id",
        "pay_date",
        "payment_type",
        "amount",
        "status",
        col("id").alias("payment_id"),
    )
