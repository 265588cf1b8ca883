"""Regular pay runs: salaries and monthly bonuses for a calendar of pay dates.

Everyone employed on a pay date is paid a full month at their current rate; there is no proration
and salary history is ignored. Each run is atomic and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    lit,
    trunc,
    when,
)

from crewledger import policy
from crewledger.functions.dates import calendar_period, explode_days
from crewledger.functions.money import percent_of
from crewledger.functions.people import is_employed_on
from crewledger.operators.joins import union_all
from crewledger.operators.numbering import number_without_writing
from crewledger.policy import Period
from crewledger.schema import BONUS, MONTHLY_BONUS, PAYROLL, SALARY
from crewledger.sources.draft import Draft
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import Tables, read_payments_in_periods
from crewledger.sources.warehouse import Source, open_warehouse, step_name

_PAY_DATES = "posted_pay_dates"


@dataclass(frozen=True)
class PayRun:
    """A salary or monthly bonus run for a set of pay dates.

    A payment is skipped if the payroll already has one of the same type for that employee on the
    same day, or in the same month if ``once_a_month`` is set.
    """

    payment_type: str
    pay_dates: Sequence[date]
    bonus_delay_days: int = policy.BONUS_DELAY_DAYS
    once_a_month: bool = False

    def __post_init__(self) -> None:
        if self.payment_type not in (SALARY, BONUS):
            raise ValueError(
                f"a run pays {SALARY!r} or {BONUS!r}, not {self.payment_type!r}"
            )
        if not self.pay_dates:
            raise ValueError("a run needs at least one pay date")

    @property
    def step(self) -> str:
        dates = sorted(set(self.pay_dates))
        return step_name(
            f"pay {self.payment_type.lower()} {dates[0]} to {dates[-1]}", dates
        )

    def payments(self, tables: Tables) -> DataFrame:
        """Build the run's payroll rows with an ``already_paid`` flag. Ids are not yet assigned."""
        matches_type = col("payment_type") == self.payment_type
        if self.payment_type == SALARY:
            amount, delay, bonus_type = col("salary"), 0, None
        else:
            amount = percent_of("salary", "bonus_percent")
            delay, bonus_type = self.bonus_delay_days, MONTHLY_BONUS
            matches_type &= col("bonus_type_id") == bonus_type
        due_df = (
            tables["employees"]
            .withColumn("pay_date", explode_days(self.pay_dates))
            .filter(is_employed_on("pay_date"))
            .select(
                col("id").alias("employee_id"),
                "pay_date",
                lit(self.payment_type).alias("payment_type"),
                amount.alias("amount"),
                date_add("pay_date", delay).alias("payment_date"),
                lit(bonus_type).cast("bigint").alias("bonus_type_id"),
            )
        )

        dates = [day + timedelta(days=delay) for day in self.pay_dates]
        if self.once_a_month:
            period_key = trunc("payment_date", "month")
            periods = [calendar_period(d, 1) for d in dates]
        else:
            period_key = col("payment_date")
            periods = [Period(day, day) for day in dates]
        existing_df = read_payments_in_periods(tables, *periods).filter(matches_type)
        if existing_df.isEmpty():
            return due_df.withColumn("already_paid", lit(False))
        paid_df = existing_df.select("employee_id", period_key.alias("slot")).distinct()
        paid_df = paid_df.withColumn("already_paid", lit(True))
        joined_df = due_df.withColumn("slot", period_key).join(
            paid_df, ["employee_id", "slot"], "left"
        )
        # Materialize so that validation, id assignment and reporting don't each recompute the join.
        return materialize(joined_df.drop("slot").fillna(False, ["already_paid"]))

    def attempt(
        self, draft: Draft, report: str, rejection_reason: str | None = None
    ) -> str | None:
        """Append outstanding payments to ``payroll``, or return the reason the run was rejected.

        Any outstanding amount that is null or non-positive rejects the run. The ``report`` gives
        each row a status: ``already_paid``, ``invalid``, ``blocked`` or ``posted``.
        """
        payments_df = self.payments(draft)
        is_paid = col("already_paid")
        is_invalid = ~is_paid & ~coalesce(col("amount") > 0, lit(False))
        agg_exprs = bool_or(is_invalid), bool_or(is_paid), count_if(~is_paid)
        any_invalid, any_paid, due_count = payments_df.agg(*agg_exprs).first()
        if any_invalid:
            rejection_reason = "some amounts are null or not positive"
        status = when(is_paid, "already_paid").when(is_invalid, "invalid")
        status = status.otherwise("blocked" if rejection_reason else "posted")
        payments_df = payments_df.withColumn("status", status)
        if rejection_reason:
            draft.add_report(
                report, payments_df.withColumn("id", lit(None).cast("bigint"))
            )
            return rejection_reason
        due_df = payments_df.filter(~is_paid)
        last_id = draft.last_id("payroll")
        numbered_df = number_without_writing(
            due_df, "payment_date", ["employee_id"], "id", due_count, last_id
        )
        draft.append("payroll", numbered_df, report=report)
        if any_paid:
            draft.extend_report(report, payments_df.filter(is_paid))
        return None

    def post(self, draft: Draft) -> None:
        """Run ``attempt`` as a standalone step and record the dates in ``posted_pay_dates``.

        The step adds a ``payments`` report. It is also rejected if its dates overlap another run's.
        """
        dates_df = create_literal_df(
            draft.spark,
            [(self.payment_type, day) for day in set(self.pay_dates)],
            {"payment_type": "string", "pay_date": "date"},
        )
        overlap_error = None
        if (
            _PAY_DATES in draft
            and not draft[_PAY_DATES].join(dates_df, dates_df.columns).isEmpty()
        ):
            overlap_error = "an earlier run has paid some of these dates"
        draft.append(_PAY_DATES, dates_df)
        if rejection_reason := self.attempt(draft, "payments", overlap_error):
            draft.refuse(rejection_reason)


def salary_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    calendars: Sequence[Sequence[date]] = policy.PAY_CALENDARS,
) -> DataFrame:
    """Pay salaries, one run per calendar, and return every payment with its status.

    In a new warehouse the payroll starts empty.
    """
    runs = [PayRun(SALARY, pay_dates) for pay_dates in calendars]
    return _post_all(spark, source, target, runs).drop("bonus_type_id")


def bonus_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    calendars: Sequence[Sequence[date]] = policy.PAY_CALENDARS,
    delay_days: int = policy.BONUS_DELAY_DAYS,
) -> DataFrame:
    """Pay monthly bonuses, one run per calendar, and return every payment with its status.

    Eligibility is determined on the pay date, so a bonus can be paid after a dismissal. In a new
    warehouse the payroll starts empty.
    """
    runs = [PayRun(BONUS, pay_dates, delay_days) for pay_dates in calendars]
    return _post_all(spark, source, target, runs)


def _post_all(
    spark: SparkSession, source: Source, target: str | None, runs: Sequence[PayRun]
) -> DataFrame:
    warehouse = open_warehouse(spark, source, target, empty=[PAYROLL])
    results = [warehouse.run_once(run.step, run.post) for run in runs]
    return union_all(
        result.reports["payments"].withColumn("run_no", lit(run_number))
        for run_number, result in enumerate(results, start=1)
    ).select(
        "employee_id",
        "payment_date",
        "run_no",
        "payment_type",
        "bonus_type_id",
        "amount",
        "status",
        col("id").alias("payment_id"),
    )
