"""Run six months of staff changes and pay runs in sequence.

Order matters because each pay run uses the salaries in effect when it is posted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from crewledger import policy
from crewledger.functions.money import total_or_zero
from crewledger.history.loading import reload_history
from crewledger.operators.joins import union_all
from crewledger.payroll.one_off import pay_awards
from crewledger.payroll.runs import PayRun
from crewledger.policy import Award, Cohort, Indexation, Promotion
from crewledger.schema import (
    BONUS,
    DISMISSED_EMPLOYEES,
    PAYROLL,
    SALARY,
    SALARY_HISTORY,
)
from crewledger.sources.draft import Draft
from crewledger.sources.warehouse import StepResult, Source, Warehouse, open_warehouse
from crewledger.staffing.dismissals import dismiss
from crewledger.staffing.raises import (
    apply_terms_update,
    build_indexation_update,
    build_promotion_update,
)

_PAYMENT_STAGES = {
    "first_paid": ("first salaries", "first bonuses", "awards"),
    "second_paid": ("second salaries", "second bonuses"),
}


@dataclass(frozen=True)
class PayCycleConfig:
    """Pay cycle settings. Within a warehouse, ``name`` distinguishes a rerun from a new cycle.

    The history stores one version per employee per day, so the promotion is recorded on the date
    of ``now`` and the raise one day later.
    """

    name: str = "pay cycle"
    now: datetime = policy.NOW
    cohorts: Sequence[Cohort] = policy.DISMISSAL_COHORTS
    dismiss_date: date = policy.DISMISSAL_DATE
    promotion: Promotion = policy.PROMOTION
    first_pay_dates: Sequence[date] = policy.FIRST_PAY_DATES
    awards: Sequence[Award] = policy.AWARDS
    indexation: Indexation = policy.INDEXATION
    second_pay_dates: Sequence[date] = policy.SECOND_PAY_DATES

    def stages(self, check_lookups: bool) -> dict[str, Callable[[Draft], None]]:
        """Return the stages in order. ``check_lookups`` rejects unknown reasons and bonus types."""
        promotion = build_promotion_update(self.promotion, self.now.date())
        indexation = build_indexation_update(
            self.indexation, self.now.date() + timedelta(days=1)
        )
        return {
            "dismiss": lambda draft: dismiss(
                draft, self.cohorts, self.dismiss_date, self.now, check_lookups
            ),
            "rebuild history": reload_history,
            "promote": lambda draft: apply_terms_update(draft, promotion, strict=False),
            "first salaries": PayRun(SALARY, self.first_pay_dates).post,
            "first bonuses": PayRun(BONUS, self.first_pay_dates).post,
            "awards": lambda draft: pay_awards(draft, self.awards, check_lookups),
            "raise": lambda draft: apply_terms_update(draft, indexation, strict=False),
            "second salaries": PayRun(SALARY, self.second_pay_dates).post,
            "second bonuses": PayRun(BONUS, self.second_pay_dates).post,
        }


def half_year_pay_cycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cycle: PayCycleConfig = PayCycleConfig(),
) -> DataFrame:
    """Apply dismissals and promotions, run payroll, apply raises, then run payroll again.

    Only the employees table is required; lookup tables are not used. In a new warehouse the
    dismissal log, salary history and payroll start empty. The history is always rebuilt. Returns
    each employee's final terms and their totals from the accepted runs before and after the
    raise. Payments already in the payroll are not posted again but count toward those totals.
    """
    empty_tables = [DISMISSED_EMPLOYEES, SALARY_HISTORY, PAYROLL]
    warehouse = open_warehouse(spark, source, target, empty_tables)
    results = run_cycle(warehouse, cycle, check_lookups=False)

    payments_df = union_all(
        results[stage]
        .reports["payments"]
        .filter(lit(results[stage].applied))
        .select("employee_id", col("amount").alias(total_column))
        for total_column, stages in _PAYMENT_STAGES.items()
        for stage in stages
    )
    totals_df = payments_df.groupBy("employee_id").agg(
        *(
            total_or_zero(total_column).alias(total_column)
            for total_column in _PAYMENT_STAGES
        )
    )
    return (
        warehouse.tables["employees"]
        .select(col("id").alias("employee_id"), "position_id", "salary", "dismiss_date")
        .join(totals_df, "employee_id", "left")
        .withColumns({name: coalesce(name, lit(0)) for name in _PAYMENT_STAGES})
    )


def run_cycle(
    warehouse: Warehouse, cycle: PayCycleConfig, check_lookups: bool
) -> dict[str, StepResult]:
    """Run and publish the pending stages, and return the result of every stage.

    A rejected stage keeps its report and the cycle continues. It is not retried on a rerun,
    because it would then read employment terms written by later stages.
    """
    return {
        stage: warehouse.run_once(
            f"{cycle.name}: {stage}", stage_fn, retry_refused=False
        )
        for stage, stage_fn in cycle.stages(check_lookups).items()
    }
