"""Registry of the jobs available to the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crewledger import editing, schema
from crewledger.history import analysis, loading, upkeep
from crewledger.learning import anomalies, attrition, benchmark, forecast
from crewledger.payroll import audits, ledger, one_off, runs, statements
from crewledger.plans import (
    closing,
    expansion,
    lifecycle,
    migration,
    pay_cycle,
    provision,
    report_suite,
    structure,
)
from crewledger.quality import checks
from crewledger.reports import (
    cost_breakdown,
    department_cost,
    employee_pay,
    employees,
    estimates,
    organisation,
    overview,
    turnover,
)
from crewledger.staffing import (
    changes,
    dismissals,
    hire_dates,
    hiring,
    managers,
    raises,
)
from crewledger.streaming.alerts import maintain_dismissal_alerts
from crewledger.streaming.cashflow import maintain_department_cashflow
from crewledger.streaming.dismissals import maintain_dismissals
from crewledger.streaming.payment_intake import maintain_payment_intake
from crewledger.streaming.records import maintain_employee_records
from crewledger.streaming.salary_history import maintain_salary_history


class Stream(NamedTuple):
    """A streaming job and its streaming input tables, in argument order."""

    start: Callable[..., StreamingQuery]
    feeds: tuple[schema.TableSchema, ...]


JOBS: dict[str, Callable[..., DataFrame]] = {
    "table_provision": provision.provision,
    "staff_lifecycle": lifecycle.staff_lifecycle,
    "company_expansion": expansion.company_expansion,
    "half_year_pay_cycle": pay_cycle.half_year_pay_cycle,
    "report_suite_export": report_suite.export_report_suite,
    "monthly_payroll_close": closing.monthly_payroll_close,
    "migrate_with_quarantine": migration.migrate_with_quarantine,
    "add_departments_and_positions": structure.add_departments_and_positions,
    "hire_intake": hiring.hire_intake,
    "hire_from_plan": hiring.hire_from_plan,
    "employee_update_merge": changes.merge_employee_updates,
    "change_images": changes.change_images,
    "assign_managers_by_id": managers.assign_managers_by_id,
    "assign_managers_by_position": managers.assign_managers_by_position,
    "correct_hire_dates": hire_dates.correct_hire_dates,
    "dismiss_cohort": dismissals.dismiss_cohort,
    "apply_dismissals": dismissals.apply_dismissals,
    "dismissal_log_mismatches": dismissals.dismissal_log_mismatches,
    "promote_by_tenure": raises.promote_by_tenure,
    "index_salaries": raises.index_salaries,
    "payroll_salary_run": runs.salary_run,
    "payroll_bonus_run": runs.bonus_run,
    "payroll_one_off": one_off.post_payment_requests,
    "payroll_ledger_append": ledger.update_ledger,
    "payroll_year_to_date": statements.year_to_date,
    "prorated_salaries": statements.prorated_salaries,
    "duplicate_payments": audits.duplicate_payments,
    "payments_outside_employment": audits.payments_outside_employment,
    "salary_payment_reconciliation": audits.salary_reconciliation,
    "history_initial_load": loading.initial_load,
    "history_rebuild": loading.rebuild,
    "history_backfill_position": loading.backfill_position,
    "history_apply_changes": upkeep.apply_changes,
    "history_as_of": analysis.terms_as_of,
    "history_compact": analysis.compact,
    "history_repair": analysis.repair,
    "history_timeline_audit": analysis.timeline_audit,
    "history_drift": analysis.drift,
    "position_moves": analysis.position_moves,
    "check_primary_key": checks.check_primary_key,
    "check_unique": checks.check_unique,
    "check_foreign_key": checks.check_foreign_key,
    "check_not_null": checks.check_not_null,
    "check_predicate": checks.check_predicate,
    "check_type_bounds": checks.check_type_bounds,
    "report_overview": overview.overview,
    "report_latest_payments": overview.latest_payments,
    "report_latest_dismissals": overview.latest_dismissals,
    "view_employee_core": employees.employee_core,
    "report_employee_preview": employees.employee_preview,
    "report_cashflow_by_department": department_cost.cashflow_by_department,
    "report_accrual_by_department": department_cost.accrual_by_department,
    "cashflow_quarterly_trend": department_cost.cashflow_quarterly_trend,
    "cash_versus_accrual": department_cost.cash_versus_accrual,
    "bonus_mix_by_department": cost_breakdown.bonus_mix_by_department,
    "cost_change_bridge": cost_breakdown.cost_change_bridge,
    "cost_by_historical_department": cost_breakdown.cost_by_historical_department,
    "raise_effect_by_tenure": cost_breakdown.raise_effect_by_tenure,
    "raise_budget_preview": cost_breakdown.raise_budget_preview,
    "raise_exceptions": cost_breakdown.raise_exceptions,
    "report_accrual_by_employee": employee_pay.accrual_by_employee,
    "salary_segment_migration": employee_pay.salary_segment_migration,
    "window_dense_rank": employee_pay.salary_rank_in_department,
    "pay_versus_position_median": employee_pay.pay_versus_position_median,
    "report_churn_by_department": turnover.churn_by_department,
    "churn_by_reason": turnover.churn_by_reason,
    "headcount_monthly": turnover.headcount_monthly,
    "cohort_retention": turnover.cohort_retention,
    "manager_team_summary": organisation.manager_team_summary,
    "org_chain_depth": organisation.chain_depth,
    "org_subtree_rollup": organisation.subtree_rollup,
    "org_manager_cycles": organisation.manager_cycles,
    "nearest_active_manager": organisation.nearest_active_manager,
    "approx_people_paid": estimates.approx_people_paid,
    "approx_pay_percentiles": estimates.approx_pay_percentiles,
    "approx_salary_segments": estimates.approx_salary_segments,
    "attrition_risk_model": attrition.attrition_risk,
    "salary_benchmark_model": benchmark.salary_benchmark,
    "payroll_cost_forecast": forecast.payroll_cost_forecast,
    "payment_anomaly_scores": anomalies.payment_anomaly_scores,
}

# Unlike JOBS, these have required options and cannot run on defaults alone.
EDITS: dict[str, Callable[..., DataFrame]] = {
    "insert_rows": editing.insert_file,
    "edit_employees": editing.edit_employees,
}

STREAMS = {
    "stream_salary_history": Stream(
        maintain_salary_history, (schema.EMPLOYEE_CHANGES,)
    ),
    "stream_dismissals": Stream(maintain_dismissals, (schema.DISMISSED_EMPLOYEES,)),
    "stream_employee_records": Stream(
        maintain_employee_records, (schema.EMPLOYEE_CHANGES, schema.DISMISSED_EMPLOYEES)
    ),
    "stream_payment_intake": Stream(
        maintain_payment_intake, (schema.PAYMENT_REQUESTS,)
    ),
    "stream_department_cashflow": Stream(
        maintain_department_cashflow, (schema.PAYROLL,)
    ),
    "stream_payments_after_dismissal": Stream(
        maintain_dismissal_alerts, (schema.PAYROLL, schema.DISMISSED_EMPLOYEES)
    ),
}
