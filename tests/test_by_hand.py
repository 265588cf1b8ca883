"""Test reports, audits and checks on small datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from crewledger.catalogue import JOBS
from crewledger.policy import Period
from tests.records import (
    change,
    employee,
    hire_request,
    dismissal_entry,
    payment,
    payment_request,
    version,
)
from tests.results import collect_lines

DISMISS_DATE = "2026-01-31"
# Employees 1 and 2 are in the Board department, 3 is in Workshop and 4 has no department.
STAFF = [
    employee(1),
    employee(2),
    employee(3, position_id=201),
    employee(4, position_id=None),
]
# Arrows point from employee to manager. Employees 2, 3, 6 and 9 are dismissed.
# Tree: 1 <- 2 <- 3 <- 4 and 5. Dangling: 7 -> 6 -> unknown ID. Cycles: 10 -> 8 <-> 9; 11 -> 11.
HIERARCHY = [
    employee(
        employee_id,
        manager_id=manager_id,
        dismiss_date=DISMISS_DATE if employee_id in (2, 3, 6, 9) else None,
    )
    for employee_id, manager_id in enumerate(
        [None, 1, 2, 3, 3, 99, 6, 9, 8, 8, 11], start=1
    )
]


@pytest.fixture
def result(spark, company):
    """Provide a helper that runs a job on the given tables and returns sorted rows as strings."""

    def run_job(
        job: str, options: dict | None = None, **tables: list[dict]
    ) -> list[str]:
        return collect_lines(JOBS[job](spark, company(**tables), **options or {}))

    return run_job


def bonus(
    payment_id: int,
    employee_id: int,
    amount: object,
    payment_date: str,
    bonus_type_id: int | None,
) -> dict:
    return payment(
        payment_id,
        employee_id,
        amount,
        payment_date,
        payment_type="Bonus",
        bonus_type_id=bonus_type_id,
    )


def test_prorated_salaries(result):
    employees = [
        employee(1, hire_date="2024-02-20", dismiss_date="2024-03-01"),
        employee(2, hire_date="2026-08-15"),
        employee(3, hire_date="2026-08-16"),
    ]
    history = [
        version(1, 1, "2024-02-22", salary_amount=9999),
        version(2, 1, "2024-02-22", "2024-02-29", salary_amount=2900),
    ]
    assert result("prorated_salaries", employees=employees, salary_history=history) == [
        "1 2024-02-01 10 2 800.00",
        "1 2024-03-01 1 0 322.55",
        "2 2026-08-01 1 1 0.00",
    ]
    leap_day_options = {"period": Period(date(2024, 2, 29), date(2024, 2, 29))}
    assert result(
        "prorated_salaries",
        leap_day_options,
        employees=employees,
        salary_history=history,
    ) == ["1 2024-02-01 1 0 100.00"]


def test_raise_budget_preview_and_exceptions(result):
    employees = [
        employee(1, salary=6000),
        employee(2, salary="6000.01"),
        employee(10, hire_date="2025-12-31", bonus_percent="999.99"),
        employee(11, hire_date="2026-01-01", bonus_percent=1000),
        employee(12, position_id=None, salary=None),
        employee(13, salary=None, dismiss_date=DISMISS_DATE),
    ]
    assert result("raise_budget_preview", employees=employees) == [
        "- 1 0 0 1 0.00 0.00 -",
        "Board 4 1 1 1 14000.01 14200.00 0.0143",
    ]
    assert result("raise_exceptions", employees=employees) == [
        "2 6000.01 6000.00 lowered",
        "11 1000.00 1000.00 bonus_too_large",
        "12 - - no_salary",
    ]


def test_history_repair(result):
    history = [
        version(1, 1, "2020-01-01", bonus_percent=None),
        version(2, 1, "2020-03-01", "2020-03-31", salary_amount=2),
        version(3, 1, "2020-03-01", "2020-03-31", salary_amount=3),
        version(4, 1, "2020-06-02", "2020-06-01"),
    ]
    assert result("history_repair", salary_history=history) == [
        "1 1 1000.00 - 2020-01-01 2020-02-29 101 1",
        "2 1 3.00 10.00 2020-03-01 2020-03-31 101 3",
        "3 1 1000.00 - 2020-04-01 - 101 1",
    ]


def test_company_expansion(result):
    plan = [(701, 2, 900), (701, 1, None), (502, 1, 5), (501, 0, 5), (None, 1, 5)]
    rows = [dict(zip(("position_id", "quantity", "salary"), row)) for row in plan]
    assert result("company_expansion", employees=[employee(2)], hiring_plan=rows) == [
        "2 False 101 1000.00 - -",
        "3 True 502 5.00 - -",
        "4 True 701 - 2 2022-08-28",
        "5 True 701 900.00 2 2023-05-18",
        "6 True 701 900.00 2 -",
    ]


def test_change_images(result):
    changes = [
        change(2, 1, "2026-09-01", salary="0.5"),
        *[change(1, 1, "2026-09-01", salary=None, manager_id=None)] * 2,
        change(3, 9, "2026-09-01", salary=1),
    ]
    assert result(
        "change_images", employees=[employee(1)], employee_changes=changes
    ) == [
        "1 manager_id 1 - - False",
        "1 salary 1 1000.00 - True",
        "2 salary 1 - 0.50 True",
    ]


def test_dismissal_log_mismatches(result):
    employees = [
        employee(1),
        *(
            employee(employee_id, dismiss_date=DISMISS_DATE)
            for employee_id in (2, 3, 4)
        ),
    ]
    entries = [
        (1, DISMISS_DATE),
        (3, DISMISS_DATE),
        (3, "2026-01-30"),
        (4, "2026-02-01"),
        (4, DISMISS_DATE),
        (9, DISMISS_DATE),
    ]
    dismissal_log = [
        dismissal_entry(entry_id, *entry) for entry_id, entry in enumerate(entries)
    ]
    assert result(
        "dismissal_log_mismatches",
        employees=employees,
        dismissed_employees=dismissal_log,
    ) == [
        "1 not_applied - 2026-01-31 1",
        "2 not_logged 2026-01-31 - 0",
        "3 date_differs 2026-01-31 2026-01-30 2",
        "9 unknown_employee - 2026-01-31 1",
    ]


def test_year_to_date(result):
    payroll = [
        payment(3, 1, 5, "2025-12-31"),
        payment(2, 1, -1, "2026-01-01"),
        bonus(1, 1, 10, "2026-01-01", None),
    ]
    assert result("payroll_year_to_date", payroll=payroll) == [
        "1 1 2026-01-01 10.00 1 10.00",
        "2 1 2026-01-01 -1.00 2 9.00",
        "3 1 2025-12-31 5.00 1 5.00",
    ]


def test_duplicate_payments(result):
    payroll = [
        *(payment(payment_id, 1, "2.50", DISMISS_DATE) for payment_id in (7, 5, 6)),
        payment(8, 1, "2.51", DISMISS_DATE),
        payment(9, 1, "2.50", DISMISS_DATE, payment_type="salary"),
        payment(10, 1, "2.50", DISMISS_DATE, bonus_type_id=1),
    ]
    assert result("duplicate_payments", payroll=payroll) == [
        "5 1 Salary 2.50 2026-01-31 - 3 5.00"
    ]


def test_payments_outside_employment(result):
    payment_dates = ["2026-01-09", "2026-01-10", DISMISS_DATE, "2026-02-01"]
    payroll = [
        payment(payment_id, 1, 1, day) for payment_id, day in enumerate(payment_dates)
    ]
    payroll += [bonus(4, 1, 1, "2026-02-05", 1), bonus(5, 1, 1, "2026-02-07", 1)]
    payroll += [bonus(6, 1, 1, "2027-01-01", None), payment(7, 2, 1, "2099-01-01")]
    employees = [
        employee(1, hire_date="2026-01-10", dismiss_date=DISMISS_DATE),
        employee(2),
    ]
    assert result(
        "payments_outside_employment", employees=employees, payroll=payroll
    ) == [
        "0 1 2026-01-09 1.00 before_hire 1",
        "3 1 2026-02-01 1.00 after_dismissal 1",
        "5 1 2026-02-07 1.00 after_dismissal 2",
    ]


def test_history_apply_changes(result):
    changes = [
        change(1, 1, "2026-08-01T23:59:59", salary=1),
        change(2, 1, "2026-08-02", salary=None),
        change(3, 1, "2026-08-02", bonus_percent=None),
        change(4, 1, "2026-08-02", salary=4),
    ]
    tables = {
        "employees": [employee(1)],
        "salary_history": [version(7, 1, "2026-08-01")],
    }
    assert result("history_apply_changes", employee_changes=changes, **tables) == [
        "change 3 1 1000.00 - 2026-08-02 - 101",
        "stored 7 1 1000.00 10.00 2026-08-01 2026-08-01 101",
    ]


def test_timeline_audit(result):
    intervals = [(1, 9), (10, 19), (21, 25), (25, None), (25, 24)]
    history = [
        version(
            version_id, 1, date(2026, 1, start_day), end_day and date(2026, 1, end_day)
        )
        for version_id, (start_day, end_day) in enumerate(intervals, start=1)
    ]
    assert result("history_timeline_audit", salary_history=history) == [
        "2 gap 1 1",
        "3 overlap 1 1",
        "4 left_open 1 -",
        "5 backwards 1 1",
        "5 last_closed 1 -",
    ]


def test_history_drift(result):
    history = [
        version(1, 2, "2020-01-01", "2099-01-01"),
        version(2, 3, "2020-01-01", position_id=201),
        version(3, 3, "2020-01-01", position_id=None, salary_amount="1000.01"),
        version(4, 4, "2020-01-01", position_id=None),
    ]
    assert result("history_drift", employees=STAFF, salary_history=history) == [
        "1 no_history -",
        "2 no_open_version -",
        "3 position_id 3",
        "3 salary 3",
    ]


def test_position_moves(result):
    assignments = [
        ("2025-01-01", None),
        ("2025-12-31", 101),
        ("2025-12-31", 102),
        ("2026-01-01", 999),
    ]
    history = [
        version(
            version_id,
            1,
            date_from,
            position_id=position_id,
            salary_amount=version_id * version_id,
        )
        for version_id, (date_from, position_id) in enumerate(assignments)
    ]
    assert result("position_moves", salary_history=history) == [
        "2025 101 102 1 1 3.00 True",
        "2026 102 999 1 1 5.00 -",
    ]


def test_check_unique(result):
    assert result(
        "check_unique",
        employees=[employee(1, email=None), employee(2, email="a@test.example")],
        hire_requests=[hire_request(1, email=None)] * 2
        + [hire_request(2, email="A@test.example")],
        salary_history=[version(1, 1, "2026-09-01")],
        employee_changes=[
            change(1, 1, "2026-09-01T23:59:59", salary=1),
            change(2, 1, "2026-09-01", manager_id=2),
            change(3, 1, "2026-09-02", salary=1),
        ],
    ) == ["email - 1 1", "version_day 1/2026-09-01 1 1"]


def test_check_foreign_key(result):
    assert result(
        "check_foreign_key",
        employees=[
            employee(1, manager_id=1, position_id=None),
            employee(2, manager_id=3),
        ],
        payroll=[bonus(5, 3, 1, DISMISS_DATE, 5), bonus(6, 3, 1, DISMISS_DATE, 4)],
        salary_history=[version(1, 1, DISMISS_DATE, position_id=999)],
    ) == [
        "employees manager_id 2 3",
        "payroll bonus_type_id 5 5",
        "payroll employee_id 5 3",
        "payroll employee_id 6 3",
    ]


def test_check_not_null(result):
    assert result(
        "check_not_null",
        hire_requests=[hire_request(1, first_name="", last_name=None, hire_date=None)]
        * 2,
        payment_requests=[payment_request(1, batch=1, amount="?")],
        employee_changes=[
            change(1, 1, DISMISS_DATE, salary=None),
            change(2, 1, DISMISS_DATE, manager_id=None),
        ],
    ) == [
        "employee_changes 1 salary",
        "hire_requests 1 hire_date",
        "hire_requests 1 last_name",
    ]


def test_check_type_bounds(result):
    assert result(
        "check_type_bounds",
        employees=[
            employee(
                1, first_name="\U0001f600" * 50, bonus_percent="999.99", email=None
            )
        ],
        hire_requests=[hire_request(1, last_name="x" * 50 + " ", bonus_percent=-1000)]
        * 2,
    ) == ["hire_requests 1 bonus_percent 3 4", "hire_requests 1 last_name 50 51"]


def test_latest_payments_and_dismissals(result):
    dates_by_id = {
        1: "2099-01-01",
        **dict.fromkeys(range(2, 7), DISMISS_DATE),
        7: "2026-01-30",
    }
    payroll = [
        payment(payment_id, 9, 0, day) for payment_id, day in dates_by_id.items()
    ]
    expected = [
        f"{payment_id} 9 Salary 0.00 {dates_by_id[payment_id]} -"
        for payment_id in (1, 3, 4, 5, 6)
    ]
    assert result("report_latest_payments", payroll=payroll) == expected
    dismissal_log = [
        dismissal_entry(entry_id, 9, day, operation_date="2000-01-01")
        for entry_id, day in dates_by_id.items()
    ]
    expected = [
        f"{entry_id} 9 {dates_by_id[entry_id]} 2000-01-01 00:00:00 1"
        for entry_id in (1, 3, 4, 5, 6)
    ]
    assert (
        result("report_latest_dismissals", dismissed_employees=dismissal_log)
        == expected
    )


def test_employee_preview(result):
    employees = [
        employee(
            1,
            manager_id=6,
            middle_name="M",
            birthday="2000-12-31",
            dismiss_date=DISMISS_DATE,
        ),
        *(
            employee(employee_id, position_id=None, email=None)
            for employee_id in (6, 5, 4, 3, 2)
        ),
    ]
    assert result("report_employee_preview", employees=employees) == [
        "1 Quill Ada M e1@test.example Post 101 Board Quill A."
        " 1000.00 10.00 26 6 2020-01-01 Уволен",
        *(
            f"{employee_id} Quill Ada  - - - Топ-менеджмент 1000.00 10.00 - 6 2020-01-01 Работает"
            for employee_id in (2, 3, 4, 5)
        ),
    ]


def test_quarterly_trend_and_cash_versus_accrual(result):
    payment_rows = [(1, 10, "2025-03-31"), (2, 10, "2025-01-01"), (1, 30, "2025-07-01")]
    payment_rows += [(3, 60, "2025-08-01"), (4, 99, "2025-08-01")]
    tables = {
        "employees": STAFF,
        "payroll": [payment(i, *row) for i, row in enumerate(payment_rows)],
    }
    assert result("cashflow_quarterly_trend", **tables) == [
        "Board 2025-01-01 2 20.00 - - 1.0000",
        "Board 2025-04-01 0 0.00 -1.0000 - -",
        "Board 2025-07-01 1 30.00 - - 0.3333",
        "Workshop 2025-07-01 1 60.00 - - 0.6667",
    ]
    assert result("cash_versus_accrual", **tables) == [
        "Board 2024-10-01 0.00 10.00 10.00",
        "Board 2025-01-01 20.00 10.00 -10.00",
        "Board 2025-04-01 0.00 30.00 30.00",
        "Board 2025-07-01 30.00 0.00 -30.00",
        "Workshop 2025-07-01 60.00 60.00 0.00",
    ]


def test_bonus_mix(result):
    payroll = [
        bonus(i, 1, i + 1, "2025-12-31", bonus_type_id)
        for i, bonus_type_id in enumerate([1, 2, 3, 4, None])
    ]
    payroll += [
        payment(5, 2, 7, "2026-01-01"),
        payment(6, 2, 8, DISMISS_DATE, payment_type="salary"),
    ]
    assert result("bonus_mix_by_department", employees=STAFF, payroll=payroll) == [
        "Board 2025 0.00 1.00 2.00 3.00 4.00 5.00 1",
        "Board 2026 7.00 0.00 0.00 0.00 0.00 8.00 0",
    ]


def test_cost_change_bridge(result):
    payment_rows = [(1, 10, "2026-04-30"), (1, 15, "2026-05-01"), (2, 7, "2026-02-01")]
    payment_rows += [
        (2, 99, "2026-08-01"),
        (3, 99, DISMISS_DATE),
        (3, 4, "2026-07-31"),
        (4, 99, "2026-05-01"),
    ]
    payroll = [payment(i, *row) for i, row in enumerate(payment_rows)] + [
        bonus(9, 1, 2, "2026-05-01", 1)
    ]
    assert result("cost_change_bridge", employees=STAFF, payroll=payroll) == [
        "Board 17.00 0.00 -7.00 5.00 2.00 17.00",
        "Workshop 0.00 4.00 0.00 0.00 0.00 4.00",
    ]


def test_cost_by_historical_department(result):
    history = [
        version(1, 3, "2026-01-01", position_id=201),
        version(2, 3, "2026-01-01", DISMISS_DATE),
    ]
    payment_rows = [
        (3, 1, "2025-12-31"),
        (3, 2, DISMISS_DATE),
        (3, 4, "2026-02-01"),
        (4, 8, DISMISS_DATE),
    ]
    tables = {
        "salary_history": history,
        "payroll": [payment(i, *row) for i, row in enumerate(payment_rows)],
    }
    assert result("cost_by_historical_department", employees=STAFF, **tables) == [
        "(unassigned) 2025-10-01 1 1.00 1.00",
        "(unassigned) 2026-01-01 1 8.00 0.00",
        "Board 2026-01-01 1 2.00 2.00",
        "Workshop 2026-01-01 1 4.00 0.00",
    ]


def test_raise_effect_by_tenure(result):
    history = [
        version(1, 1, "2026-02-28"),
        version(2, 1, "2026-05-31", salary_amount=9),
        version(3, 1, "2026-05-31", salary_amount=1500),
        version(4, 2, "2020-01-01", "2026-05-31"),
        version(5, 3, "2026-03-01"),
        version(6, 4, "2020-01-01"),
    ]
    assert result(
        "raise_effect_by_tenure", employees=STAFF, salary_history=history
    ) == ["Board 4 2 1 2000.00 2500.00 0.2500"]


def test_salary_segment_migration(result):
    payment_rows = [
        (1, "5.10", "2026-04-30"),
        (2, "5.90", "2026-02-01"),
        (3, "0.99", "2026-02-01"),
    ]
    payment_rows += [(1, 1, "2026-05-01"), (2, 9, "2026-05-01"), (3, 4, "2026-05-01")]
    payroll = [payment(i, *row) for i, row in enumerate(payment_rows)]
    assert result("salary_segment_migration", payroll=payroll) == [
        "2026-01-01 0 1 1 5",
        "2026-01-01 0 2 1 5",
        "2026-04-01 0 2 1 4",
        "2026-04-01 1 3 1 1",
        "2026-04-01 2 1 1 9",
    ]


def test_salary_ranks_and_position_medians(result):
    salaries = [30, 30, "10.01", 10, 0, None]
    employees = [
        employee(employee_id, salary=salary)
        for employee_id, salary in enumerate(salaries, start=1)
    ]
    employees += [employee(7, position_id=None), employee(8, dismiss_date=DISMISS_DATE)]
    assert result("window_dense_rank", employees=employees) == [
        "1 Board 30.00 1",
        "2 Board 30.00 1",
        "3 Board 10.01 2",
        "4 Board 10.00 3",
        "5 Board 0.00 4",
        "6 Board - 5",
        "7 - 1000.00 1",
    ]
    assert result("pay_versus_position_median", employees=employees) == [
        "1 101 30.00 4 20.005 1.4996 2",
        "2 101 30.00 4 20.005 1.4996 2",
        "3 101 10.01 4 20.005 0.5004 1",
        "4 101 10.00 4 20.005 0.4999 0",
    ]


def test_churn_by_reason(result):
    dismissal_log = [
        dismissal_entry(1, 1, "2021-01-01", dismissal_reason_id=2),
        dismissal_entry(2, 1, "2020-01-11", operation_date="2020-01-11T23:59:59"),
        dismissal_entry(
            3, 2, "2019-12-31", operation_date="2020-01-01", dismissal_reason_id=99
        ),
        dismissal_entry(4, 4, DISMISS_DATE),
    ]
    assert result(
        "churn_by_reason", employees=STAFF, dismissed_employees=dismissal_log
    ) == [
        "Board 1 Why 1 1 0.50 10.00 0",
        "Board 99 - 1 0.50 -1.00 1",
    ]


def test_monthly_headcount(result):
    employees = [
        employee(1, hire_date=DISMISS_DATE, dismiss_date=DISMISS_DATE),
        employee(2, hire_date="2026-01-01", dismiss_date="2026-02-01"),
        employee(3, hire_date="2026-01-01"),
        employee(4, hire_date="2026-02-01", dismiss_date=DISMISS_DATE),
    ]
    options = {"months": Period(date(2025, 12, 1), date(2026, 2, 28))}
    assert result("headcount_monthly", options, employees=employees) == [
        "Board 2025-12-01 0 0 0 0 -",
        "Board 2026-01-01 0 3 1 2 0.3333",
        "Board 2026-02-01 2 0 1 1 0.5000",
    ]


def test_cohort_retention(result):
    employees = [
        employee(1, hire_date="2025-11-30", dismiss_date="2026-02-28"),
        employee(2, hire_date="2025-11-30", dismiss_date="2026-02-27"),
        employee(3, hire_date="2026-05-15"),
        employee(4, hire_date="2026-05-16"),
    ]
    assert result("cohort_retention", employees=employees) == [
        "2025-10-01 3 2 1 0.5000",
        "2025-10-01 6 2 0 0.0000",
        "2026-04-01 3 1 1 1.0000",
    ]


def test_manager_team_summary(result):
    employees = [*HIERARCHY[:4], employee(5, manager_id=3, salary=None), *HIERARCHY[5:]]
    assert result("manager_team_summary", employees=employees) == [
        "1 False 1 0 0.00 1.00",
        "2 True 1 0 0.00 1.00",
        "3 True 2 2 1000.00 0.00",
        "6 True 1 1 1000.00 0.00",
        "8 False 2 1 1000.00 0.50",
        "9 True 1 1 1000.00 0.00",
    ]


def test_chain_depth(result):
    assert result("org_chain_depth", employees=HIERARCHY) == [
        *("1 1 0 top", "2 1 1 top", "3 1 2 top", "4 1 3 top", "5 1 3 top"),
        *("6 6 0 dangling", "7 6 1 dangling"),
        *(f"{employee_id} - - loop" for employee_id in range(8, 12)),
    ]


def test_subtree_rollup(result):
    payment_rows = [
        (4, 1, "2026-05-01"),
        (2, 2, "2026-07-31"),
        (4, 99, "2026-08-01"),
        (8, 9, "2026-06-01"),
    ]
    payroll = [payment(i, *row) for i, row in enumerate(payment_rows)]
    assert result("org_subtree_rollup", employees=HIERARCHY, payroll=payroll) == [
        "1 5 3 3 3.00",
        "2 4 2 2 3.00",
        "3 3 2 1 1.00",
        "4 1 1 0 1.00",
        "5 1 1 0 0.00",
        "6 2 1 1 0.00",
        "7 1 1 0 0.00",
    ]


def test_manager_cycles_and_nearest_active_manager(result):
    assert result("org_manager_cycles", employees=HIERARCHY) == [
        "8 9 8 2",
        "9 8 8 2",
        "11 11 11 1",
    ]
    active_managers = result("nearest_active_manager", employees=HIERARCHY)
    assert active_managers == ["4 3 1 3", "5 3 1 3", "7 6 - -", "8 9 - -"]
