"""Tests for report edge cases and parameters, using hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from crewledger import create_views, policy
from crewledger.policy import Period
from crewledger.reports.department_cost import (
    accrual_by_department,
    cashflow_by_department,
)
from crewledger.reports.employee_pay import accrual_by_employee
from crewledger.reports.employees import employee_core
from crewledger.reports.turnover import churn_by_department
from tests.records import employee, payment
from tests.results import collect_by_key, rows


def payments(*entries):
    return [payment(payment_id, *entry) for payment_id, entry in enumerate(entries)]


def test_employee_core_view_keeps_unmatched_employees_and_supports_sql(spark, company):
    source = company(
        employees=[
            employee(
                1, position_id=None, hire_date="2025-12-31", dismiss_date="2030-01-01"
            ),
            employee(2, manager_id=1, middle_name="Bo", birthday="2000-12-31"),
        ]
    )
    employee_core(spark, source, today=date(2026, 1, 1), view_name="everyone")
    result_df = spark.sql(
        "SELECT full_name, department_name, manager_short_name, age, seniority_years, status "
        "FROM everyone"
    )
    assert rows(result_df) == [
        ("Quill Ada ", None, policy.NO_MANAGER, None, 1, policy.DISMISSED),
        ("Quill Ada Bo", "Board", "Quill A.", 26, 6, policy.EMPLOYED),
    ]


def test_sql_can_join_tables_to_employee_core_view(spark, company):
    create_views(
        spark, company(employees=[employee(1)], payroll=payments((1, 5, "2026-01-05")))
    )
    joined_df = spark.sql(
        "FROM payroll JOIN employee_core USING (employee_id) SELECT status, amount"
    )
    assert rows(joined_df) == [(policy.EMPLOYED, 5)]


def test_employee_qoq_rate_falls_back_to_other_payments(spark, company):
    source = company(
        employees=map(employee, range(1, 6)),
        payroll=payments(
            *[(1, 100, "2026-01-31"), (1, 50, "2026-08-01"), (1, 300, "2026-05-01")],
            *[(2, 200, "2026-02-01"), (2, 201, "2026-07-31"), (2, 999, "2026-01-31")],
            *[(3, 200, "2026-04-30"), (3, 199, "2026-06-01")],
            *[(4, 100, "2026-06-01"), (5, "0.99", "2026-06-01")],
        ),
    )
    expected = {1: 1, 2: Decimal("0.01"), 3: Decimal("-0.01"), 4: None}
    assert (
        collect_by_key(accrual_by_employee(spark, source), "employee_id", "qoq_rate")
        == expected
    )
    adjacent_df = accrual_by_employee(spark, source, adjacent_only=True)
    assert collect_by_key(adjacent_df, "employee_id", "qoq_rate") == expected | {
        1: None
    }


def test_segments_break_ties_by_id_and_assign_remainder_to_first_buckets(
    spark, company
):
    source = company(
        employees=map(employee, range(1, 7)),
        payroll=payments(*((emp_id, 100, "2020-06-01") for emp_id in range(1, 7))),
    )
    june = Period(date(2020, 6, 1), date(2020, 6, 30))
    report_df = accrual_by_employee(spark, source, current=june, segments="ABCD")
    assert (
        "".join(collect_by_key(report_df, "employee_id", "salary_segment").values())
        == "AABBCD"
    )


@pytest.mark.parametrize("report", [cashflow_by_department, accrual_by_department])
def test_department_qoq_rate_skips_unpaid_quarter_unless_adjacent_only(
    spark, company, report
):
    source = company(
        employees=[
            employee(1),
            employee(2, position_id=201),
            employee(3, position_id=301),
        ],
        payroll=payments(
            *[(1, 100, "2024-11-05"), (1, "150.99", "2026-05-05")],
            *[(2, 7, "2024-11-05"), (2, 400, "2026-03-05"), (2, 300, "2026-05-05")],
            (3, 50, "2026-05-05"),
        ),
    )
    assert [tuple(row) for row in report(spark, source).collect()] == [
        ("Workshop", 1, 300, Decimal("-0.25"), 100, Decimal("0.60")),
        ("Board", 1, 150, Decimal("0.51"), 50, Decimal("0.30")),
        ("Gatehouse", 1, 50, None, 16, Decimal("0.10")),
    ]
    assert rows(report(spark, source, adjacent_only=True), "qoq_rate") == [
        None,
        None,
        -0.25,
    ]


def test_cashflow_qoq_rate_compares_requested_quarter_to_last_paid_quarter(
    spark, company
):
    source = company(
        employees=[employee(1)],
        payroll=payments(
            (1, 10, "2019-01-01"), (1, 40, "2019-09-30"), (1, 50, "2021-03-31")
        ),
    )
    report_df = cashflow_by_department(spark, source, quarter=date(2021, 2, 2))
    assert rows(report_df, "quarter_total", "qoq_rate") == [(50, 0.25)]


def test_budget_share_is_null_when_budget_is_zero(spark, company):
    source = company(
        employees=[employee(1)], payroll=payments((1, "0.50", "2026-05-05"))
    )
    report_df = cashflow_by_department(spark, source)
    assert rows(report_df, "quarter_total", "budget_share") == [(0, None)]


def test_departments_are_grouped_by_exact_name(spark, company):
    names = {1: "Help", 2: "Help", 3: "help", 4: "Idle"}
    source = company(
        departments=[
            {"id": dept_id, "department_name": name} for dept_id, name in names.items()
        ],
        employees=[
            employee(1, dismiss_date="2031-01-01"),
            employee(2, position_id=201),
            employee(3, position_id=301),
        ],
    )
    assert rows(churn_by_department(spark, source)) == [
        ("Help", 2, 1, 0.5),
        ("help", 1, 0, 0),
    ]
