"""Tests for multi-stage jobs: hand-calculated results for a small company, and failure recovery."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from crewledger import StepRefused, Warehouse, open_tables, policy
from crewledger.payroll.audits import duplicate_payments
from crewledger.plans import report_suite
from crewledger.plans.expansion import company_expansion
from crewledger.plans.lifecycle import staff_lifecycle
from crewledger.plans.pay_cycle import PayCycleConfig, half_year_pay_cycle
from crewledger.plans.provision import provision
from crewledger.reports.department_cost import (
    accrual_by_department,
    cashflow_by_department,
)
from crewledger.reports.employee_pay import accrual_by_employee
from crewledger.reports.overview import overview
from crewledger.sources.files import SharedPath
from crewledger.staffing.raises import index_salaries
from tests.records import employee, payment, write_company
from tests.results import collect_by_key, read_last_report, collect_lines, rows
from tests.stops import Stopped, stop_before_publishing

FOUNDERS = [
    employee(
        emp_id,
        position_id=position_id,
        hire_date=hire_date,
        salary=salary,
        bonus_percent=25,
    )
    for emp_id, position_id, hire_date, salary in [
        (1, 101, "2022-03-16", 4000),
        (2, 102, "2022-03-16", 4000),
        (3, 201, "2022-03-16", 4000),
        (4, 301, "2022-03-16", 4000),
        (5, 202, "2022-03-17", 3000),
        (6, 401, "2022-04-16", 3000),
    ]
]


def collect_in_order(df):
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.collect()
    ]


@pytest.fixture(scope="module")
def founded(spark, tmp_path_factory):
    """Build a warehouse from the founders' half-year cycle, with the raise recorded on 31 March."""
    base_dir = tmp_path_factory.mktemp("founders")
    source = write_company(base_dir / "delivery", employees=FOUNDERS)
    target = str(base_dir / "warehouse")
    staff_lifecycle(
        spark, source, target, cycle=PayCycleConfig(now=datetime(2026, 3, 30))
    )
    return target


def test_founders_overview_and_history(spark, founded):
    assert rows(overview(spark, founded)) == [
        (6, 0, 85, date(2026, 1, 5), date(2026, 7, 10))
    ]
    history_df = open_tables(spark, founded)["salary_history"]
    assert rows(history_df, "id") == list(range(1, 13))
    assert rows(history_df, "date_to") == [None] * 6 + [date(2026, 3, 30)] * 6


def test_founders_cashflow_by_department(spark, founded):
    assert collect_in_order(cashflow_by_department(spark, founded)) == [
        ("Board", 2, 40000, "0.33", 6666, "0.34"),
        ("Workshop", 2, 40000, "0.37", 6666, "0.34"),
        ("Gatehouse", 1, 20000, "0.33", 6666, "0.17"),
        ("Counting", 1, 17500, "0.56", 5833, "0.15"),
    ]


def test_founders_accrual_by_department(spark, founded):
    assert collect_in_order(accrual_by_department(spark, founded)) == [
        ("Workshop", 2, 46875, "0.79", 7812, "0.35"),
        ("Board", 2, 45000, "0.50", 7500, "0.33"),
        ("Gatehouse", 1, 22500, "0.50", 7500, "0.17"),
        ("Counting", 1, 20625, "0.83", 6875, "0.15"),
    ]


def test_founders_accrual_by_employee(spark, founded):
    report_df = accrual_by_employee(spark, founded, segments="1234").select(
        "employee_id",
        "quarter_total",
        "qoq_rate",
        "salary_segment",
        "dept_budget_share",
    )
    assert sorted(collect_in_order(report_df)) == [
        (1, 22500, "0.50", "1", "0.50"),
        (2, 22500, "0.50", "2", "0.50"),
        (3, 26250, "0.75", "1", "0.56"),
        (4, 22500, "0.50", "2", "1.00"),
        (5, 20625, "0.83", "3", "0.44"),
        (6, 20625, "0.83", "4", "1.00"),
    ]


def test_lifecycle_resumes_after_interruptions_without_repeating_stages(
    spark, company, target
):
    leaver = employee(7, position_id=203, hire_date="2023-06-01")
    plan = [{"position_id": 501, "quantity": 1, "salary": 2000}]
    source = company(employees=[*FOUNDERS, leaver], hiring_plan=plan)
    # Interrupt after the hire, first salaries and raise, with the next stage written but uncommitted.
    for version in (4, 10, 13):
        with stop_before_publishing(version), pytest.raises(Stopped):
            staff_lifecycle(
                spark, source, target, founder_managers=policy.FOUNDER_MANAGERS
            )

    careers_df = staff_lifecycle(
        spark, source, target, founder_managers=policy.FOUNDER_MANAGERS
    )
    assert set(rows(careers_df, "refused_stages")) == {None}
    actual = collect_by_key(careers_df, *careers_df.columns[:-1])
    assert sorted(actual) == list(range(1, 9))
    assert actual[3] == (
        201,
        1,
        date(2022, 3, 16),
        None,
        7000,
        0,
        2,
        15,
        20000 + 3000 + 26250,
    )
    assert actual[7] == (
        202,
        3,
        date(2023, 6, 1),
        policy.DISMISSAL_DATE,
        4000,
        1,
        2,
        6,
        3 * 4400,
    )
    assert actual[8] == (
        501,
        1,
        date(2023, 2, 14),
        None,
        2600,
        0,
        2,
        14,
        4 * 2400 + 3 * 3120,
    )
    tables = open_tables(spark, target)
    assert rows(tables["payroll"], "id") == list(range(1, 106))


def test_lifecycle_completes_hiring_plan_and_reports_rejected_stages_per_employee(
    spark, company
):
    plan = [
        {"position_id": 501, "quantity": 1, "salary": salary} for salary in (2000, None)
    ]
    source = company(employees=FOUNDERS, hiring_plan=plan)
    rejected = collect_by_key(
        staff_lifecycle(spark, source), "employee_id", "refused_stages"
    )
    assert sorted(rejected) == rows(company_expansion(spark, source), "employee_id")
    assert (
        rejected.pop(7)
        == "first bonuses, first salaries, raise, second bonuses, second salaries"
    )
    assert set(rejected.values()) == {None}


def test_pay_cycle_ignores_lookups_and_existing_payments_and_creates_no_duplicates(
    spark, company, target
):
    source = company(
        employees=[employee(3), employee(10, position_id=202, hire_date="2025-01-01")],
        payroll=[
            payment(1, 3, 1777, "2024-03-05"),
            payment(2, 3, 1000, "2026-01-05"),
            payment(3, 3, 3000, "2026-01-16", payment_type="Bonus", bonus_type_id=3),
        ],
        dismissal_reasons=[],
        bonus_types=[],
    )
    provision(spark, source, target)
    assert collect_lines(half_year_pay_cycle(spark, source, target)) == [
        "3 101 7000.00 - 7400.00 23100.00",
        "10 202 1000.00 2026-03-15 3300.00 0.00",
    ]
    assert rows(duplicate_payments(spark, target)) == []


def test_pay_cycle_continues_after_rejected_steps_without_retrying(
    spark, company, target
):
    source = company(employees=[employee(1, salary=None), employee(10)])
    for _ in range(2):
        result_df = half_year_pay_cycle(spark, source, target)
        assert rows(result_df, "first_paid", "second_paid") == [
            (0, 3 * 1980),
            (0, 3 * 6600),
        ]
    warehouse = Warehouse(spark, target)
    rejected_df = warehouse.outcome("pay cycle: first salaries").reports["payments"]
    assert set(rows(rejected_df, "employee_id", "status")) == {
        (1, "invalid"),
        (10, "blocked"),
    }
    award_violations_df = warehouse.outcome("pay cycle: awards").reports["violations"]
    assert rows(award_violations_df, "constraint") == ["foreign key: employee_id"]


def test_reprovisioning_resets_warehouse(spark, company, target):
    source = company(employees=[employee(10)])
    initial_result = rows(provision(spark, source, target))
    index_salaries(spark, source, target)
    assert rows(provision(spark, source, target)) == initial_result

    warehouse = Warehouse(spark, target)
    assert warehouse.steps == ["provision"]
    assert rows(warehouse.tables["employees"]) == rows(
        open_tables(spark, source)["employees"]
    )
    assert all(target in file for file in warehouse.tables["employees"].inputFiles())


@pytest.mark.parametrize(
    ("staff", "report"),
    [
        ([employee(2), employee(2)], "offending_ids"),
        ([employee(2, hire_date=None)], "missing_values"),
    ],
)
def test_invalid_source_leaves_warehouse_unchanged(
    spark, company, target, staff, report
):
    provision(spark, company(employees=[employee(1)]), target)
    with pytest.raises(StepRefused):
        provision(spark, company(employees=staff), target)
    assert rows(open_tables(spark, target)["employees"], "id") == [1]
    assert rows(read_last_report(spark, target, report), "table_name") == ["employees"]


def test_interrupted_export_resumes_from_same_snapshot(
    spark, company, target, tmp_path, monkeypatch
):
    provision(
        spark,
        company(employees=FOUNDERS, payroll=[payment(1, 1, 70, "2026-05-05")]),
        target,
    )
    export_dir = tmp_path / "export"

    def interrupt(*_):
        raise Stopped

    def interrupt_last_rename(path, destination, rename=SharedPath.rename):
        (interrupt if str(destination).endswith("latest_payments") else rename)(
            path, destination
        )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(report_suite, "overview", interrupt)
        patch.setattr(SharedPath, "rename", interrupt_last_rename)
        report_suite.export_report_suite(spark, target, str(export_dir))
    assert not (export_dir / report_suite.COMPLETE_MARKER).exists()

    with Warehouse(spark, target).change() as txn:
        txn.append("payroll", txn["payroll"])
    manifest_df = report_suite.export_report_suite(spark, target, str(export_dir))

    assert collect_by_key(manifest_df, *manifest_df.columns)["accrual_by_employee"] == (
        1,
        70,
    )
    assert rows(spark.read.parquet(str(export_dir / "overview")), "total_payments") == [
        1
    ]
    assert (export_dir / report_suite.COMPLETE_MARKER).exists()
    assert sorted(p.name for p in filter(Path.is_dir, export_dir.iterdir())) == rows(
        manifest_df, "report"
    )
    with pytest.raises(ValueError, match="other dates"):
        report_suite.export_report_suite(
            spark, target, str(export_dir), today=date(2030, 1, 1)
        )
