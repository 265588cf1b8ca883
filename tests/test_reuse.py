"""Tests for jobs that run against an existing warehouse or a changing source."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from crewledger import Warehouse, open_tables
from crewledger.payroll.audits import duplicate_payments
from crewledger.payroll.one_off import post_payment_requests
from crewledger.payroll.runs import bonus_run, salary_run
from crewledger.plans import report_suite
from crewledger.plans.provision import provision
from crewledger.policy import Indexation
from crewledger.reports.cost_breakdown import raise_budget_preview
from crewledger.schema import ALL_TABLES, PAYROLL
from crewledger.staffing.dismissals import apply_dismissals, dismiss_cohort
from crewledger.staffing.raises import index_salaries, promote_by_tenure
from tests.records import (
    LOOKUPS,
    employee,
    dismissal_entry,
    payment,
    payment_request,
    version,
    write_table,
)
from tests.results import collect_by_key, collect_lines, rows
from tests.stops import Stopped

JANUARY_PAY_DATE = date(2026, 1, 5)


@pytest.fixture
def folders(tmp_path) -> Path:
    """Create a source dataset that stores each table as a directory of Parquet files."""
    records_by_table = LOOKUPS | {
        "employees": [employee(1)],
        "payroll": [payment(1, 1, 70, "2026-05-05")],
        "payment_requests": [payment_request(1, batch=1)],
    }
    for table in ALL_TABLES:
        path = (
            tmp_path / "as folders" / f"{table.name}.parquet" / "part [1] 100%.parquet"
        )
        write_table(path, table, records_by_table.get(table.name, []))
    return tmp_path / "as folders"


def write_late_payment(source: Path) -> None:
    write_table(
        source / "payroll.parquet" / "late.parquet",
        PAYROLL,
        [payment(2, 1, 5, JANUARY_PAY_DATE)],
    )


def test_late_file_does_not_affect_published_warehouse(spark, folders, target):
    post_payment_requests(spark, str(folders), target)
    write_late_payment(folders)
    assert rows(open_tables(spark, target)["payroll"], "id", "amount") == [
        (1, 70),
        (2, 100),
    ]


def test_late_file_does_not_affect_resumed_export(spark, folders, target, monkeypatch):
    def raise_stopped(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(report_suite, "overview", raise_stopped)
        report_suite.export_report_suite(spark, str(folders), target)
    write_late_payment(folders)
    report_suite.export_report_suite(spark, str(folders), target)
    assert rows(spark.read.parquet(f"{target}/overview"), "total_payments") == [1]


def test_pay_runs_skip_payments_already_in_provisioned_payroll(spark, company, target):
    existing_payments = [
        payment(1, 1, 1000, JANUARY_PAY_DATE),
        payment(2, 2, 100, "2026-01-10", payment_type="Bonus", bonus_type_id=1),
    ]
    source = company(employees=[employee(1), employee(2)], payroll=existing_payments)
    provision(spark, source, target)
    salaries = salary_run(spark, source, target, calendars=[[JANUARY_PAY_DATE]])
    bonuses = bonus_run(spark, source, target, calendars=[[JANUARY_PAY_DATE]])
    columns = ("employee_id", "status", "payment_id")
    assert collect_lines(salaries, *columns) == ["1 already_paid -", "2 posted 3"]
    assert collect_lines(bonuses, *columns) == ["1 posted 4", "2 already_paid -"]
    assert rows(duplicate_payments(spark, target)) == []


def test_applying_source_log_preserves_newer_dismissal(spark, company, target):
    member = employee(1, position_id=202, hire_date="2024-06-01")
    source = company(
        employees=[member], dismissed_employees=[dismissal_entry(1, 1, "2025-01-01")]
    )
    dismiss_cohort(spark, source, target)
    assert collect_lines(apply_dismissals(spark, source, target)) == [
        "1 2026-03-15 2026-03-15 2"
    ]


def test_salary_changes_do_not_rewrite_closed_versions(spark, company, target):
    history = [version(1, 10, "2020-01-01", "2020-12-31"), version(2, 10, "2021-01-01")]
    source = company(employees=[employee(10, position_id=203)], salary_history=history)
    promote_by_tenure(spark, source, target, today=date(2026, 8, 1))
    index_salaries(spark, source, target)
    assert collect_lines(
        open_tables(spark, target)["salary_history"], "id", "date_to"
    ) == [
        "1 2020-12-31",
        "2 2026-07-31",
        "3 2026-08-14",
        "4 -",
    ]
    all_written_df = spark.read.parquet(f"{target}/salary_history")
    assert rows(all_written_df.dropna(subset="date_to"), "id") == [2, 3]
    assert rows(Warehouse(spark, target, version=1).tables["salary_history"], "id") == [
        1,
        2,
        3,
    ]


def test_salary_overrides_can_be_read_from_table(spark, company, tmp_path):
    path = str(tmp_path / "overrides")
    spark.range(2, 50_000).selectExpr(
        "id AS employee_id", "id / 4 AS salary"
    ).write.parquet(path)
    source = company(employees=[employee(1), employee(49_999)])
    result = index_salaries(spark, source, indexation=Indexation(path, {0: 1}))
    assert collect_by_key(result, "employee_id", "new_salary") == {
        1: 1001,
        49_999: 12_499.75,
    }


@pytest.mark.parametrize(
    "tables",
    [
        None,
        {"employees": [employee(10, bonus_percent=1000)]},
        {"employees": [employee(10)], "salary_history": [version(1, 10, "2026-08-15")]},
        {"employees": [employee(10), employee(11, salary=None, position_id=None)]},
    ],
    ids=["sample", "bonus too large", "changed today", "no salary"],
)
def test_raise_budget_preview_matches_salary_indexation(
    spark, company, data_dir, tables
):
    source = company(**tables) if tables else str(data_dir / "sf0.01")
    departments = raise_budget_preview(spark, source)
    preview = departments.groupBy().sum("people", "salary_after", "blockers")
    invalid_count = count_if(col("status") == "invalid")
    actual = (
        index_salaries(spark, source)
        .agg(count("*"), F.sum("new_salary"), invalid_count)
        .first()
    )
    assert tuple(preview.first()) == tuple(actual)
    assert bool(actual[2]) == bool(tables)
