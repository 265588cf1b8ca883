"""Tests for the payroll jobs: posting, rejections, and idempotent reruns."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from crewledger import Warehouse, open_tables
from crewledger.payroll.audits import salary_reconciliation
from crewledger.payroll.ledger import LEDGER, update_ledger
from crewledger.payroll.one_off import post_payment_requests
from crewledger.payroll.runs import bonus_run, salary_run
from tests.records import employee, payment, payment_request
from tests.results import collect_by_key, final_plan, rows

JANUARY = date(2026, 1, 5)
FEBRUARY = date(2026, 2, 5)


def test_pays_in_full_on_hire_and_dismissal_dates(spark, company, target):
    source = company(employees=[employee(1, hire_date=JANUARY, dismiss_date=JANUARY)])
    for job in (salary_run, bonus_run):
        job(spark, source, target, calendars=[[JANUARY, FEBRUARY]])
    assert rows(open_tables(spark, target)["payroll"]) == [
        (1, 1, "Salary", 1000, JANUARY, None),
        (2, 1, "Bonus", 100, date(2026, 1, 10), 1),
    ]


def test_rerun_posts_only_previously_rejected_run(spark, company, target):
    source = company(
        employees=[employee(1), employee(2, hire_date=FEBRUARY, bonus_percent=0)]
    )
    calendars = [[JANUARY], [FEBRUARY]]
    first_run_df = bonus_run(spark, source, target, calendars=calendars)
    assert rows(first_run_df, "run_no", "status") == [
        (1, "posted"),
        (2, "blocked"),
        (2, "invalid"),
    ]
    assert open_tables(spark, target)["payroll"].count() == 1

    with Warehouse(spark, target).change() as txn:
        txn.replace("employees", txn["employees"].withColumn("bonus_percent", lit(20)))
    bonus_run(spark, source, target, calendars=calendars)
    assert collect_by_key(open_tables(spark, target)["payroll"], "id", "amount") == {
        1: 100,
        2: 200,
        3: 200,
    }


def test_overlapping_calendars_do_not_duplicate_payments(spark, company):
    result_df = salary_run(
        spark,
        company(employees=[employee(1)]),
        calendars=[[JANUARY], [JANUARY, FEBRUARY]],
    )
    assert rows(result_df, "run_no", "status") == [
        (1, "posted"),
        (2, "already_paid"),
        (2, "blocked"),
    ]


def test_batch_posting_is_atomic_and_idempotent(spark, company, target):
    initial_requests = [
        payment_request(1, batch=1, amount="310.005", payment_date="20260925"),
        payment_request(2, batch=2),
        payment_request(3, batch=2, amount="1 250,00"),
    ]
    seed_tables = {"employees": [employee(1)], "payroll": [payment(50, 1, 5, JANUARY)]}
    post_payment_requests(
        spark, company(payment_requests=initial_requests, **seed_tables), target
    )
    all_requests = [
        *initial_requests,
        payment_request(4, batch=2),
        payment_request(5, batch=3),
    ]
    post_payment_requests(spark, company(payment_requests=all_requests), target)

    tables = open_tables(spark, target)
    assert collect_by_key(tables["payroll"], "id", "amount", "payment_date") == {
        50: (5, JANUARY),
        51: (Decimal("310.01"), date(2026, 9, 25)),
        52: (100, date(2026, 9, 1)),
    }
    assert collect_by_key(
        tables["refused_payment_requests"], "id", "amount", "verdict"
    ) == {
        2: ("100", "blocked"),
        3: ("1 250,00", "bad_amount"),
        4: ("100", "blocked"),
    }


def test_ledger_ingests_late_rows_once_and_prunes_month_partitions(
    spark, company, target
):
    initial = [payment(5, 1, 10, FEBRUARY)]
    full_source = company(
        payroll=[*initial, payment(6, 1, 10, FEBRUARY), payment(2, 1, 1, JANUARY)]
    )
    for source in (company(payroll=initial), full_source, full_source):
        totals_df = update_ledger(spark, source, target)
    assert rows(totals_df) == [
        (date(2026, 1, 1), 0, 1, 1),
        (date(2026, 2, 1), 1, 1, 20),
    ]

    january_df = open_tables(spark, target)[LEDGER].filter(
        "payment_month = DATE '2026-01-01'"
    )
    assert "PartitionFilters: [isnotnull(payment_month" in final_plan(january_df)


def test_reconciliation_requires_one_pay_date_per_month(spark, company):
    with pytest.raises(ValueError, match="one per month"):
        salary_reconciliation(spark, company(), pay_dates=[JANUARY, date(2026, 1, 20)])
