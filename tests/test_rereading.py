"""Test that monthly and micro-batch jobs avoid redundant scans and recomputation."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest

from crewledger.catalogue import STREAMS
from crewledger.history.upkeep import (
    PROCESSED_CHANGES_TABLE,
    apply_changes,
    key_versions_by_origin,
)
from crewledger.plans.closing import monthly_payroll_close
from crewledger.sources.warehouse import open_tables, open_warehouse
from crewledger.streaming.dismissals import REJECTED_DISMISSALS
from crewledger.streaming.records import employee_records
from crewledger.streaming.runner import MicroBatch, read_feed_stream
from tests.costs import measured
from tests.records import (
    change,
    employee,
    dismissal_entry,
    payment,
    version,
    write_table,
)
from tests.results import collect_lines, rows

EMPLOYEE_IDS = range(1, 21)


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def deliver(shuffling, target, tmp_path):
    """Provide a function that runs one micro-batch (a row list per feed) and returns its metrics."""
    batch_ids = count()

    def run_batch(stream_name: str, source: str, *batch: list[dict]):
        stream = STREAMS[stream_name]
        batch_id = next(batch_ids)
        for table, records in zip(stream.feeds, batch, strict=True):
            write_table(tmp_path / table.name / f"{batch_id}.parquet", table, records)
        feeds = [
            read_feed_stream(shuffling, str(tmp_path / t.name), t) for t in stream.feeds
        ]
        with measured(shuffling, tmp_path / f"log-{batch_id}") as metrics:
            stream.start(
                *feeds, open_warehouse(shuffling, source, target)
            ).awaitTermination()
        return metrics

    return run_batch


def test_payroll_close_does_not_rescan_history_each_month(
    shuffling, company, target, tmp_path
):
    years = range(2000, 2020)
    history = [
        version(n * 9999 + y, n, f"{y}-01-01", f"{y}-12-31")
        for n in EMPLOYEE_IDS
        for y in years
    ]
    history += [version(n, n, "2020-01-01") for n in EMPLOYEE_IDS]
    payroll = [payment(n, n, 1000, "2026-09-05") for n in EMPLOYEE_IDS[1:]]
    changes = [
        change(n, n, date(2026, 9 + n % 2, 1), salary=2000) for n in EMPLOYEE_IDS
    ]
    source = company(
        employees=map(employee, EMPLOYEE_IDS),
        salary_history=history,
        payroll=payroll,
        employee_changes=changes,
    )
    pay_dates = [date(2026, 9, 5), date(2026, 10, 5)]
    with measured(shuffling, tmp_path / "log") as metrics:
        payments_df = monthly_payroll_close(
            shuffling, source, target, pay_dates=pay_dates
        )
    assert rows(payments_df.filter("status = 'posted'"), "payment_id") == list(
        range(21, 82)
    )
    assert metrics.scanned["payroll"] <= 3 * len(payroll)
    assert metrics.scanned["salary_history"] < 4 * len(history)
    assert metrics.scanned["employee_changes"] <= len(pay_dates) * len(changes)


def test_last_id_includes_source_rows_after_append(spark, company, target):
    source = company(employees=[employee(7), employee(7), employee(None)])
    with open_warehouse(spark, source, target).change() as txn:
        for appended_id, expected_max_id in ((3, 7), (7, 7), (8, 8)):
            txn.append("employees", spark.range(appended_id, appended_id + 1))
            assert txn.last_id("employees") == expected_max_id


def test_merge_handles_nulls_duplicates_and_reruns(spark, company, target):
    duplicate_change = change(2, 2, "2026-09-01", salary=2000)
    source = company(
        employees=map(employee, (1, 2)),
        salary_history=[
            version(1, 1, "2026-09-01", "2026-09-30"),
            version(2, 2, "2026-08-31"),
            version(3, None, "2026-09-01"),
        ],
        employee_changes=[
            change(1, 1, "2026-09-01T23:00", salary=2000),
            duplicate_change,
            duplicate_change,
            change(3, None, "2026-09-02", salary=2000),
            change(4, 1, None, manager_id=2),
        ],
    )
    for _ in range(2):
        assert collect_lines(
            apply_changes(spark, source, target), "origin", "origin_id", "date_to"
        ) == [
            "change 2 -",
            "stored 1 2026-09-30",
            "stored 2 2026-08-31",
            "stored 3 -",
        ]
    processed = collect_lines(
        open_tables(spark, target)[PROCESSED_CHANGES_TABLE], "id", "reason"
    )
    assert processed == ["1 not_after_last_version", "2 -", "3 unknown_employee", "4 -"]


def test_both_feeds_share_one_employees_read_and_write(spark, company, target, deliver):
    source = company(
        employees=[employee(n, dismiss_date="2025-01-01") for n in EMPLOYEE_IDS]
    )
    changes = [
        change(n, emp_id, "2026-09-01", salary=2000)
        for n, emp_id in enumerate((1, 2, None))
    ]
    dismissals = [
        dismissal_entry(1, 2, "2026-09-30"),
        dismissal_entry(2, 3, None),
        dismissal_entry(3, 4, "2026-09-30", dismissal_reason_id=99),
        dismissal_entry(4, 99, "2026-09-30"),
        dismissal_entry(5, None, "2026-09-30"),
    ]
    metrics = deliver("stream_employee_records", source, changes * 2, dismissals * 2)
    deliver("stream_employee_records", source, [], [])
    tables = open_tables(spark, target)
    assert collect_lines(employee_records(tables))[:5] == [
        "1 2000.00 10.00 101 - 2025-01-01 0 1 2026-09-01",
        "2 2000.00 10.00 101 - 2026-09-30 1 1 2026-09-01",
        "3 1000.00 10.00 101 - - 1 0 -",
        "4 1000.00 10.00 101 - 2025-01-01 0 0 -",
        "5 1000.00 10.00 101 - 2025-01-01 0 0 -",
    ]
    assert rows(tables[REJECTED_DISMISSALS], "id") == [3, 4]
    assert [
        part.rows for part in tables.stored["employees"].parts if part.supersedes
    ] == [4]
    assert metrics.scanned["employees"] <= 3 * len(EMPLOYEE_IDS)


def test_micro_batch_does_not_recompute_keys_for_each_upsert(
    shuffling, company, target, tmp_path
):
    warehouse = open_warehouse(
        shuffling, company(employees=map(employee, EMPLOYEE_IDS)), target
    )
    keys_df = (
        shuffling.range(1000)
        .selectExpr("explode(array(id, id, NULL)) AS employee_id")
        .persist()
    )
    with warehouse.change() as txn:
        for emp_id in EMPLOYEE_IDS[:4]:
            txn.upsert("employees", shuffling.range(emp_id, emp_id + 2), "id")
        with measured(shuffling, tmp_path / "log") as metrics:
            matched_ids = rows(
                MicroBatch(keys_df).touched(txn, "employees", "id"), "id"
            )
    keys_df.unpersist()
    assert matched_ids == list(EMPLOYEE_IDS)
    assert metrics.shuffled < 3 * 1000


def test_micro_batch_scans_previous_changes_once(spark, company, target, deliver):
    history = [version(1, 1, "2020-01-01", "2020-12-31"), version(2, 1, "2021-01-01")]
    source = company(employees=map(employee, EMPLOYEE_IDS), salary_history=history)
    first_batch = [change(n, n, "2026-09-01T12:00", salary=2000) for n in EMPLOYEE_IDS]
    late_change = change(21, 1, "2026-09-01T08:00", bonus_percent=None)
    null_key_change = change(22, None, "2026-09-01", salary=2000)
    deliver("stream_salary_history", source, first_batch)
    metrics = deliver(
        "stream_salary_history",
        source,
        [late_change, late_change, null_key_change, *first_batch[:2]],
    )
    tables = open_tables(spark, target)
    versions_df = key_versions_by_origin(tables["salary_history"]).filter(
        "employee_id <= 2"
    )
    assert collect_lines(
        versions_df, "origin", "origin_id", "salary_amount", "bonus_percent", "date_to"
    ) == [
        "change 2 2000.00 10.00 -",
        "change 21 1000.00 - -",
        "stored 1 1000.00 10.00 2020-12-31",
        "stored 2 1000.00 10.00 2026-08-31",
    ]
    rejected = collect_lines(
        tables[PROCESSED_CHANGES_TABLE].dropna(subset="reason"), "id", "reason"
    )
    assert rejected == ["1 not_after_last_version", "22 unknown_employee"]
    assert metrics.scanned[PROCESSED_CHANGES_TABLE] == len(first_batch)
    assert metrics.scanned["change_stream_contenders"] == len(first_batch)
