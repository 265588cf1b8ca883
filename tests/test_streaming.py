"""Streaming tests with one file per micro-batch and failures injected around batch commits."""

from __future__ import annotations

import os
import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from crewledger.catalogue import STREAMS
from crewledger.crosscheck import load_crosscheck_sql
from crewledger.history.upkeep import PROCESSED_CHANGES_TABLE, key_versions_by_origin
from crewledger.reports.overview import latest_dismissals
from crewledger.sources.warehouse import Warehouse, open_warehouse
from crewledger.staffing.hiring import hire_intake
from crewledger.staffing.raises import index_salaries
from crewledger.streaming.alerts import ALERTS
from crewledger.streaming.cashflow import DEPARTMENT_CASHFLOW
from crewledger.streaming.dismissals import REJECTED_DISMISSALS, dismissal_status
from crewledger.streaming.payment_intake import INVALID_REQUESTS, POSTED_REQUESTS
from crewledger.streaming.records import employee_records
from crewledger.streaming.runner import read_feed_stream
from tests.messy import generate_messy_tables
from tests.records import (
    change,
    employee,
    hire_request,
    dismissal_entry,
    payment,
    payment_request,
    write_table,
)
from tests.results import (
    assert_same_table,
    collect_by_key,
    collect_lines,
    rows,
    run_sql,
)
from tests.stops import stop_after_publishing, stop_before_publishing

# Warehouse version 1 initializes the stream, so the first micro-batch publishes version 2.
FIRST_BATCH = 2


@pytest.fixture
def interrupted(spark, tmp_path, target):
    """Provide a runner that restarts a stream after injected failures.

    The runner takes one list of batches per feed and returns the final tables.
    """

    def run_with_restarts(name: str, source: str, *feeds: list[list[dict]]):
        stream = STREAMS[name]
        for table, batches in zip(stream.feeds, feeds, strict=True):
            for batch_index, batch in enumerate(batches):
                path = tmp_path / table.name / f"{batch_index}.parquet"
                write_table(path, table, batch)
                os.utime(path, (batch_index + 1, batch_index + 1))

        def run_stream() -> None:
            inputs = (
                read_feed_stream(spark, str(tmp_path / t.name), t, 1)
                for t in stream.feeds
            )
            stream.start(
                *inputs, open_warehouse(spark, source, target)
            ).awaitTermination()

        for failure in (
            stop_after_publishing(FIRST_BATCH),
            stop_before_publishing(FIRST_BATCH + 1),
        ):
            with failure, pytest.raises(StreamingQueryException, match="Stopped"):
                run_stream()
        run_stream()
        return Warehouse(spark, target).tables

    return run_with_restarts


def test_history_matches_batch_job_for_out_of_order_changes(
    spark, company, target, interrupted
):
    tables = generate_messy_tables(seed=4, payable=False)
    source = company(**tables)
    changes = tables["employee_changes"]
    random.Random(0).shuffle(changes)
    final_tables = interrupted(
        "stream_salary_history", source, [changes[i::3] for i in range(3)]
    )

    history = final_tables["salary_history"]
    expected = run_sql(load_crosscheck_sql("history", "history_after_changes"), source)
    assert_same_table(key_versions_by_origin(history).toArrow(), expected)

    early_history = Warehouse(spark, target, FIRST_BATCH).tables["salary_history"]
    early, final = (
        collect_by_key(df, "id", "change_id") for df in (early_history, history)
    )
    assert (
        early.keys() - final.keys()
    ), "a late change should have displaced some version"
    assert all(
        final[version_id] == early[version_id]
        for version_id in early.keys() & final.keys()
    )


def test_late_dismissal_entry_does_not_override_newer_entry(company, interrupted):
    source = company(
        employees=[employee(1), employee(2), employee(3, dismiss_date="2020-02-02")]
    )
    batches = [
        [dismissal_entry(5, 1, "2026-05-05"), dismissal_entry(2, 2, "2026-02-02")],
        [dismissal_entry(1, 1, "2026-01-01"), dismissal_entry(6, 2, "2026-01-06")],
        [dismissal_entry(3, 9, "2026-03-03")],
    ]
    tables = interrupted("stream_dismissals", source, batches)
    assert rows(dismissal_status(tables)) == [
        (1, date(2026, 5, 5), 5, 2),
        (2, date(2026, 1, 6), 6, 2),
        (3, date(2020, 2, 2), None, 0),
    ]
    assert rows(tables[REJECTED_DISMISSALS], "id", "reason") == [
        (3, "unknown_employee")
    ]
    assert rows(latest_dismissals(tables.spark, tables), "id") == [1, 2, 5, 6]


def test_late_change_invalidates_newer_change_and_rejections_are_written_once(
    company, interrupted
):
    unknown_employee_change = change(9, 99, "2026-09-01")
    unknown_reason_entry = dismissal_entry(2, 1, "2026-12-31", dismissal_reason_id=99)
    changes = [
        [
            change(2, 1, "2026-09-01T12:00", salary=3000, manager_id=2),
            unknown_employee_change,
        ],
        [change(1, 1, "2026-09-01T08:00", bonus_percent=None), unknown_employee_change],
    ]
    log = [
        [dismissal_entry(1, 1, "2026-08-31"), unknown_reason_entry],
        [unknown_reason_entry],
    ]
    source = company(employees=[employee(1), employee(2)])
    tables = interrupted("stream_employee_records", source, changes, log)
    assert collect_lines(employee_records(tables)) == [
        "1 1000.00 - 101 - 2026-08-31 1 1 2026-09-01",
        "2 1000.00 10.00 101 - - 0 0 -",
    ]
    processed_changes = collect_lines(tables[PROCESSED_CHANGES_TABLE], "id", "reason")
    assert processed_changes == [
        "1 -",
        "2 not_after_last_version",
        "9 unknown_employee",
    ]
    assert collect_lines(tables[REJECTED_DISMISSALS], "id", "reason") == [
        "2 unknown_reason"
    ]


def test_restarted_stream_sees_writes_from_other_jobs(spark, company, target, tmp_path):
    start_stream, [feed] = STREAMS["stream_salary_history"]
    source = company(employees=[employee(10)], hire_requests=[hire_request(1)])

    def ingest_changes(filename: str, *changes: dict) -> None:
        write_table(tmp_path / "landing" / filename, feed, changes)
        stream_df = read_feed_stream(spark, str(tmp_path / "landing"), feed)
        start_stream(
            stream_df, open_warehouse(spark, source, target)
        ).awaitTermination()

    ingest_changes("august.parquet", change(1, 10, "2026-08-01", salary=2000))
    index_salaries(spark, source, target)
    hire_intake(spark, source, target)
    ingest_changes(
        "autumn.parquet",
        *(change(n, n, "2026-09-01", bonus_percent=5) for n in (10, 11)),
    )
    tables = Warehouse(spark, target).tables
    compensation = rows(tables["employees"], "id", "salary", "bonus_percent")
    assert compensation == [(10, 2800, 5), (11, 1000, 5)]
    assert rows(tables["salary_history"], "id") == [1, 2, 3, 4]


def test_processing_time_trigger_ingests_new_files(spark, company, target, tmp_path):
    start_stream, [feed] = STREAMS["stream_dismissals"]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    warehouse = open_warehouse(spark, company(employees=[employee(1)]), target)
    query = start_stream(
        read_feed_stream(spark, str(landing_dir), feed), warehouse, "100 milliseconds"
    )
    try:
        for entry_id in (1, 2):
            day = date(2026, 3, entry_id)
            write_table(tmp_path / "upload", feed, [dismissal_entry(entry_id, 1, day)])
            (tmp_path / "upload").rename(landing_dir / f"{entry_id}.parquet")
            query.processAllAvailable()
            assert rows(
                Warehouse(spark, target).tables["employees"], "dismiss_date"
            ) == [day]
    finally:
        query.stop()


def test_each_request_is_posted_or_rejected_exactly_once(company, interrupted):
    valid = payment_request(1, batch=1)
    invalid = payment_request(2, batch=1, payment_date="14.09.2026")
    batches = [
        [valid, valid, invalid],
        [invalid, valid, payment_request(3, batch=1, amount="7.5")],
    ]
    tables = interrupted(
        "stream_payment_intake", company(employees=[employee(1)]), batches
    )
    assert rows(tables[POSTED_REQUESTS], "request_id", "amount") == [(1, 100), (3, 7.5)]
    assert rows(tables[INVALID_REQUESTS], "payment_date", "fault") == [
        ("14.09.2026", "bad_date")
    ]


def test_cashflow_counts_distinct_employees_and_includes_late_payments(
    company, interrupted
):
    batches = [
        [payment(1, 1, 10, "2026-05-05")],
        [
            payment(2, 1, 10, "2026-05-05"),
            payment(3, 2, 5, "2026-06-30"),
            payment(4, 1, 1, "2019-12-31"),
            payment(5, 9, 99, "2026-05-05"),
        ],
    ]
    source = company(employees=[employee(1), employee(2)])
    tables = interrupted("stream_department_cashflow", source, batches)
    assert rows(tables[DEPARTMENT_CASHFLOW]) == [
        ("Board", date(2019, 10, 1), 1, 1, 1),
        ("Board", date(2026, 4, 1), 3, 25, 2),
    ]


def test_alert_is_emitted_once_regardless_of_arrival_order(company, interrupted):
    payments = [
        [
            payment(1, 1, 10, "2026-03-05"),
            payment(2, 1, 10, "2026-03-05", payment_type="Bonus"),
        ],
        [payment(3, 1, 10, "2026-03-02")],
        [payment(4, 1, 10, "2026-03-09")],
    ]
    log = [[dismissal_entry(1, 1, "2026-03-01")], [dismissal_entry(2, 1, "2026-03-02")]]
    alerts = interrupted("stream_payments_after_dismissal", company(), payments, log)[
        ALERTS
    ]
    assert rows(alerts, "payment_id", "log_id", "days_after") == [
        (1, 1, 4),
        (1, 2, 3),
        (3, 1, 1),
        (4, 1, 8),
        (4, 2, 7),
    ]
