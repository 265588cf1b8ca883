"""Test the tables and reports written by the salary history jobs."""

from __future__ import annotations

from datetime import date

from crewledger import Warehouse, open_tables
from crewledger.history.analysis import compact, terms_as_of
from crewledger.history.loading import backfill_position, initial_load, rebuild
from crewledger.schema import SALARY_HISTORY
from tests.records import employee, version
from tests.results import read_last_report, rows

STAFF = [
    employee(1),
    employee(2),
    employee(3, salary=None),
    employee(4, bonus_percent=1000),
]


def test_initial_load_is_idempotent_and_reports_invalid_rows(spark, company, target):
    source = company(employees=STAFF, salary_history=[version(8, 1, "2019-01-01")])
    assert rows(initial_load(spark, source, target), "id", "employee_id") == [(9, 2)]
    assert initial_load(spark, source, target).isEmpty()
    assert rows(open_tables(spark, target)["salary_history"], "id") == [8, 9]
    assert rows(read_last_report(spark, target, "misfits"), "id") == [3, 4]


def test_rebuild_resets_id_sequence(spark, company, target):
    rebuild(
        spark,
        company(employees=STAFF, salary_history=[version(8, 9, "2019-01-01")]),
        target,
    )
    history = open_tables(spark, target)["salary_history"]
    assert rows(history, "id", "employee_id") == [(1, 1), (2, 2)]
    assert rows(read_last_report(spark, target, "misfits"), "id") == [3, 4]


def test_position_column_is_added_as_null_then_backfilled(spark, company, target):
    source = company(
        employees=STAFF, salary_history=[version(1, 1, "2019-01-01", position_id=701)]
    )
    backfill_position(spark, source, target)
    without_position, with_null_position, backfilled = (
        Warehouse(spark, target, version_number).tables["salary_history"]
        for version_number in (1, 2, 3)
    )
    assert "position_id" not in without_position.columns
    assert rows(with_null_position, "position_id") == [None]
    assert rows(backfilled, "position_id") == [101]


def test_compaction_is_persisted_and_preserves_point_in_time_terms(
    spark, company, target
):
    source = company(
        salary_history=[
            version(3, 1, "2026-01-01", "2026-01-02"),
            version(2, 1, "2026-01-03", "2026-01-04"),
            version(1, 1, "2026-01-06", "2026-01-06"),
            version(4, 1, "2026-01-07", salary_amount=2000),
        ]
    )
    compact(spark, source, target)
    history = open_tables(spark, target)["salary_history"]
    assert history.columns == SALARY_HISTORY.columns
    assert rows(history, "id") == [1, 3, 4]

    as_of_dates = [date(2026, 1, day) for day in range(1, 9)]
    before, after = (
        terms_as_of(spark, path, days=as_of_dates) for path in (source, target)
    )
    assert rows(after.drop("version_id")) == rows(before.drop("version_id"))
