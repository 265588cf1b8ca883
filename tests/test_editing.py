from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from crewledger import policy, schema
from crewledger.editing import insert, update_employees
from crewledger.sources.warehouse import open_warehouse
from tests.records import employee, version
from tests.results import collect_by_key, rows


@pytest.fixture
def warehouse(spark, company, target):
    source = company(
        employees=[employee(1), employee(2)],
        salary_history=[version(1, 1, "2020-01-01")],
    )
    return open_warehouse(spark, source, target)


def test_insert_generates_department_ids_and_preserves_position_ids(spark, warehouse):
    departments = spark.sql("VALUES ('Legal'), ('Archive') AS t(department_name)")
    assert rows(
        insert(warehouse, schema.DEPARTMENTS, departments).reports["inserted"]
    ) == [
        (8, "Archive"),
        (9, "Legal"),
    ]
    position = spark.sql(
        "SELECT 901 AS id, 'Counsel' AS position_name, 9 AS department_id"
    )
    insert(warehouse, schema.POSITIONS, position).require_applied()
    assert rows(warehouse.tables["positions"])[-1] == (901, "Counsel", 9)


@pytest.mark.parametrize(
    ("bad_row", "constraint"),
    [
        ("101, 'Twin', '1'", "unique: id"),
        ("NULL, 'Nameless', '1'", "not null: id"),
        ("104, NULL, '1'", "not null: position_name"),
        ("104, repeat('x', 101), '1'", "length: position_name"),
        ("104, 'Adrift', '99'", "foreign key: department_id"),
        ("104, 'Spelt out', 'one'", "type: department_id"),
    ],
)
def test_insert_is_rejected_if_any_row_is_invalid(
    spark, warehouse, bad_row, constraint
):
    before = rows(warehouse.tables["positions"])
    new_positions = spark.sql(f"VALUES (103, 'Fine', '1'), ({bad_row})").toDF(
        *schema.POSITIONS.columns
    )
    result = insert(warehouse, schema.POSITIONS, new_positions)
    assert rows(result.reports["violations"], "constraint") == [constraint]
    assert rows(warehouse.tables["positions"]) == before


def test_dismissal_insert_sets_timestamp_and_employee_dismiss_date(spark, warehouse):
    entry = spark.sql(
        "SELECT 2 employee_id, '2026-03-15' dismiss_date, 1 dismissal_reason_id"
    )
    now = datetime(2026, 3, 16, 8, 30)
    insert(warehouse, schema.DISMISSED_EMPLOYEES, entry, now=now)
    assert rows(warehouse.tables["dismissed_employees"]) == [
        (1, 2, date(2026, 3, 15), now, 1)
    ]
    assert rows(warehouse.tables["employees"], "dismiss_date") == [
        None,
        date(2026, 3, 15),
    ]


def test_update_versions_only_tracked_columns_at_most_once_per_day(warehouse):
    is_first_employee = col("id") == 1
    update_employees(
        warehouse, is_first_employee, {"manager_id": lit(2)}
    ).require_applied()
    update_employees(
        warehouse, is_first_employee, {"salary": col("salary") * 2}
    ).require_applied()
    assert not update_employees(
        warehouse, is_first_employee, {"bonus_percent": lit(5)}
    ).applied

    employees_by_id = collect_by_key(
        warehouse.tables["employees"], "id", "manager_id", "salary", "bonus_percent"
    )
    assert employees_by_id == {1: (2, 2000, 10), 2: (None, 1000, 10)}
    history = rows(warehouse.tables["salary_history"], "salary_amount", "date_from")
    assert history == [(1000, date(2020, 1, 1)), (2000, policy.TODAY)]


@pytest.mark.parametrize(
    ("column", "value", "constraint"),
    [
        ("email", "e2@test.example", "unique: email"),
        ("manager_id", 99, "foreign key: manager_id"),
        ("salary", 10**17, "type: salary"),
    ],
)
def test_update_violating_constraint_is_rejected(warehouse, column, value, constraint):
    before = rows(warehouse.tables["employees"])
    result = update_employees(warehouse, col("id") == 1, {column: lit(value)})
    assert rows(result.reports["violations"]) == [(1, constraint)]
    assert rows(warehouse.tables["employees"]) == before


def test_ids_and_unknown_columns_cannot_be_updated(warehouse):
    with pytest.raises(ValueError, match="cannot set id, wage"):
        update_employees(warehouse, lit(True), {"id": lit(1), "wage": lit(1)})
