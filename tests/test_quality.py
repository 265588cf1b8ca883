from __future__ import annotations

from crewledger import open_tables
from crewledger.operators.constraints import find_constraint_violations
from crewledger.quality.checks import check_predicate, check_primary_key
from crewledger.schema import EMPLOYEES, PAYROLL, CheckConstraint
from tests.records import employee, payment
from tests.results import collect_by_key, rows


def test_null_and_duplicate_ids_are_counted_and_written(spark, company, target):
    source = company(employees=map(employee, [1, 2, 2, 2, 3, 3, None, None]))
    summary_df = check_primary_key(spark, source, target)
    assert collect_by_key(summary_df, *summary_df.columns)["employees"] == (
        8,
        2,
        2,
        3,
        False,
    )
    assert rows(open_tables(spark, target)["primary_key_offenders"]) == [
        ("employees", None, 2),
        ("employees", 2, 3),
        ("employees", 3, 2),
    ]


def test_check_constraint_passes_when_predicate_is_null(spark, company):
    type_ids = {1: None, 2: 1, 3: 2}
    source = company(
        payroll=[
            payment(n, 1, 5, "2026-01-01", bonus_type_id=type_id)
            for n, type_id in type_ids.items()
        ]
    )
    violations_df = check_predicate(
        spark, source, rules=[CheckConstraint("monthly_only", "bonus_type_id = 1")]
    )
    assert rows(violations_df) == [(3, "monthly_only", 1, True)]


def test_all_declared_constraint_types_are_checked(spark, company):
    source = company(
        employees=[
            employee(1),
            employee(2, email=None, first_name=None),
            employee(3, email=None, last_name="x" * 51, manager_id=9),
        ],
        payroll=[payment(1, 1, 5, "2026-01-01"), payment(2, 9, 0, "2026-01-01")],
    )
    tables = open_tables(spark, source)
    assert rows(find_constraint_violations(tables["employees"], EMPLOYEES, tables)) == [
        (2, "not null: first_name"),
        (2, "unique: email"),
        (3, "foreign key: manager_id"),
        (3, "length: last_name"),
        (3, "unique: email"),
    ]
    assert rows(find_constraint_violations(tables["payroll"], PAYROLL, tables)) == [
        (2, "foreign key: employee_id"),
        (2, "rule: amount_positive"),
    ]
    assert find_constraint_violations(
        tables["employees"], EMPLOYEES, tables, ["hire_date"]
    ).isEmpty()
