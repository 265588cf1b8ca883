"""Tests for staffing job output, validation and idempotency."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from crewledger import StepRefused, open_tables, policy
from crewledger.policy import HireDateRule, ManagerRule
from crewledger.staffing.changes import merge_employee_updates
from crewledger.staffing.dismissals import apply_dismissals, dismiss_cohort
from crewledger.staffing.hire_dates import correct_hire_dates
from crewledger.staffing.hiring import hire_from_plan, hire_intake
from crewledger.staffing.managers import (
    assign_managers_by_id,
    assign_managers_by_position,
)
from crewledger.staffing.raises import index_salaries, promote_by_tenure
from tests.records import change, employee, hire_request, dismissal_entry, version
from tests.results import (
    collect_by_key,
    read_last_report,
    rows,
    run_sql,
    arrow_to_tuples,
)

YESTERDAY = date(2026, 8, 14)
TODAY = policy.TODAY
HIRED = date(2020, 1, 1)


def hiring_plan_row(position_id, quantity, salary=500):
    return {"position_id": position_id, "quantity": quantity, "salary": salary}


def test_planned_hires_match_reference_implementation(spark, data_dir):
    source = data_dir / "sf0.01"
    plan = run_sql(
        "FROM hiring_plan WHERE position_id IN (SELECT id FROM positions) "
        "ORDER BY position_id, salary NULLS FIRST",
        source,
    )
    [(last_id,)] = arrow_to_tuples(run_sql("SELECT max(id) FROM employees", source))
    expected, hire_counts = [], Counter()
    for position, quantity, salary in arrow_to_tuples(plan):
        for _ in range(quantity or 0):
            hire_counts[position] += 1
            seq = hire_counts[position]
            names = (f"Имя_{position}_{seq}", f"Фамилия_{seq}")
            email = f"staff_{position}_{seq}@company.example"
            expected.append(
                (
                    last_id + hire_counts.total(),
                    position,
                    seq,
                    *names,
                    email,
                    salary,
                    20,
                )
            )
    assert rows(hire_from_plan(spark, str(source)).drop("hire_date")) == expected


def test_hire_dates_are_uniform_and_deterministic_across_clusters(
    spark, cluster_like, company
):
    source = company(
        hiring_plan=[hiring_plan_row(202, 4001), hiring_plan_row(202, 999, None)]
    )
    hires = rows(
        hire_from_plan(spark, source), "employee_id", "seq", "salary", "hire_date"
    )
    cluster_hires = hire_from_plan(cluster_like, source)
    assert rows(cluster_hires, "employee_id", "seq", "salary", "hire_date") == hires
    assert [row[:3] for row in hires] == [
        (n, n, 500 if n > 999 else None) for n in range(1, 5001)
    ]
    bucket_counts = Counter((date(2026, 3, 25) - row[3]).days // 100 for row in hires)
    assert sorted(bucket_counts) == list(range(10))
    assert all(420 < count < 580 for count in bucket_counts.values())


def test_hire_from_plan_is_idempotent_and_reports_unmatched_rows(
    spark, company, target
):
    plan = [
        hiring_plan_row(202, 2),
        hiring_plan_row(None, 1),
        hiring_plan_row(999, 1),
        hiring_plan_row(203, -1),
    ]
    source = company(employees=[employee(5)], hiring_plan=plan)
    for _ in range(2):
        assert rows(hire_from_plan(spark, source, target), "employee_id") == [6, 7]
    employees_df = open_tables(spark, target)["employees"]
    assert rows(employees_df, "id", "manager_id", "birthday") == [
        (n, None, None) for n in (5, 6, 7)
    ]
    assert rows(
        read_last_report(spark, target, "unplaced_plan_rows"), "position_id"
    ) == [None, 999]


def test_duplicate_email_rejects_entire_hiring_plan(spark, company, target):
    existing = employee(1, email="staff_202_2@company.example")
    with pytest.raises(StepRefused):
        hire_from_plan(
            spark,
            company(employees=[existing], hiring_plan=[hiring_plan_row(202, 3)]),
            target,
        )
    assert rows(open_tables(spark, target)["employees"], "id") == [1]
    assert rows(read_last_report(spark, target, "violations")) == [(3, "unique: email")]


def test_hire_requests_are_processed_once_across_batches(spark, company, target):
    first_batch = [
        hire_request(1, email="same@test.example", position_id=999),
        hire_request(2, email="same@test.example"),
        hire_request(3, email="same@test.example"),
    ]
    second_batch = [
        *first_batch,
        hire_request(4, email="same@test.example"),
        hire_request(5, manager_id=11),
    ]
    hire_intake(
        spark, company(employees=[employee(10)], hire_requests=first_batch), target
    )
    assert rows(hire_intake(spark, company(hire_requests=second_batch), target)) == [
        (1, "unknown_position", None),
        (2, "hired", 11),
        (3, "email_taken", None),
        (4, "email_taken", None),
        (5, "hired", 12),
    ]
    tables = open_tables(spark, target)
    assert collect_by_key(tables["employees"], "id", "email", "dismiss_date") == {
        10: ("e10@test.example", None),
        11: ("same@test.example", None),
        12: ("r5@test.example", None),
    }
    assert rows(tables["refused_hires"], "id") == [1, 3, 4]
    assert tables["salary_history"].isEmpty()


def test_manager_mapping_resets_unmapped_employees_and_reports_unknown_ids(
    spark, company, target
):
    source = company(
        employees=[employee(1, manager_id=2), employee(2), employee(3)],
        employee_changes=[
            change(1, 2, "2026-09-01", manager_id=3),
            change(2, 2, "2026-09-02", manager_id=99),
        ],
    )
    assign_managers_by_id(spark, source, target, initial={2: 1, 3: 1, 98: 1})
    before, after = (open_tables(spark, path)["employees"] for path in (source, target))
    assert collect_by_key(after, "id", "manager_id") == {1: None, 2: 3, 3: 1}
    assert rows(after.drop("manager_id")) == rows(before.drop("manager_id"))
    ignored = read_last_report(spark, target, "ignored_entries")
    assert rows(ignored, "employee_id", "manager_id") == [(2, 99), (98, 1)]


@pytest.mark.parametrize(
    ("rules", "applied", "manager"),
    [
        ([ManagerRule(502, holder_of=501), ManagerRule(502, manager_id=3)], True, 2),
        ([ManagerRule(502, holder_of=701)], True, None),
        ([ManagerRule(502, holder_of=601)], False, 4),
        ([ManagerRule(502, holder_of=501), ManagerRule(601, manager_id=99)], False, 4),
        ([ManagerRule(602, holder_of=601), ManagerRule(701, manager_id=99)], True, 4),
        ([], True, 4),
    ],
    ids=[
        "holder",
        "vacant",
        "several holders",
        "unknown id",
        "unused rules",
        "no rules",
    ],
)
def test_manager_rules(spark, company, target, rules, applied, manager):
    positions = {1: 502, 2: 501, 3: 601, 4: 601}
    employees = [
        employee(n, position_id=position, manager_id=4)
        for n, position in positions.items()
    ]
    result = assign_managers_by_position(
        spark, company(employees=employees), target, rules=rules
    )
    assert set(rows(result, "applied")) == {applied}
    employees_df = open_tables(spark, target)["employees"]
    assert collect_by_key(employees_df, "id", "manager_id") == {
        1: manager,
        2: 4,
        3: 4,
        4: 4,
    }


def test_first_matching_hire_date_rule_is_applied(spark, company, target):
    employees = [
        employee(1, first_name="Bo"),
        employee(2, first_name="bo"),
        employee(3, position_id=None),
    ]
    rules = [HireDateRule(101, YESTERDAY, first_name="Bo"), HireDateRule(101, TODAY)]
    result = correct_hire_dates(
        spark, company(employees=employees), target, rules=rules
    )
    assert collect_by_key(result, "employee_id", "rule_no") == {1: 1, 2: 2, 3: None}
    employees_df = open_tables(spark, target)["employees"]
    assert collect_by_key(employees_df, "id", "hire_date") == {
        1: YESTERDAY,
        2: TODAY,
        3: HIRED,
    }


def test_dismiss_cohort_writes_log_and_dismiss_date_once(spark, company, target):
    source = company(
        employees=[employee(1, position_id=202, hire_date="2025-01-01"), employee(2)],
        dismissed_employees=[dismissal_entry(40, 2, "2021-01-01")],
    )
    for _ in range(2):
        dismiss_cohort(spark, source, target)
    tables = open_tables(spark, target)
    assert rows(tables["dismissed_employees"], "id", "employee_id") == [
        (40, 2),
        (41, 1),
    ]
    assert collect_by_key(tables["employees"], "id", "dismiss_date") == {
        1: policy.DISMISSAL_DATE,
        2: None,
    }


def test_dismiss_cohort_rejects_unknown_reason(spark, company, target):
    member = employee(1, position_id=202, hire_date="2025-01-01")
    with pytest.raises(StepRefused):
        dismiss_cohort(spark, company(employees=[member], dismissal_reasons=[]), target)
    tables = open_tables(spark, target)
    assert tables["dismissed_employees"].isEmpty()
    assert rows(tables["employees"], "dismiss_date") == [None]


def test_apply_dismissals_updates_only_dates_and_is_idempotent(spark, company, target):
    source = company(
        employees=[employee(1), employee(2, manager_id=1)],
        salary_history=[version(1, 1, HIRED)],
        dismissed_employees=[
            dismissal_entry(1, 1, TODAY),
            dismissal_entry(2, 1, HIRED),
            dismissal_entry(3, 9, TODAY),
        ],
    )
    apply_dismissals(spark, source, target)
    assert rows(apply_dismissals(spark, source, target))[0] == (1, HIRED, HIRED, 2)
    tables = open_tables(spark, target)
    assert rows(tables["employees"], "manager_id", "dismiss_date") == [
        (None, HIRED),
        (1, None),
    ]
    assert rows(tables["salary_history"], "date_to") == [None]
    assert rows(read_last_report(spark, target, "unknown_employees"), "id") == [3]


def test_promotion_closes_all_open_versions_and_inserts_new_version(
    spark, company, target
):
    source = company(
        employees=[employee(1, position_id=203, salary=9000), employee(2)],
        salary_history=[
            version(1, 1, HIRED),
            version(2, 1, "2021-01-01"),
            version(7, 2, HIRED),
        ],
    )
    promote_by_tenure(spark, source, target)
    tables = open_tables(spark, target)
    assert rows(tables["employees"], "position_id", "salary") == [
        (101, 1000),
        (202, 4000),
    ]
    assert rows(tables["salary_history"]) == [
        (1, 1, 1000, 10, HIRED, YESTERDAY, 101),
        (2, 1, 1000, 10, date(2021, 1, 1), YESTERDAY, 101),
        (7, 2, 1000, 10, HIRED, None, 101),
        (8, 1, 4000, 10, TODAY, None, 202),
    ]


def test_promotion_to_unknown_position_is_invalid(spark, company):
    source = company(employees=[employee(1, position_id=203)], positions=[])
    assert rows(promote_by_tenure(spark, source), "status") == ["invalid"]


def test_indexation_is_idempotent_and_versions_unchanged_salaries(
    spark, company, target
):
    employees = [
        employee(10, hire_date="2025-12-31"),
        employee(11, hire_date="2026-01-01"),
    ]
    source = company(employees=employees)
    for _ in range(2):
        index_salaries(spark, source, target)
    tables = open_tables(spark, target)
    assert collect_by_key(tables["employees"], "id", "salary") == {10: 1200, 11: 1000}
    assert collect_by_key(tables["salary_history"], "employee_id", "salary_amount") == {
        10: 1200,
        11: 1000,
    }


def test_second_change_on_same_day_blocks_indexation_for_all_employees(
    spark, company, target
):
    source = company(employees=[employee(10, position_id=203), employee(11)])
    promote_by_tenure(spark, source, target)
    result = index_salaries(spark, source, target)
    assert collect_by_key(result, "employee_id", "status") == {
        10: "invalid",
        11: "blocked",
    }
    tables = open_tables(spark, target)
    assert rows(tables["employees"], "salary") == [1000, 4000]
    assert tables["salary_history"].count() == 1


def test_updates_are_merged_once_or_rejected_with_reason(spark, company, target):
    first_batch = [
        change(1, 1, "2026-09-01 08:00", position_id=201),
        change(2, 1, "2026-09-01 09:00", salary=500),
        change(3, 1, "2026-09-01 10:00", salary=600, manager_id=1),
        change(4, 1, "2026-09-01 11:00", manager_id=None),
        change(5, 1, "2026-09-02 09:00", position_id=999),
        change(6, 9, "2026-09-02 09:00"),
    ]
    initial_tables = {
        "employees": [employee(1, salary=None, manager_id=77)],
        "salary_history": [version(3, 1, HIRED)],
    }
    merge_employee_updates(
        spark, company(employee_changes=first_batch, **initial_tables), target
    )
    second_batch = [*first_batch, change(7, 1, "2026-09-03", bonus_percent=None)]
    result = merge_employee_updates(
        spark, company(employee_changes=second_batch), target
    )

    assert rows(result) == [(1, 500, None, 101, None, 3, 3, 2)]
    tables = open_tables(spark, target)
    assert collect_by_key(
        tables["judged_changes"].dropna(subset="reason"), "id", "reason"
    ) == {
        1: "invalid_terms",
        3: "not_after_last_version",
        5: "unknown_position",
        6: "unknown_employee",
    }
    assert rows(
        tables["salary_history"], "id", "salary_amount", "bonus_percent", "date_to"
    ) == [
        (3, 1000, 10, date(2026, 8, 31)),
        (4, 500, 10, date(2026, 9, 2)),
        (5, 500, None, None),
    ]
