"""A small synthetic company dataset with far more invalid values, ties and outliers than real data.

The data is skewed: a third of each table's rows belong to one employee. The corrupted text is
also synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from tests import records

HOT_KEY = 7
MAX_AMOUNT = "9999999999999999.99"

_NAMES = ("Ada", "", " ada", "Velmira", "Тавор", "Имя_701_1", "𝒵oe", "é", "𝒳" * 50)
_POSITIONS = (
    101,
    202,
    202,
    202,
    203,
    203,
    301,
    401,
    502,
    602,
    701,
    801,
    901,
    999,
    None,
)
_AMOUNTS = (100, 100, 1000, "0.99", "0.01", 0, -100, "98765432109876.54")
_PAYMENT_TYPES = (
    ("Salary",) * 5 + ("Bonus",) * 4 + ("salary", "Bonus ", "t" * 20, "t" * 21)
)
_VALID_RAW_AMOUNTS = (
    "400",
    "548.5",
    "0.005",
    "0.004",
    "007.10",
    MAX_AMOUNT,
    MAX_AMOUNT + "5",
    "1.",
    ".5",
)
_INVALID_RAW_AMOUNTS = ("-1", "+1", "1e3", " 5", "5\n", "٣", "", "9" * 60, None)
_VALID_RAW_DATES = (
    "2026-09-25",
    "20260925",
    "2024-02-29",
    "00010101",
    "1582-10-10",
    "9999-12-31",
)
_INVALID_RAW_DATES = (
    "2026-02-29",
    "2026-0925",
    "2026-9-5",
    "20261301",
    "2026-09-25\n",
    "0000-01-01",
    None,
)
_BOUNDARY_DAYS = (
    "2023-03-01 2023-12-31 2024-01-01 2024-02-29 2024-03-01 2024-06-01 2025-01-01 2025-12-31 "
    "2026-01-05 2026-01-31 2026-02-01 2026-02-28 2026-03-31 2026-04-01 2026-04-05 2026-04-30 "
    "2026-05-01 2026-05-05 2026-05-31 2026-06-30 2026-07-01 2026-07-31 2026-08-01 2026-08-16"
).split()


def generate_messy_tables(seed: int, payable: bool) -> dict[str, list[dict]]:
    """Generate rows for ``records.write_company``. If ``payable``, no pay run or raise is rejected."""
    rng = random.Random(seed)
    choice = rng.choice
    employee_ids = [*range(1, 111), -5, 0, 2**40, 2**40 + 1]

    def random_date() -> date:
        if rng.random() < 0.5:
            return date.fromisoformat(choice(_BOUNDARY_DAYS))
        return date(2026, 8, 14) - timedelta(days=rng.randrange(choice((200, 2000))))

    def random_employee_id() -> int:
        return (
            HOT_KEY
            if rng.random() < 1 / 3
            else choice([*employee_ids[:40], *employee_ids[-4:], 4040])
        )

    def random_ids(count: int) -> list[int]:
        return rng.sample([*range(-3, 2 * count), 2**35, 2**35 + 64], count)

    def random_salary() -> object:
        return choice((1000, 1000, "10.05", "2500.50", 4000, rng.randrange(1, 9000)))

    def random_messy_salary() -> object:
        return (
            choice((None, 0, -100, MAX_AMOUNT))
            if rng.random() < 0.25
            else random_salary()
        )

    def random_messy_percent() -> object:
        return choice((10, 10, 20, "7.25", "999.99", "-999.99", 1000, -1000, 0, None))

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)

    # Hierarchy: a 70-level chain, a five-node cycle with a branch, and a self-loop. The rest is random.
    manager_ids = {emp_id: emp_id - 1 for emp_id in range(41, 111)} | {40: None}
    manager_ids |= {
        30: 31,
        31: 32,
        32: 33,
        33: 34,
        34: 30,
        35: 30,
        36: 35,
        37: 37,
        HOT_KEY: 4040,
    }
    employees = [
        records.employee(
            emp_id,
            first_name=choice(_NAMES),
            last_name=choice(_NAMES),
            middle_name=choice((*_NAMES, None, "m" * 51)),
            birthday=choice((None, "1901-01-01", "1990-12-31", "2001-01-01")),
            email=choice(
                (f"e{emp_id}@test.example",) * 8 + (None, "shared@test.example")
            ),
            position_id={8: 501, 9: 601}.get(
                emp_id, choice(_POSITIONS + (501,) * (not payable))
            ),
            manager_id=manager_ids.get(
                emp_id, choice((random_employee_id(), random_employee_id(), None))
            ),
            hire_date=random_date(),
            salary=random_salary() if payable else random_messy_salary(),
            bonus_percent=(
                choice((10, "7.25", "999.99")) if payable else random_messy_percent()
            ),
            dismiss_date=(
                random_date() if rng.random() < 0.4 or 50 <= emp_id < 70 else None
            ),
        )
        for emp_id in employee_ids
    ]

    payroll = [
        records.payment(
            row_id,
            random_employee_id(),
            choice((*_AMOUNTS, random_salary(), random_salary())),
            random_date(),
            payment_type=choice(_PAYMENT_TYPES),
            bonus_type_id=choice((None, None, 1, 1, 2, 3, 4, 9)),
        )
        for row_id in random_ids(900)
    ]

    salary_history, next_start_by_employee = [], {}
    for row_id in random_ids(300):
        emp_id = random_employee_id()
        start = next_start_by_employee.get(emp_id) if rng.random() < 0.6 else None
        start = start if start and start != date(2026, 8, 15) else random_date()
        end = choice(
            (
                None,
                random_date(),
                *(start + timedelta(days=days) for days in (-1, 0, 30, 90)),
            )
        )
        next_start_by_employee[emp_id] = end and end + timedelta(days=1)
        end = date.max if rng.random() < 0.03 else end
        values = choice(
            ((1000, 10, 101),) * 3
            + ((1000, None, None), (random_salary(), 5, choice(_POSITIONS)))
        )
        overrides = dict(
            zip(("salary_amount", "bonus_percent", "position_id"), values, strict=True)
        )
        salary_history.append(records.version(row_id, emp_id, start, end, **overrides))

    def random_timestamp() -> datetime:
        change_date = date(2026, 8, 10) + timedelta(
            days=choice((0, 200, 900)) + rng.randrange(3)
        )
        return datetime.combine(
            change_date, choice((time(0), time(9), time(23, 59, 59, 999999)))
        )

    column_names = (
        "salary",
        "salary",
        "bonus_percent",
        "position_id",
        "manager_id",
        "Salary",
        None,
    )
    changes = [
        records.change(
            row_id,
            random_employee_id(),
            random_timestamp(),
            salary=random_messy_salary(),
            bonus_percent=random_messy_percent(),
            position_id=choice(_POSITIONS),
            manager_id=choice((random_employee_id(), random_employee_id(), 4040, None)),
        )
        | {"assigned": rng.sample(column_names, rng.randrange(4))}
        for row_id in random_ids(600)
    ]

    hire_requests = [
        records.hire_request(
            row_id,
            first_name=choice((*_NAMES, None, "𝒳" * 51)),
            email=choice(
                (f"r{row_id}@x", f"r{row_id}@x", "a@x", "A@x", "e1@test.example", None)
            ),
            position_id=choice(_POSITIONS),
            manager_id=choice((random_employee_id(), None)),
            bonus_percent=random_messy_percent(),
        )
        for row_id in random_ids(80)
    ]

    payment_requests = [
        records.payment_request(
            row_id,
            choice((1, row_id, row_id)),
            employee_id=choice((random_employee_id(),) * 15 + (None,)),
            payment_type=choice((*_PAYMENT_TYPES, None)),
            amount=choice(_VALID_RAW_AMOUNTS * 3 + _INVALID_RAW_AMOUNTS),
            payment_date=choice(_VALID_RAW_DATES * 3 + _INVALID_RAW_DATES),
            bonus_type_id=choice((None,) * 8 + (4, 9)),
        )
        for row_id in random_ids(300)
    ]

    dismissals = [
        records.dismissal_entry(
            row_id,
            random_employee_id(),
            random_date(),
            operation_date=random_date(),
            dismissal_reason_id=choice((1, 2, 3, 9)),
        )
        for row_id in random_ids(60)
    ]
    hiring_plan = [
        {
            "position_id": choice((*_POSITIONS, 701)),
            "quantity": choice((1, 2, 3, 0, -1, None)),
            "salary": random_salary() if payable else random_messy_salary(),
        }
        for _ in range(30)
    ]
    return {
        "departments": [
            *records.LOOKUPS["departments"],
            {"id": 8, "department_name": "Workshop"},
        ],
        "positions": [
            *records.LOOKUPS["positions"],
            {"id": 801, "position_name": "Post 202", "department_id": 8},
            {"id": 901, "position_name": "Orphan", "department_id": 9},
        ],
        "employees": employees,
        "payroll": payroll,
        "salary_history": salary_history,
        "dismissed_employees": dismissals,
        "employee_changes": with_duplicates(changes),
        "hire_requests": with_duplicates(hire_requests),
        "payment_requests": with_duplicates(payment_requests),
        "hiring_plan": with_duplicates(hiring_plan),
    }
