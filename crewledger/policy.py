"""Company policy: the dates, rules and labels that the jobs take as default parameters.

Jobs never read the system clock, so runs are reproducible. The CLI reads it once and passes the
value in.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from crewledger.schema import ANNUAL_BONUS


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )


@dataclass(frozen=True)
class PlaceholderHire:
    """Placeholder values for employees created from a hiring plan, pending their real details.

    In the templates, ``seq`` is the hire's sequence number within the position.
    """

    first_name: str = "Имя_{position_id}_{seq}"
    last_name: str = "Фамилия_{seq}"
    email: str = "staff_{position_id}_{seq}@company.example"
    bonus_percent: Decimal = Decimal(20)
    latest_hire_date: date = date(2026, 3, 25)
    spread_days: int = 1000
    seed: int = 0


@dataclass(frozen=True)
class ManagerRule:
    """Employees in ``position_id`` report to ``manager_id``, or to whoever holds ``holder_of``."""

    position_id: int
    manager_id: int | None = None
    holder_of: int | None = None

    def __post_init__(self) -> None:
        if (self.manager_id is None) == (self.holder_of is None):
            raise ValueError(
                "a manager rule needs exactly one of manager_id and holder_of"
            )


@dataclass(frozen=True)
class HireDateRule:
    """A hire date correction for a position, optionally filtered by first name or minimum id."""

    position_id: int
    hire_date: date
    first_name: str | None = None
    lowest_id: int | None = None


@dataclass(frozen=True)
class Cohort:
    """Employees selected by position and hire period, with their dismissal reason."""

    position_id: int
    hired: Period
    reason_id: int


@dataclass(frozen=True)
class Promotion:
    """A change of position and salary after more than ``years_over`` calendar years."""

    from_position: int
    to_position: int
    salary: Decimal
    years_over: int


@dataclass(frozen=True)
class Indexation:
    """Salary overrides by employee id, and raises by minimum years of tenure for everyone else.

    For many overrides, pass ``salaries`` as the path to a Parquet table with ``employee_id`` and
    ``salary`` columns. If an employee has multiple rows, the highest salary is used.
    """

    salaries: Mapping[int, Decimal | int] | str
    raises: Mapping[int, Decimal | int]


@dataclass(frozen=True)
class Award:
    """A one-off bonus paid to an employee outside the regular pay runs."""

    employee_id: int
    amount: Decimal
    payment_date: date
    bonus_type_id: int


@dataclass(frozen=True)
class NewPosition:
    """A position to insert. If ``id`` is omitted, it gets its department's next unused id.

    ``department`` is an id, or the name of a department added in the same run.
    """

    name: str | None
    department: int | str
    id: int | None = None


# Default business date and timestamp.
TODAY = date(2026, 8, 15)
NOW = datetime(2026, 8, 15, 9, 0, 0)

# Report periods. Wages are paid the month after they are earned, so the payments that accrue
# to a quarter are dated one month later than the quarter.
CASH_QUARTER_START = date(2026, 4, 1)
ACCRUAL_LAG_MONTHS = 1
PREVIOUS_ACCRUAL = Period(date(2026, 2, 1), date(2026, 4, 30))
CURRENT_ACCRUAL = Period(date(2026, 5, 1), date(2026, 7, 31))

# Report labels: employed, dismissed, top management, and the pay quartiles in descending order.
EMPLOYED = "Работает"
DISMISSED = "Уволен"
NO_MANAGER = "Топ-менеджмент"
PAY_SEGMENTS = (
    "Топ-25% (Лидеры)",
    "Выше среднего",
    "Ниже среднего",
    "Бюджетная группа",
)

# The departments and positions that the company adds as it grows.
NEW_DEPARTMENTS = ("HR", "Marketing", "Law")
NEW_POSITIONS = (
    NewPosition("HR Manager", "HR"),
    NewPosition("Recruiter", "HR"),
    NewPosition("Marketing Head", "Marketing"),
    NewPosition("SMM Specialist", "Marketing"),
    NewPosition("Legal Counsel", "Law"),
    NewPosition("Middle Developer", 2),
)

# Reporting lines: by employee id for the founders, and by position for later hires.
FOUNDER_MANAGERS = {2: 1, 3: 1, 4: 1, 5: 1, 6: 3}
MANAGER_RULES = (
    ManagerRule(202, manager_id=3),
    ManagerRule(203, manager_id=3),
    ManagerRule(501, manager_id=1),
    ManagerRule(502, holder_of=501),
    ManagerRule(601, manager_id=1),
    ManagerRule(602, holder_of=601),
    ManagerRule(701, manager_id=2),
)

# Hire date corrections for existing employees and for an expansion's placeholder hires.
HIRE_DATE_RULES = (
    HireDateRule(501, date(2023, 2, 14)),
    HireDateRule(601, date(2023, 4, 26)),
    HireDateRule(701, date(2022, 8, 28), first_name="Velmira"),
    HireDateRule(701, date(2023, 5, 18), first_name="Тавор"),
)
EXPANSION_HIRE_DATE_RULES = (
    HireDateRule(501, date(2023, 2, 14)),
    HireDateRule(601, date(2023, 4, 26)),
    HireDateRule(701, date(2022, 8, 28), first_name="Имя_701_1"),
    HireDateRule(701, date(2023, 5, 18), first_name="Имя_701_2"),
)

# The spring staff review: dismissals, the promotion and the raise.
DISMISSAL_DATE = date(2026, 3, 15)
DISMISSAL_COHORTS = (
    Cohort(202, Period(date(2024, 6, 1), date(2025, 1, 1)), reason_id=4),
    Cohort(203, Period(date(2023, 3, 1), date(2024, 3, 1)), reason_id=3),
)
PROMOTION = Promotion(
    from_position=203, to_position=202, salary=Decimal(4000), years_over=2
)
INDEXATION = Indexation(
    salaries={1: 6000, 2: 6000, 3: 7000, 4: 6000, 5: 5500, 6: 5500},
    raises={1: 200, 2: 400, 3: 600, 4: 800},
)

# Pay dates before and after the raise. The monthly bonus is paid a few days after each.
FIRST_PAY_DATES = tuple(date(2026, month, 5) for month in (1, 2, 3, 4))
SECOND_PAY_DATES = tuple(date(2026, month, 5) for month in (5, 6, 7))
PAY_CALENDARS = (FIRST_PAY_DATES, SECOND_PAY_DATES)
BONUS_DELAY_DAYS = 5
AWARDS = (Award(3, Decimal(3000), date(2026, 1, 16), ANNUAL_BONUS),)

# Pay dates for the months that have not been closed yet.
CLOSING_PAY_DATES = tuple(date(2026, month, 5) for month in range(8, 13))
