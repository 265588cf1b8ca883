"""Table schemas: columns, types and constraints.

Parquet does not enforce constraints. They are declared here as metadata, from which
``operators.constraints`` builds the checks.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
HISTORY_PERCENT = "decimal(5,2)"
HISTORY_PERCENT_DIGITS = 3

# Values of payroll.payment_type.
SALARY = "Salary"
BONUS = "Bonus"

# Ids in bonus_types.
MONTHLY_BONUS = 1
QUARTERLY_BONUS = 2
ANNUAL_BONUS = 3
MERIT_BONUS = 4


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points; ``references`` is the parent table."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    references: str | None = None


@dataclass(frozen=True)
class CheckConstraint:
    """A row-level SQL check. Null results pass; only enforced constraints reject a write."""

    name: str
    condition: str
    enforced: bool = True


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered columns, unique keys other than ``id``, and check constraints.

    If ``month_of`` is set, the warehouse partitions the table by the month of that date column.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    rules: tuple[CheckConstraint, ...] = ()
    month_of: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def required(self) -> list[str]:
        """The non-nullable columns, excluding ``id``."""
        return [field.name for field in self.fields if field.required and field != ID]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def references(self) -> dict[str, str]:
        return {
            field.name: field.references for field in self.fields if field.references
        }


ID = Field("id", "bigint", required=True)
_EMPLOYEE_ID = Field("employee_id", "bigint", required=True, references="employees")

DEPARTMENTS = TableSchema(
    "departments",
    (ID, Field("department_name", "string", required=True, max_length=100)),
)

POSITIONS = TableSchema(
    "positions",
    (
        ID,
        Field("position_name", "string", required=True, max_length=100),
        Field("department_id", "bigint", required=True, references="departments"),
    ),
)

BONUS_TYPES = TableSchema(
    "bonus_types", (ID, Field("bonus_name", "string", required=True, max_length=50))
)

DISMISSAL_REASONS = TableSchema(
    "dismissal_reasons",
    (ID, Field("reason_name", "string", required=True, max_length=100)),
    unique=(("reason_name",),),
)

_PERSON_FIELDS = (
    Field("first_name", "string", required=True, max_length=50),
    Field("last_name", "string", required=True, max_length=50),
    Field("middle_name", "string", max_length=50),
    Field("birthday", "date"),
    Field("email", "string", max_length=100),
    Field("position_id", "bigint", references="positions"),
    Field("manager_id", "bigint", references="employees"),
    Field("hire_date", "date", required=True),
    Field("salary", MONEY),
    Field("bonus_percent", MONEY),
)

EMPLOYEES = TableSchema(
    "employees",
    (ID, *_PERSON_FIELDS, Field("dismiss_date", "date")),
    unique=(("email",),),
)

PAYROLL = TableSchema(
    "payroll",
    (
        ID,
        _EMPLOYEE_ID,
        Field("payment_type", "string", required=True, max_length=20),
        Field("amount", MONEY, required=True),
        Field("payment_date", "date", required=True),
        Field("bonus_type_id", "bigint", references="bonus_types"),
    ),
    rules=(
        CheckConstraint("amount_positive", "amount > 0"),
        CheckConstraint(
            "type_known", f"payment_type IN ('{SALARY}', '{BONUS}')", enforced=False
        ),
        CheckConstraint(
            "bonus_type_only_for_bonus",
            f"bonus_type_id IS NULL OR payment_type = '{BONUS}'",
            enforced=False,
        ),
    ),
    month_of="payment_date",
)

SALARY_HISTORY = TableSchema(
    "salary_history",
    (
        ID,
        _EMPLOYEE_ID,
        Field("salary_amount", MONEY, required=True),
        Field("bonus_percent", HISTORY_PERCENT),
        Field("date_from", "date", required=True),
        Field("date_to", "date"),
        Field("position_id", "bigint"),
    ),
    unique=(("employee_id", "date_from"),),
)

DISMISSED_EMPLOYEES = TableSchema(
    "dismissed_employees",
    (
        ID,
        _EMPLOYEE_ID,
        Field("dismiss_date", "date", required=True),
        Field("operation_date", "timestamp_ntz", required=True),
        Field(
            "dismissal_reason_id",
            "bigint",
            required=True,
            references="dismissal_reasons",
        ),
    ),
)

EMPLOYEE_CHANGES = TableSchema(
    "employee_changes",
    (
        ID,
        _EMPLOYEE_ID,
        Field("changed_at", "timestamp_ntz", required=True),
        Field("assigned", "array<string>", required=True),
        Field("salary", MONEY),
        Field("bonus_percent", MONEY),
        Field("position_id", "bigint"),
        Field("manager_id", "bigint"),
    ),
)

HIRE_REQUESTS = TableSchema("hire_requests", (ID, *_PERSON_FIELDS))

PAYMENT_REQUESTS = TableSchema(
    "payment_requests",
    (
        ID,
        Field("batch_id", "bigint", required=True),
        Field("employee_id", "bigint"),
        Field("payment_type", "string"),
        Field("amount", "string"),
        Field("payment_date", "string"),
        Field("bonus_type_id", "bigint"),
    ),
)

HIRING_PLAN = TableSchema(
    "hiring_plan",
    (Field("position_id", "bigint"), Field("quantity", "int"), Field("salary", MONEY)),
)

STORED_TABLES = (
    DEPARTMENTS,
    POSITIONS,
    BONUS_TYPES,
    DISMISSAL_REASONS,
    EMPLOYEES,
    PAYROLL,
    SALARY_HISTORY,
    DISMISSED_EMPLOYEES,
)
# Feeds may redeliver rows; rows with the same id are exact duplicates.
FEEDS = (EMPLOYEE_CHANGES, HIRE_REQUESTS, PAYMENT_REQUESTS)
ALL_TABLES = (*STORED_TABLES, *FEEDS, HIRING_PLAN)
