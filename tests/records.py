"""Factories for small test tables. All employees and payments in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crewledger.schema import ALL_TABLES, TableSchema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "array<string>": pa.list_(pa.string()),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
    "decimal(5,2)": Decimal,
}

DEPARTMENT_NAMES = (
    "Board",
    "Workshop",
    "Gatehouse",
    "Counting",
    "People",
    "Outreach",
    "Charter",
)
POSITION_IDS = (101, 102, 201, 202, 203, 301, 401, 501, 502, 601, 602, 701)
LOOKUPS = {
    "departments": [
        {"id": number, "department_name": name}
        for number, name in enumerate(DEPARTMENT_NAMES, 1)
    ],
    "positions": [
        {
            "id": number,
            "position_name": f"Post {number}",
            "department_id": number // 100,
        }
        for number in POSITION_IDS
    ],
    "bonus_types": [
        {"id": number, "bonus_name": f"Kind {number}"} for number in range(1, 5)
    ],
    "dismissal_reasons": [
        {"id": number, "reason_name": f"Why {number}"} for number in range(1, 7)
    ],
}

_PERSON_DEFAULTS = {
    "first_name": "Ada",
    "last_name": "Quill",
    "position_id": 101,
    "hire_date": "2020-01-01",
    "salary": 1000,
    "bonus_percent": 10,
}


def employee(number: int, **values: object) -> dict:
    return {
        "id": number,
        "email": f"e{number}@test.example",
        **_PERSON_DEFAULTS,
        **values,
    }


def hire_request(number: int, **values: object) -> dict:
    return {
        "id": number,
        "email": f"r{number}@test.example",
        **_PERSON_DEFAULTS,
        **values,
    }


def payment(
    number: int, emp_id: int, amount: object, paid_on: object, **values: object
) -> dict:
    row = {
        "id": number,
        "employee_id": emp_id,
        "amount": amount,
        "payment_date": paid_on,
    }
    return {**row, "payment_type": "Salary", **values}


def payment_request(number: int, batch: int, **values: object) -> dict:
    return {**payment(number, 1, "100", "2026-09-01"), "batch_id": batch, **values}


def version(
    number: int, emp_id: int, start: object, end: object = None, **values: object
) -> dict:
    row = {"id": number, "employee_id": emp_id, "date_from": start, "date_to": end}
    return {
        **row,
        "salary_amount": 1000,
        "bonus_percent": 10,
        "position_id": 101,
        **values,
    }


def change(number: int, emp_id: int, timestamp: object, **values: object) -> dict:
    row = {"id": number, "employee_id": emp_id, "changed_at": timestamp}
    return {**row, "assigned": list(values), **values}


def dismissal_entry(
    number: int, emp_id: int, dismissed_on: object, **values: object
) -> dict:
    row = {
        "id": number,
        "employee_id": emp_id,
        "dismiss_date": dismissed_on,
        "operation_date": dismissed_on,
    }
    return {**row, "dismissal_reason_id": 1, **values}


def write_table(path: Path, schema: TableSchema, rows: Iterable[dict]) -> None:
    """Write rows as Parquet. Dates and decimals may be strings; missing values become null."""
    rows = list(rows)
    columns = {}
    for name, data_type in schema.types.items():
        values = [row.get(name) for row in rows]
        if data_type in _PARSERS:
            values = [
                None if value is None else _PARSERS[data_type](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_company(output_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all twelve tables. Omitted lookup tables use ``LOOKUPS``; other omitted tables are empty."""
    for table in ALL_TABLES:
        table_rows = (LOOKUPS | rows).get(table.name, [])
        write_table(output_dir / f"{table.name}.parquet", table, table_rows)
    return str(output_dir)
