"""Calendar arithmetic.

Months and quarters are represented as consecutive indexes starting from year 0. Indexes are
cheaper to group by than truncated dates, and subtracting 1 gives the previous period.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import add_months, datediff, explode, floor, lit, month, year

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.policy import ACCRUAL_LAG_MONTHS, Period


def calendar_years_between(start_date: ColumnOrName, today: date) -> Column:
    """Return the difference in calendar years, so 31 December to 1 January counts as one year."""
    return today.year - year(start_date)


def years_since(start_date: ColumnOrName, today: date) -> Column:
    """Return the elapsed time in fractional years."""
    return datediff(lit(today), start_date) / 365.25


def is_in_period(date_col: ColumnOrName, period: Period) -> Column:
    return as_column(date_col).between(period.first, period.last)


def month_number(date_col: ColumnOrName) -> Column:
    return year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: ColumnOrName) -> Column:
    return add_months(lit(date(2000, 1, 1)), as_column(month_index) - 2000 * 12)


def quarter_of_month(month_index: ColumnOrName) -> Column:
    return floor(as_column(month_index) / 3).cast("int")


def quarter_number(date_col: ColumnOrName) -> Column:
    return quarter_of_month(month_number(date_col))


def accrual_quarter_number(payment_date: ColumnOrName) -> Column:
    """Return the index of the quarter in which a payment accrued."""
    return quarter_of_month(month_number(payment_date) - ACCRUAL_LAG_MONTHS)


def quarter_start(quarter_index: ColumnOrName) -> Column:
    return month_start(as_column(quarter_index) * 3)


def explode_days(dates: Iterable[date]) -> Column:
    """Explode Python dates into one row per distinct date."""
    return explode(lit(sorted(set(dates))).cast("array<date>"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_of(day: date) -> int:
    """Return the month index of a Python date, consistent with ``month_number``."""
    return day.year * 12 + day.month - 1


def calendar_period(day: date, months: int) -> Period:
    """Return the calendar month (``months=1``), quarter (3) or year (12) containing ``day``."""
    start_index = month_of(day) // months * months
    start, end = (
        date(i // 12, i % 12 + 1, 1) for i in (start_index, start_index + months)
    )
    return Period(start, end - timedelta(days=1))
