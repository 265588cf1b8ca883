"""Column expressions for employee records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, substring, when

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.functions.dates import years_since
from crewledger.schema import HISTORY_PERCENT_DIGITS


def is_active() -> Column:
    """Check that no dismissal is recorded. A future-dated dismissal also counts as inactive."""
    return col("dismiss_date").isNull()


def is_employed_on(date_col: ColumnOrName) -> Column:
    """Check for employment on a given date, inclusive of the hire and dismissal dates."""
    date_col = as_column(date_col)
    return date_col.between(col("hire_date"), coalesce("dismiss_date", date_col))


def plausible_age(today: date) -> Column:
    """Return age in years, or null for a missing or placeholder birthday (age outside 14-100)."""
    age = years_since("birthday", today)
    return when(age.between(14, 100), age)


def full_name() -> Column:
    """Concatenate last, first and middle name. A missing middle name leaves a trailing space."""
    return concat_ws(" ", "last_name", "first_name", coalesce("middle_name", lit("")))


def short_name() -> Column:
    """Return the last name and first initial, e.g. ``Holt N.``"""
    return concat("last_name", lit(" "), substring("first_name", 1, 1), lit("."))


def fits_history_percent(percent: ColumnOrName) -> Column:
    """Check that a value is null or fits the salary history's lower-precision bonus column."""
    return coalesce(F.abs(percent) < 10**HISTORY_PERCENT_DIGITS, lit(True))


def fits_history(
    salary: ColumnOrName = "salary", percent: ColumnOrName = "bonus_percent"
) -> Column:
    """Check that a salary and bonus percent are valid for a salary history version."""
    return as_column(salary).isNotNull() & fits_history_percent(percent)
