"""Strict parsing of user-entered text. Malformed input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.schema import MONEY

# Validate the format first: Spark's casts also accept signs, exponents, padding and partial dates.
_AMOUNT_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an unsigned integer or decimal, rounded half up to cents. Returns null on overflow."""
    text = as_column(text)
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted like ``2026-09-25`` or ``20260925``."""
    text = as_column(text)
    return when(
        text.rlike(_DATE_PATTERN),
        regexp_replace(text, _DATE_PATTERN, "$1-$3-$4").try_cast("date"),
    )
