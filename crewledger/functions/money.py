"""Exact monetary arithmetic that avoids floating point and is independent of ANSI mode."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    try_divide,
    try_mod,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.schema import MONEY, MONEY_TOTAL

# Enough precision for any count, any total and the difference of two totals.
_OPERAND_TYPE = "decimal(29,2)"
_BILLION = 10**9
_CENT = Decimal("0.01")


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts exactly, optionally filtered by ``where``. Returns null if there are none."""
    return F.sum(amount if where is None else when(where, as_column(amount))).cast(
        MONEY_TOTAL
    )


def total_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum amounts like ``total``, but return 0 if there are none."""
    return coalesce(total(amount, where), lit(0))


def total_paid(where: Column | None = None) -> Column:
    """Sum the payroll ``amount`` column like ``total``, in about two thirds of the time.

    Spark uses BigDecimal for sums with more than 18 digits, which dominates the cost of a payroll
    scan. Instead, the high and low nine digits of the amount in cents are summed as longs. Neither
    sum can overflow until a group contains nine billion maximum-value amounts.
    """
    cents = expr("CAST(amount * 100 AS bigint)")
    if where is not None:
        cents = when(where, cents)
    high_sum = F.sum(integer_divide(cents, lit(_BILLION)))
    low_sum = F.sum(cents % _BILLION)
    return ((high_sum * lit(Decimal(_BILLION)) + low_sum) * lit(_CENT)).cast(
        MONEY_TOTAL
    )


def truncate_amount(amount: ColumnOrName) -> Column:
    """Truncate an amount toward zero, dropping the cents."""
    return as_column(amount).try_cast("bigint")


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and truncate toward zero. Exact even beyond the 53-bit precision of a double."""
    return call_function("div", as_column(dividend), as_column(divisor))


def percent_of(amount: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return a percentage of ``amount`` rounded half up to cents, or null on ``MONEY`` overflow."""
    product = as_column(amount) * as_column(percent)
    return (product * lit(_CENT)).try_cast(MONEY)


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int = 2,
    digits: int = 10,
) -> Column:
    """Return the quotient as ``decimal(digits, places)``, rounded half away from zero.

    Returns null if ``denominator`` is null or zero, or on overflow. Spark reduces the scale of a
    high-precision decimal quotient by rounding, so rounding again can cause a double rounding
    error. To avoid this, the quotient is first truncated exactly to ``places + 1`` decimal places.
    """
    scale = places + 1
    dividend = as_column(numerator).cast(_OPERAND_TYPE) * lit(Decimal(10**scale))
    divisor = as_column(denominator).cast(_OPERAND_TYPE)
    truncated = try_divide(dividend - try_mod(dividend, divisor), divisor).try_cast(
        "decimal(31,0)"
    )
    return (truncated * lit(Decimal(1).scaleb(-scale))).try_cast(
        f"decimal({digits},{places})"
    )


def growth_rate(
    current: ColumnOrName, previous: ColumnOrName, places: int = 2, digits: int = 10
) -> Column:
    """Return ``current / previous - 1``, with the same rounding and null handling as ``ratio``."""
    return ratio(as_column(current) - as_column(previous), previous, places, digits)
