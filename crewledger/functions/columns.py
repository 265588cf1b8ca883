"""Small combinators for building column expressions from parameters."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from string import Formatter
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    call_function,
    ceil,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def first_match(
    branches: Iterable[tuple[Column, Any]], otherwise: Any = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    case_expr = when(lit(False), otherwise)
    for condition, value in branches:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def explode_matches(branches: Iterable[tuple[Column, Any]]) -> Column:
    """Explode (condition, value) pairs into one row per value whose condition is true."""
    return explode(array_compact(array(*(when(*branch) for branch in branches))))


def format_template(template: str) -> Column:
    """Interpolate columns into ``{name}`` placeholders. Much faster than ``format_string``."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [lit(literal), col(name).cast("string")] if name else [lit(literal)]
    return concat(*parts)


def clamp(value: ColumnOrName, lower_bound: Any, upper_bound: Any) -> Column:
    """Clamp ``value`` to the given bounds. Null becomes ``lower_bound``."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in a non-empty ascending array using binary search."""

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(acc)

    highest_bit = ceil(log2(array_size(sorted_array))).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)
