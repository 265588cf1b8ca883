"""Skew-tolerant window functions: running totals and lag/lead.

A standard window sorts each group in one task. Here a skewed group is split into consecutive
slices at sampled split points. The window runs per slice, and one summary row per slice propagates
the result across slice boundaries. Without skew, the plan is a standard window.

The input is scanned up to three times, so it should be a stored or materialized table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from crewledger.operators.joins import lookup
from crewledger.operators.skew import find_skewed_groups

_SLICE = "_slice"


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total for each entry in ``amounts``, including the current row."""
    sliced_df, skewed_df = _slice_skewed_groups(df, group, order)
    running_window = (
        Window.partitionBy(*group, _SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = sliced_df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    if skewed_df is None:
        return totals_df.drop(_SLICE)

    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
    )
    offsets_df = (
        skewed_df.groupBy(*group, _SLICE)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(*group, _SLICE, offsets.alias("_carry"))
    )

    def add_offset(name: str) -> Column:
        slice_total = col(name)
        offset = col("_carry")[name]
        return coalesce(offset + slice_total, offset, slice_total).cast(
            totals_df.schema[name].dataType
        )

    return (
        _join_slice_summaries(totals_df, offsets_df, group)
        .withColumns({name: add_offset(name) for name in amounts})
        .drop(_SLICE, "_carry")
    )


def with_adjacent_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` in each group.

    A struct is null only when there is no adjacent row. The sort order must have no ties.
    """
    sliced_df, skewed_df = _slice_skewed_groups(df, group, order)
    value = struct(*columns)
    slice_window = Window.partitionBy(*group, _SLICE).orderBy(*order)
    adjacent_df = sliced_df.withColumns(
        {
            "previous": lag(value).over(slice_window),
            "next": lead(value).over(slice_window),
        }
    )
    if skewed_df is None:
        return adjacent_df.drop(_SLICE)

    group_window = Window.partitionBy(*group).orderBy(_SLICE)
    sort_key = struct(*order)
    boundaries_df = (
        skewed_df.groupBy(*group, _SLICE)
        .agg(
            min_by(value, sort_key).alias("_first"),
            max_by(value, sort_key).alias("_last"),
        )
        .select(
            *group,
            _SLICE,
            lag("_last").over(group_window).alias("_previous"),
            lead("_first").over(group_window).alias("_next"),
        )
    )
    return (
        _join_slice_summaries(adjacent_df, boundaries_df, group)
        .withColumns(
            {side: coalesce(side, f"_{side}") for side in ("previous", "next")}
        )
        .drop(_SLICE, "_previous", "_next")
    )


def _join_slice_summaries(
    df: DataFrame, summaries_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: at most skew.MAX_SPLIT_POINTS split points, each adding up to two rows.
    return lookup(df, broadcast(summaries_df), [*group, _SLICE], match_nulls=True)


def _slice_skewed_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return all rows with a slice index, and the rows of skewed groups (None if no skew)."""
    skewed_groups = find_skewed_groups(df, group, order)
    if skewed_groups is None:
        return df.withColumn(_SLICE, lit(0)), None
    sliced_df = df.withColumn(
        _SLICE, when(skewed_groups.is_hot, skewed_groups.slice).otherwise(0)
    )
    return sliced_df, sliced_df.filter(skewed_groups.is_hot)
