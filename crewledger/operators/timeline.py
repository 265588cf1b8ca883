"""Point-in-time lookups on the salary history.

A version is effective from ``date_from`` to ``date_to`` inclusive, and is open-ended if
``date_to`` is null. Histories can have gaps and overlaps: when several versions cover a date, the
one with the latest start takes precedence, with ties broken by highest id.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    desc_nulls_first,
    equal_null,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.functions.dates import explode_days
from crewledger.operators.joins import Salting, lookup


def overlaps(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whether a version's date range overlaps ``start`` to ``end`` inclusive."""
    has_started = col("date_from") <= as_column(end)
    return has_started & (
        col("date_to").isNull() | (col("date_to") >= as_column(start))
    )


def covers(day: ColumnOrName) -> Column:
    return overlaps(day, day)


def latest_version_value(
    value: ColumnOrName, condition: Column | None = None
) -> Column:
    """Aggregate to the latest version's ``value``, optionally filtering by ``condition``."""
    precedence = struct("date_from", "id")
    return max_by(
        value, precedence if condition is None else when(condition, precedence)
    )


def get_versions_as_of(
    history_df: DataFrame, days: Iterable[date], columns: Sequence[str]
) -> DataFrame:
    """Return the effective ``columns`` per ``employee_id`` and ``day`` for a short list of days."""
    return (
        history_df.withColumn("day", explode_days(days))
        .filter(covers("day"))
        .groupBy("employee_id", "day")
        .agg(latest_version_value(struct(*columns)).alias("version"))
        .select("employee_id", "day", "version.*")
    )


def join_version_as_of(
    events_df: DataFrame,
    date_col: str,
    history_df: DataFrame,
    columns: Sequence[str],
    salting: Salting | None = None,
) -> DataFrame:
    """As-of join: add the effective version's ``columns`` by ``employee_id`` and ``date_col``.

    ``events_df`` should be aggregated to one row per employee and day, and per salt if it was
    salted with ``salting``. Then neither side has more rows per join key than there are days, and
    since the intervals are disjoint, each row matches at most once.
    """
    intervals_df = build_effective_intervals(history_df, columns)
    join_keys = {"employee_id": "_owner"}
    if salting:
        intervals_df, join_keys["_salt"] = salting.copy(intervals_df), "_owner_salt"
    intervals_df = intervals_df.withColumnsRenamed(join_keys)
    conditions = [
        col(left_key) == col(right_key) for left_key, right_key in join_keys.items()
    ]
    return events_df.join(intervals_df, [*conditions, covers(date_col)], "left").select(
        *events_df.columns, *columns
    )


def build_effective_intervals(
    history_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Resolve overlaps into one row per contiguous interval in which a version is effective.

    Returns ``employee_id``, ``date_from``, ``date_to``, ``version_id`` and ``columns``. A version
    interrupted by another has several intervals, and a fully superseded version has none.
    """
    window = Window.partitionBy("employee_id").orderBy("day")
    return (
        _find_change_points(history_df, columns)
        .withColumn("earlier_id", lag("version.id").over(window))
        .filter(~equal_null("earlier_id", "version.id"))
        .select(
            "employee_id",
            col("day").alias("date_from"),
            date_sub(lead("day").over(window), 1).alias("date_to"),
            col("version.id").alias("version_id"),
            "version.terms.*",
        )
        .dropna(subset="version_id")
    )


def _find_change_points(history_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the effective ``version`` on each ``day`` that is a start date or follows an end date."""
    version = struct("date_from", "id", struct(*columns).alias("terms")).alias(
        "version"
    )
    versions_df = history_df.filter(covers("date_from")).select(
        "employee_id", "date_from", "date_to", version
    )

    start = struct(col("date_from").alias("day"), "version")
    end = struct(date_add("date_to", 1).alias("day"), lit(None).alias("version"))
    # A version that ends on 9999-12-31 has no following day, so it is treated as open-ended.
    is_valid_date = col("day") <= date.max
    boundaries_df = versions_df.select("employee_id", inline(array(start, end))).filter(
        is_valid_date
    )

    # When a version expires and none starts, an older overlapping one may become effective again.
    # A valid history has no such dates, and an invalid one has at most one per calendar day.
    expirations_df = (
        boundaries_df.groupBy("employee_id", "day")
        .agg(count("version").alias("starts"))
        .filter(col("starts") == 0)
    )
    affected_df = lookup(versions_df, expirations_df, "employee_id", "left_semi")
    resumed_df = lookup(
        _prune_superseded_versions(affected_df), expirations_df, "employee_id", "inner"
    ).filter(covers("day"))
    return _get_latest_versions(
        boundaries_df.union(resumed_df.select(*boundaries_df.columns)), "day"
    )


def _prune_superseded_versions(versions_df: DataFrame) -> DataFrame:
    """Drop versions fully covered by one with the same start date and a higher id.

    This typically leaves only a few versions per start date, regardless of how many share it.
    """
    end_date_desc_window = Window.partitionBy("employee_id", "date_from").orderBy(
        desc_nulls_first("date_to")
    )
    return (
        _get_latest_versions(versions_df, "date_from", "date_to")
        .withColumn("highest_id", F.max("version.id").over(end_date_desc_window))
        .filter(col("version.id") == col("highest_id"))
    )


def _get_latest_versions(versions_df: DataFrame, *keys: str) -> DataFrame:
    return versions_df.groupBy("employee_id", *keys).agg(
        F.max("version").alias("version")
    )
