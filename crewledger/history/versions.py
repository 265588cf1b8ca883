"""Open and close versions of the salary history, a type 2 slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, equal_null, expr, lit

from crewledger.functions.people import fits_history
from crewledger.operators.joins import lookup, union_all
from crewledger.schema import HISTORY_PERCENT
from crewledger.sources.draft import Draft

# Maps each tracked employee column to its name in the salary history.
TRACKED_COLUMNS = {
    "salary": "salary_amount",
    "bonus_percent": "bonus_percent",
    "position_id": "position_id",
}
TRACKED_HISTORY_COLUMNS = tuple(TRACKED_COLUMNS.values())

_IS_OPEN = "date_to IS NULL"


def build_open_versions(employees: DataFrame, date_from: Column) -> DataFrame:
    """Build an open version, without an id, for each employee with terms valid for the history."""
    return employees.filter(fits_history()).select(
        col("id").alias("employee_id"),
        col("salary").alias("salary_amount"),
        col("bonus_percent").try_cast(HISTORY_PERCENT).alias("bonus_percent"),
        date_from.alias("date_from"),
        lit(None).cast("date").alias("date_to"),
        "position_id",
    )


def get_closed_versions(history: DataFrame) -> DataFrame:
    """Return the versions with an end date. New versions never modify them."""
    return history.filter(~expr(_IS_OPEN))


def merge_new_versions(
    history: DataFrame, new_versions: DataFrame, earliest: DataFrame
) -> DataFrame:
    """Merge ``new_versions`` with the history's open versions, closing those they succeed.

    ``earliest`` holds each employee's first new version. Their open versions are closed the day
    before it starts, except that one starting on the same day is replaced. Already closed
    versions (see ``get_closed_versions``) make up most of the history and are not returned.
    """
    next_starts = earliest.select("employee_id", col("date_from").alias("next_from"))
    previously_open = (
        lookup(history.filter(_IS_OPEN), next_starts, "employee_id")
        .filter(~equal_null("date_from", "next_from"))
        .withColumn("date_to", date_sub("next_from", 1))
        .drop("next_from")
    )
    return union_all([previously_open, new_versions])


def record_versions(draft: Draft, new_versions: DataFrame, earliest: DataFrame) -> None:
    """Apply ``merge_new_versions`` to ``salary_history``. Closed versions are not rewritten."""
    merged = merge_new_versions(
        draft.rows_where("salary_history", _IS_OPEN), new_versions, earliest
    )
    draft.replace_where("salary_history", _IS_OPEN, merged.filter(_IS_OPEN))
    draft.append("salary_history", get_closed_versions(merged))
