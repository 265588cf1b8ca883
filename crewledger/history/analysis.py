"""Jobs that query, audit, compact and repair the salary history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    equal_null,
    lit,
    max_by,
    struct,
    when,
    year,
)

from crewledger.functions.columns import all_of
from crewledger.functions.money import total
from crewledger.history.versions import TRACKED_HISTORY_COLUMNS, TRACKED_COLUMNS
from crewledger.operators.constraints import run_checks
from crewledger.operators.numbering import number_rows
from crewledger.operators.timeline import (
    latest_version_value,
    build_effective_intervals,
    get_versions_as_of,
)
from crewledger.operators.windows import with_running_totals, with_adjacent_rows
from crewledger.schema import SALARY_HISTORY
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize
from crewledger.sources.warehouse import Source, open_tables, open_warehouse

QUARTER_ENDS = (date(2025, 12, 31), date(2026, 3, 31), date(2026, 6, 30))

_EMPLOYEE_KEY = ["employee_id"]
_VERSION_ORDER = ["date_from", "id"]


def terms_as_of(
    spark: SparkSession, source: Source, *, days: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Return each employee's salary terms as of the given dates. Dates in a gap yield no row."""
    history_df = open_tables(spark, source)["salary_history"]
    return get_versions_as_of(
        history_df, days, ["id", *TRACKED_HISTORY_COLUMNS]
    ).withColumnsRenamed({"day": "as_of", "id": "version_id"})


def compact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge contiguous versions with identical tracked values, which result from no-op updates.

    Returns the compacted history, where ``versions`` counts the versions merged into each row.
    """

    def compact_history(draft: Draft) -> None:
        compacted_df = merge_equal_versions(draft["salary_history"])
        draft.replace("salary_history", compacted_df, report="runs")

    return (
        open_warehouse(spark, source, target)
        .run("compact history", compact_history)
        .reports["runs"]
    )


def merge_equal_versions(history_df: DataFrame) -> DataFrame:
    """Collapse each maximal run of versions with equal tracked values and no gaps or overlaps."""
    continues_run = (datediff("date_from", "previous.date_to") == 1) & all_of(
        equal_null(name, f"previous.{name}") for name in TRACKED_HISTORY_COLUMNS
    )
    flagged_df = materialize(
        with_adjacent_rows(
            history_df,
            _EMPLOYEE_KEY,
            _VERSION_ORDER,
            ["date_to", *TRACKED_HISTORY_COLUMNS],
        ).select(
            *SALARY_HISTORY.columns,
            when(continues_run, 0).otherwise(1).alias("starts_run"),
        )
    )
    return (
        with_running_totals(
            flagged_df, _EMPLOYEE_KEY, _VERSION_ORDER, {"run": col("starts_run")}
        )
        .groupBy("employee_id", "run", *TRACKED_HISTORY_COLUMNS)
        .agg(
            max_by("id", "starts_run").alias("first_id"),
            F.min("date_from").alias("first_day"),
            latest_version_value("date_to").alias("date_to"),
            count("*").alias("versions"),
        )
        .withColumnsRenamed({"first_id": "id", "first_day": "date_from"})
        .select(*SALARY_HISTORY.columns, "versions")
    )


def repair(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Remove overlaps and inverted date ranges from the history, preserving each date's terms.

    Afterwards, a range join on ``date_from`` and ``date_to`` matches at most one version per date.
    Gaps are preserved because their terms are unknown. Ids are regenerated, and ``version_id``
    contains the original id.
    """

    def repair_history(draft: Draft) -> None:
        intervals_df = build_effective_intervals(
            draft["salary_history"], TRACKED_HISTORY_COLUMNS
        )
        numbered_df = number_rows(intervals_df, ["employee_id", "date_from"], "id")
        draft.replace("salary_history", numbered_df, report="stretches")

    result = open_warehouse(spark, source, target).run("repair history", repair_history)
    return result.reports["stretches"].select(*SALARY_HISTORY.columns, "version_id")


def timeline_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find inverted date ranges, gaps, overlaps and incorrectly open or closed versions.

    Each version is compared with the employee's next one. ``days`` is the length of the inversion,
    gap or overlap.
    """
    history_df = open_tables(spark, source)["salary_history"]
    inverted_days = datediff("date_from", "date_to")
    gap_days = datediff("next.date_from", "date_to") - 1
    is_open = col("date_to").isNull()
    is_last = col("next").isNull()
    null_days = lit(None).cast("int")
    rules = {
        "backwards": (inverted_days > 0, inverted_days),
        "gap": (gap_days > 0, gap_days),
        "overlap": (gap_days < 0, -gap_days),
        "left_open": (is_open & ~is_last, null_days),
        "last_closed": (is_last & ~is_open, null_days),
    }
    checks = (
        (condition, struct(lit(name).alias("problem"), days.alias("days")))
        for name, (condition, days) in rules.items()
    )
    versions_df = with_adjacent_rows(
        history_df, _EMPLOYEE_KEY, _VERSION_ORDER, ["date_from"]
    )
    return run_checks(versions_df, checks, "found").select(
        col("id").alias("version_id"), "found.problem", "employee_id", "found.days"
    )


def drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find employees whose open history version is missing or differs from their current terms."""
    tables = open_tables(spark, source)
    open_version = latest_version_value(
        struct("id", *TRACKED_HISTORY_COLUMNS), col("date_to").isNull()
    )
    open_versions_df = (
        tables["salary_history"]
        .groupBy("employee_id")
        .agg(open_version.alias("version"), lit(True).alias("has_history"))
    )
    version = col("version")
    has_history = col("has_history").isNotNull()
    checks = [
        (~has_history, "no_history"),
        (has_history & version.isNull(), "no_open_version"),
    ]
    checks += [
        (
            version.isNotNull() & ~equal_null(employee_col, version[history_col]),
            employee_col,
        )
        for employee_col, history_col in TRACKED_COLUMNS.items()
    ]
    employees_df = tables["employees"].withColumnRenamed("id", "employee_id")
    return run_checks(
        employees_df.join(open_versions_df, "employee_id", "left"), checks, "problem"
    ).select("employee_id", "problem", version["id"].alias("version_id"))


def position_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between each pair of positions per year, with the total salary change."""
    tables = open_tables(spark, source)
    versions_df = with_adjacent_rows(
        tables["salary_history"],
        _EMPLOYEE_KEY,
        _VERSION_ORDER,
        ["position_id", "salary_amount"],
    )
    transitions_df = (
        versions_df.filter(col("position_id") != col("previous.position_id"))
        .groupBy(
            year("date_from").alias("move_year"),
            col("previous.position_id").alias("from_position_id"),
            col("position_id").alias("to_position_id"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("employee_id").alias("people"),
            total(col("salary_amount") - col("previous.salary_amount")).alias(
                "salary_change"
            ),
        )
    )
    enriched_df = transitions_df
    for prefix in ("from", "to"):
        departments_df = tables["positions"].select(
            col("id").alias(f"{prefix}_position_id"),
            col("department_id").alias(f"{prefix}_department"),
        )
        enriched_df = enriched_df.join(departments_df, f"{prefix}_position_id", "left")
    is_same_department = col("from_department") == col("to_department")
    return enriched_df.select(
        *transitions_df.columns, is_same_department.alias("same_department")
    )
