"""Merge and audit partial employee updates from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from crewledger.history.replay import ASSIGNABLE_COLUMNS, assigns_column, is_tracked
from crewledger.history.upkeep import PROCESSED_CHANGES_TABLE, merge_changes
from crewledger.operators.constraints import run_checks
from crewledger.operators.joins import salted_lookup
from crewledger.operators.windows import with_adjacent_rows
from crewledger.sources.scratch import materialize
from crewledger.sources.warehouse import Source, open_tables, open_warehouse


def merge_employee_updates(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge ``employee_changes`` into ``employees``, keeping the salary history in sync.

    See ``history.replay`` for the rejection rules. Returns each employee's final values with
    counts of accepted changes, rejected changes and new history versions across all runs.
    """
    changes_df = open_tables(spark, source)["employee_changes"]
    warehouse = open_warehouse(spark, source, target)
    with warehouse.change() as draft:
        merge_changes(draft, changes_df)

    is_accepted = col("reason").isNull()
    count_exprs = {
        "accepted": count_if(is_accepted),
        "rejected": count("reason"),
        "new_versions": count_if(is_accepted & is_tracked()),
    }
    change_counts_df = (
        warehouse.tables[PROCESSED_CHANGES_TABLE]
        .groupBy("employee_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        warehouse.tables["employees"]
        .select(col("id").alias("employee_id"), *ASSIGNABLE_COLUMNS)
        .join(change_counts_df, "employee_id", "left")
        .fillna(0, list(count_exprs))
    )


def change_images(spark: SparkSession, source: Source) -> DataFrame:
    """Return an audit trail with the before and after values of each assigned column.

    Changes are reported as requested, without validation; only unknown employees are excluded.
    """
    tables = open_tables(spark, source)
    stored_df = tables["employees"].select(
        col("id").alias("employee_id"), struct(*ASSIGNABLE_COLUMNS).alias("stored")
    )
    changes_df = tables["employee_changes"].dropDuplicates(["id"])
    column_changes = (
        (
            assigns_column(name),
            struct(
                lit(name).alias("column_name"),
                col("stored")[name].cast("string").alias("stored_value"),
                col(name).cast("string").alias("new_value"),
            ),
        )
        for name in ASSIGNABLE_COLUMNS
    )
    assignments_df = materialize(
        run_checks(
            salted_lookup(changes_df, stored_df, "employee_id", "inner"),
            column_changes,
            "cell",
        ).select("id", "employee_id", "changed_at", "cell.*")
    )
    old_value = when(col("previous").isNull(), col("stored_value")).otherwise(
        col("previous.new_value")
    )
    return with_adjacent_rows(
        assignments_df,
        ["employee_id", "column_name"],
        ["changed_at", "id"],
        ["new_value"],
    ).select(
        col("id").alias("change_id"),
        "column_name",
        "employee_id",
        old_value.alias("old_value"),
        "new_value",
        (~old_value.eqNullSafe(col("new_value"))).alias("differs"),
    )
