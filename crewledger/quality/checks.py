"""Data quality jobs, one per constraint type, each covering all applicable tables.

Feeds are validated against their target table. Duplicate feed rows count once, except in the
primary key check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from crewledger.history.replay import assigns_column, is_tracked
from crewledger.operators.constraints import (
    find_rule_violations,
    find_dangling_references,
    find_null_values,
    find_oversized_values,
)
from crewledger.operators.id_sets import IdCounts, count_rows_and_ids
from crewledger.operators.joins import union_all
from crewledger.schema import (
    EMPLOYEES,
    FEEDS,
    HISTORY_PERCENT_DIGITS,
    PAYROLL,
    STORED_TABLES,
    CheckConstraint,
)
from crewledger.sources.literals import create_literal_df
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Source, open_tables, open_warehouse


def check_primary_key(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Check that ``id`` is non-null and unique in every table and feed; return a row per table.

    Duplicate and null ids are written to ``primary_key_offenders``.
    """
    tables = open_tables(spark, source)
    source_dfs = {
        t.name: tables[t.name] for t in (*STORED_TABLES, *FEEDS) if t.name in tables
    }
    id_counts = count_rows_and_ids(source_dfs)
    warehouse = open_warehouse(spark, source, target)
    with warehouse.change() as draft:
        draft.replace("primary_key_offenders", offending_ids(source_dfs, id_counts))

    row_counts_df = create_literal_df(
        spark,
        [(name, counts.rows) for name, counts in id_counts.items()],
        {"table_name": "string", "row_count": "bigint"},
    )
    occurrences = col("copies")
    is_null = col("id").isNull()
    violation_counts_df = (
        warehouse.tables["primary_key_offenders"]
        .groupBy("table_name")
        .agg(
            F.sum(when(is_null, occurrences)).alias("null_ids"),
            count("id").alias("repeated_ids"),
            F.sum(when(~is_null, occurrences - 1)).alias("surplus_rows"),
        )
    )
    return (
        row_counts_df.join(violation_counts_df, "table_name", "left")
        .fillna(0)
        .withColumn("passed", col("null_ids") + col("repeated_ids") == 0)
    )


def offending_ids(tables: Tables, id_counts: Mapping[str, IdCounts]) -> DataFrame:
    """Return ``table_name``, ``id`` and the row count (``copies``) for each duplicate or null id.

    Tables whose ``id_counts`` show a valid primary key are not scanned again.
    """
    id_dfs = {
        name: df.select("id").filter(lit(not id_counts[name].is_key))
        for name, df in tables.items()
    }
    return (
        _union_with_table_name(id_dfs)
        .groupBy("table_name", "id")
        .agg(count("*").alias("copies"))
        .filter((col("copies") > 1) | col("id").isNull())
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that violate a unique constraint, now or once the feeds are applied.

    Strings are compared exactly, and two nulls count as duplicates.
    """
    tables = open_tables(spark, source)
    hires_df = tables["hire_requests"].select("id", "email").distinct()
    changes_df = (
        tables["employee_changes"]
        .filter(is_tracked())
        .select("id", "employee_id", col("changed_at").cast("date").alias("date_from"))
        .distinct()
    )
    constraints = {
        "email": (["email"], tables["employees"], hires_df),
        "version_day": (
            ["employee_id", "date_from"],
            tables["salary_history"],
            changes_df,
        ),
        "reason_name": (["reason_name"], tables["dismissal_reasons"], None),
    }
    return union_all(
        _find_unique_key_violations(*check_args).select(
            lit(name).alias("constraint_name"), "*"
        )
        for name, check_args in constraints.items()
    )


def _find_unique_key_violations(
    key: Sequence[str], stored_df: DataFrame, incoming_df: DataFrame | None
) -> DataFrame:
    keys_df = stored_df.select(*key, lit(True).alias("stored"))
    if incoming_df is not None:
        keys_df = keys_df.union(incoming_df.select(*key, lit(False)))
    key_text = col(key[0]) if len(key) == 1 else concat_ws("/", *key)
    return (
        keys_df.groupBy(*key)
        .agg(
            count_if("stored").alias("stored_rows"),
            count_if(~col("stored")).alias("incoming_rows"),
        )
        .filter(col("stored_rows") + col("incoming_rows") > 1)
        .select(key_text.alias("key_text"), "stored_rows", "incoming_rows")
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find references to rows that do not exist, across all declared foreign keys."""
    tables = open_tables(spark, source)
    return union_all(
        find_dangling_references(tables[table.name], table.references, tables).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STORED_TABLES
        if table.references
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows with nulls in columns that their target table requires.

    Salary is treated as required because the salary history needs it.
    """
    tables = open_tables(spark, source)
    salary_changes_df = tables["employee_changes"].filter(assigns_column("salary"))
    return _union_with_table_name(
        {
            "hire_requests": find_null_values(
                tables["hire_requests"], EMPLOYEES.required
            ),
            "payment_requests": find_null_values(
                tables["payment_requests"], PAYROLL.required
            ),
            "employees": find_null_values(tables["employees"], ["salary"]),
            "employee_changes": find_null_values(salary_changes_df, ["salary"]),
        }
    ).distinct()


def check_predicate(
    spark: SparkSession,
    source: Source,
    *,
    rules: Sequence[CheckConstraint] = PAYROLL.rules,
) -> DataFrame:
    """Find payments that violate a check constraint, and flag whether it is enforced on write."""
    enforced_rule_names = [rule.name for rule in rules if rule.enforced]
    return find_rule_violations(open_tables(spark, source)["payroll"], rules).select(
        col("id").alias("payment_id"),
        "rule_name",
        "employee_id",
        col("rule_name").isin(enforced_rule_names).alias("enforced"),
    )


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings too long for their column and bonus percentages too large for the history."""
    tables = open_tables(spark, source)
    digit_limits = {"bonus_percent": HISTORY_PERCENT_DIGITS}
    limits = {
        "employees": (EMPLOYEES.max_lengths, digit_limits),
        "hire_requests": (EMPLOYEES.max_lengths, digit_limits),
        "employee_changes": ({}, digit_limits),
        "payroll": (PAYROLL.max_lengths, {}),
        "payment_requests": (PAYROLL.max_lengths, {}),
    }
    return _union_with_table_name(
        {
            name: find_oversized_values(tables[name], *bounds)
            for name, bounds in limits.items()
        }
    ).distinct()


def _union_with_table_name(dfs: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in dfs.items()
    )
