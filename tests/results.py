"""Helpers for collecting and comparing test results."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crewledger import Warehouse
from crewledger.schema import ALL_TABLES


def rows(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default), sorted with nulls first.

    Return plain values if exactly one column is given, otherwise tuples.
    """
    sorted_rows = sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def collect_lines(df: DataFrame, *columns: str) -> list[str]:
    """Collect sorted rows as space-separated strings, with ``-`` for null, for compact assertions.

    Pass at least two columns, or none to select all.
    """
    sorted_rows = rows(df, *columns)
    return [
        " ".join("-" if value is None else str(value) for value in row)
        for row in sorted_rows
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value (a tuple for multiple columns), asserting keys are unique."""
    sorted_rows = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in sorted_rows
    }
    assert len(values_by_key) == len(sorted_rows), f"{key} is repeated"
    return values_by_key


def read_last_report(
    spark: SparkSession, warehouse_path: str, report_name: str
) -> DataFrame:
    """Return the named report from the warehouse's most recent step."""
    warehouse = Warehouse(spark, warehouse_path)
    return warehouse.outcome(warehouse.steps[-1]).reports[report_name]


def run_sql(sql: str, input_dir: object) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{input_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(sql))


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    actual_counts = Counter(arrow_to_tuples(actual))
    expected_counts = Counter(arrow_to_tuples(expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    if ordered:
        assert arrow_to_tuples(actual) == arrow_to_tuples(
            expected
        ), "the rows are in another order"


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    full_plan = df._jdf.queryExecution().executedPlan().toString()
    return full_plan.partition("\n+- == Initial Plan ==")[0]
