"""Add new departments and their positions to the company structure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, transform, try_add

from crewledger import policy
from crewledger.editing import add_rows
from crewledger.operators.joins import union_all
from crewledger.policy import NewPosition
from crewledger.schema import DEPARTMENTS, POSITIONS, TableSchema
from crewledger.sources.draft import Draft
from crewledger.sources.literals import create_literal_df
from crewledger.sources.warehouse import (
    StepResult,
    Source,
    Warehouse,
    open_warehouse,
    step_name,
)

# By convention, a department's position ids start above its id multiplied by this value.
_IDS_PER_DEPARTMENT = 100


def add_departments_and_positions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    departments: Sequence[str] = policy.NEW_DEPARTMENTS,
    positions: Sequence[NewPosition] = policy.NEW_POSITIONS,
) -> DataFrame:
    """Insert departments, then positions, and return both tables with the new rows flagged.

    Departments get the next sequential ids, even if their name already exists. A position without
    an explicit id gets the lowest unused id above ``department_id * 100``. Each of the two inserts
    is rejected in full, with a ``violations`` report, on a null or overlong name, a duplicate id
    or an unknown department. Reruns with the same parameters are idempotent.
    """
    warehouse = open_warehouse(spark, source, target)

    def add_departments(draft: Draft) -> None:
        rows = enumerate(departments, start=draft.last_id("departments") + 1)
        add_rows(draft, DEPARTMENTS, create_literal_df(spark, rows, DEPARTMENTS.types))

    departments_result = warehouse.run_once(
        step_name("add departments", tuple(departments)), add_departments
    )

    def add_positions(draft: Draft) -> None:
        new_departments = (
            sorted(departments_result.reports["inserted"].collect())
            if departments_result.applied
            else []
        )
        rows = _assign_position_ids(
            positions,
            {name: department_id for department_id, name in new_departments},
            draft["positions"],
        )
        add_rows(draft, POSITIONS, create_literal_df(spark, rows, POSITIONS.types))

    step = step_name("add positions", (*departments, *positions))
    positions_result = warehouse.run_once(step, add_positions)
    insert_results = {POSITIONS: positions_result, DEPARTMENTS: departments_result}
    return union_all(
        _build_table_listing(warehouse, table, result)
        for table, result in insert_results.items()
    )


def _assign_position_ids(
    positions: Sequence[NewPosition],
    new_departments: Mapping[str, int],
    existing_df: DataFrame,
) -> list[tuple]:
    """Return the positions as rows, generating ids where missing.

    A position with an unknown department name gets a null department and no generated id.
    """
    department_ids = [
        new_departments.get(department) if isinstance(department, str) else department
        for department in (position.department for position in positions)
    ]
    lower_bounds = {
        department_id: department_id * _IDS_PER_DEPARTMENT
        for department_id in department_ids
        if department_id is not None
    }
    unused_ids = _find_unused_ids(
        existing_df, list(lower_bounds.values()), len(positions)
    )
    rows = []
    for position, department_id in zip(positions, department_ids, strict=True):
        position_id = position.id
        if position_id is None and department_id is not None:
            position_id = min(
                candidate
                for candidate in unused_ids
                if candidate > lower_bounds[department_id]
            )
        unused_ids.discard(position_id)
        rows.append((position_id, position.name, department_id))
    return rows


def _find_unused_ids(
    existing_df: DataFrame, lower_bounds: list[int], count: int
) -> set[int]:
    """Return the lowest ``count`` unused ids above each lower bound.

    Only the ``count`` ids following each lower bound or used id need to be checked.
    """
    if not lower_bounds:
        return set()
    used_ids_df = existing_df.select("id")
    start_ids_df = used_ids_df.union(
        create_literal_df(existing_df.sparkSession, zip(lower_bounds), {"id": "bigint"})
    )
    candidate_ids = transform(
        sequence(lit(1), lit(count)), lambda n: try_add(col("id"), n)
    )
    unused_ids_df = start_ids_df.select(explode(candidate_ids).alias("id")).subtract(
        used_ids_df
    )
    lowest_id_dfs = (
        unused_ids_df.filter(col("id") > bound).orderBy("id").limit(count)
        for bound in lower_bounds
    )
    return {row.id for row in union_all(lowest_id_dfs).collect()}


def _build_table_listing(
    warehouse: Warehouse, table: TableSchema, insert_result: StepResult
) -> DataFrame:
    inserted_df = insert_result.reports["inserted"].filter(lit(insert_result.applied))
    new_ids_df = inserted_df.selectExpr("id", "true AS is_new")
    _, name_column, *other_columns = table.columns
    return (
        warehouse.tables[table.name]
        .join(new_ids_df, "id", "left")
        .select(
            lit(table.name).alias("table_name"),
            "id",
            col(name_column).alias("name"),
            *other_columns,
            col("is_new").isNotNull().alias("is_new"),
        )
    )
