"""Row-level updates expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from crewledger.operators.joins import lookup


def column_types(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``types``, filling missing columns with null."""
    existing_cols = set(df.columns)
    exprs = {name: f"`{name}`" if name in existing_cols else "NULL" for name in types}
    return df.selectExpr(
        *(f"CAST({exprs[n]} AS {dtype}) AS `{n}`" for n, dtype in types.items())
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` where ``condition`` is true. All expressions use pre-update values."""
    types = column_types(df)
    return df.withColumns(
        {
            name: when(condition, value.cast(types[name])).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Update rows matched on ``key`` with the non-key columns of ``updates_df``, including nulls.

    ``updates_df`` must have at most one row per key. Unmatched rows are unchanged.
    """
    update_cols = [name for name in updates_df.columns if name != key]
    joined_df = lookup(
        df, updates_df.select(key, struct(*update_cols).alias("_new")), key
    )
    assignments = {name: col("_new")[name] for name in update_cols}
    return update_where(joined_df, col("_new").isNotNull(), assignments).drop("_new")
