"""Provision a warehouse from source data for the eight stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, get, lit, posexplode

from crewledger.operators.constraints import find_null_values
from crewledger.operators.id_sets import count_rows_and_ids
from crewledger.operators.joins import union_all
from crewledger.quality.checks import offending_ids
from crewledger.schema import STORED_TABLES, TableSchema
from crewledger.sources.draft import Draft
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Source, Warehouse, open_tables


def provision(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the entire warehouse with its own copy of the eight stored tables.

    Returns a profile of each column, computed from the written data. Dangling references and
    anomalous values are loaded as is. Duplicate ids or nulls in required columns raise
    ``StepRefused`` and leave the warehouse unchanged. The payroll is partitioned by month, so a
    quarterly report reads only that quarter's files.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse(spark, target)
    warehouse.run(
        "provision", lambda draft: load_tables(draft, tables)
    ).require_applied()
    return union_all(
        _profile_table(table, warehouse.tables[table.name]) for table in STORED_TABLES
    )


def load_tables(
    draft: Draft,
    source_tables: Tables,
    tables_to_load: Sequence[TableSchema] = STORED_TABLES,
) -> None:
    """Drop all tables, create the eight typed tables and populate ``tables_to_load``."""
    draft.drop_everything()
    for table in STORED_TABLES:
        draft.create(table.name, table.types, table.month_of)
    for table in tables_to_load:
        draft.append(table.name, source_tables[table.name])

    source_dfs = {table.name: source_tables[table.name] for table in tables_to_load}
    id_counts = count_rows_and_ids(source_dfs)
    if not all(counts.is_key for counts in id_counts.values()):
        draft.add_report("offending_ids", offending_ids(source_dfs, id_counts))
        draft.refuse("ids are null or repeated")
        return
    null_values_df = union_all(
        find_null_values(source_dfs[table.name], table.required).withColumn(
            "table_name", lit(table.name)
        )
        for table in tables_to_load
    )
    if null_count := null_values_df.count():
        draft.add_report("missing_values", null_values_df)
        draft.refuse(f"{null_count} required values are null")


def _profile_table(table: TableSchema, df: DataFrame) -> DataFrame:
    non_null_counts = array(*(count(name) for name in table.columns))
    return (
        df.agg(
            count("*").alias("row_count"),
            coalesce(F.max("id"), lit(0)).alias("last_id"),
            non_null_counts.alias("filled"),
        )
        .select("*", posexplode("filled").alias("index", "values"))
        .select(
            lit(table.name).alias("table_name"),
            get(lit(table.columns), "index").alias("column_name"),
            (col("index") + 1).alias("ordinal"),
            "row_count",
            (col("row_count") - col("values")).alias("null_count"),
            "last_id",
        )
    )
