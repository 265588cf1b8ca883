"""Convert parameter lists to literal columns and DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from crewledger.sources.snapshot import schema_ddl


def rows_to_array_literal(
    rows: Iterable[Sequence[object]], types: Mapping[str, str]
) -> Column:
    """Embed a small set of typed rows in the query plan as an array-of-structs literal."""
    records = [dict(zip(types, row, strict=True)) for row in rows]
    json_literal = lit(json.dumps(records, default=str))
    return from_json(
        json_literal, f"array<struct<{schema_ddl(types)}>>", {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame using ``rows_to_array_literal``, so it runs without Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(rows_to_array_literal(rows, types))
    )
