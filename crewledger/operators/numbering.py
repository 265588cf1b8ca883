"""Consecutive row numbers and ntiles, computed without a single-partition sort."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from crewledger.functions.columns import ColumnOrName, count_at_most
from crewledger.operators.joins import lookup, with_known_size
from crewledger.operators.skew import find_skewed_groups
from crewledger.sources.literals import create_literal_df, rows_to_array_literal
from crewledger.sources.scratch import materialize_with_metrics

# monotonically_increasing_id uses this many low bits for the row index, below the partition id.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, after: int = 0
) -> DataFrame:
    """Add row numbers from ``after + 1`` as ``output_col``. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialized with their index within the partition.
    Adding each partition's offset, computed from the preceding partition sizes, gives the global
    row number. Since the result reads from the materialized table, reusing it costs only a scan,
    and the numbering is stable across task retries.
    """
    partition_id = shiftright("_place", _INDEX_BITS).cast("int")
    indexed_df, metrics = materialize_with_metrics(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id()),
        last_partition=F.max(partition_id),
    )
    preceding_partitions = range(metrics["last_partition"] or 0)
    sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in preceding_partitions), initial=after + 1
        )
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id)
    return indexed_df.withColumn(
        output_col, offset + col("_place") % 2**_INDEX_BITS
    ).drop("_place")


def number_without_writing(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    row_count: int,
    after: int = 0,
) -> DataFrame:
    """Like ``number_rows`` ordered by ``group_col`` and ``order_by``, but without materializing.

    ``df`` must be deterministic and cheap to recompute. ``group_col`` must be non-null and have
    low cardinality, such as a calendar date. Large groups are split into slices, which are counted
    so that each can be numbered independently. Only one row per group and per slice boundary is
    collected and broadcast.
    """
    sliced_df, slice_sizes = _slice_and_count(df, group_col, order_by, row_count)
    keys = [group_col, "_slice"]
    types = dict(sliced_df.select(keys).dtypes, _before="bigint")
    offsets = accumulate((size for *_, size in slice_sizes), initial=after)
    offset_rows = [(*key, offset) for (*key, _), offset in zip(slice_sizes, offsets)]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        sliced_df.withColumn("_place", row_number)
        .join(broadcast(create_literal_df(df.sparkSession, offset_rows, types)), keys)
        .select(*df.columns, (col("_before") + col("_place")).alias(output_col))
    )


def number_rows_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number (``output_col``) and ``group_size`` within groups of any size."""
    numbered_df = number_rows(df, [*group_cols, *order_by], output_col)
    group_stats = numbered_df.groupBy(*group_cols).agg(
        F.min(output_col).alias("_first"), count("*").alias("group_size")
    )
    return (
        lookup(numbered_df, with_known_size(group_stats), group_cols, match_nulls=True)
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_first")
    )


def with_ntile(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    num_tiles: int,
    output_col: str,
    row_count: int,
) -> DataFrame:
    """Add SQL's ``ntile`` within each group as ``output_col``, without a full sort or shuffle.

    ``df`` should be materialized. ``group_col`` must have low cardinality, the ascending
    ``order_by`` must have no ties, and neither may contain nulls. Slice sizes determine which
    slice each tile starts in. Only those slices are sorted, and each row is assigned a tile by
    comparing it with the tile boundaries.
    """
    if num_tiles < 1:
        raise ValueError("there must be at least one tile")
    sliced_df, slice_sizes = _slice_and_count(df, group_col, order_by, row_count)
    tile_starts = dict(_tile_start_positions(slice_sizes, num_tiles))
    if not tile_starts:
        return df.withColumn(output_col, lit(1))

    keys = [group_col, "_slice"]
    sort_cols = [group_col, *order_by]
    key_types = dict(sliced_df.select(keys).dtypes)
    boundary_slices = rows_to_array_literal(
        dict.fromkeys(start[:2] for start in tile_starts), key_types
    )
    boundary_positions = rows_to_array_literal(
        tile_starts, dict(key_types, _place="int")
    )
    boundaries_df = (
        sliced_df.filter(array_contains(boundary_slices, struct(*keys)))
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(array_contains(boundary_positions, struct(*keys, "_place")))
        .select(sort_cols)
    )
    boundaries = rows_to_array_literal(
        sorted(boundaries_df.collect()), dict(boundaries_df.dtypes)
    )
    tile_numbers = rows_to_array_literal(zip(tile_starts.values()), {"tile": "int"})[
        "tile"
    ]
    return df.withColumn(
        output_col, get(tile_numbers, count_at_most(boundaries, struct(*sort_cols)) - 1)
    )


def _slice_and_count(
    df: DataFrame, group_col: str, order_by: Sequence[str], row_count: int
) -> tuple[DataFrame, list[Row]]:
    """Return ``df`` with a ``_slice`` column, and a sorted list of (group, slice, count) rows."""
    skewed_groups = find_skewed_groups(df, [group_col], order_by, row_count)
    sliced_df = df.withColumn(
        "_slice", skewed_groups.slice if skewed_groups else lit(0)
    )
    return sliced_df, sorted(sliced_df.groupBy(group_col, "_slice").count().collect())


def _tile_start_positions(
    slice_sizes: Sequence[Row], num_tiles: int
) -> Iterator[tuple[tuple, int]]:
    """Yield ((group, slice, row number in slice), tile number) for the first row of each tile."""
    for group_value, group_rows in groupby(slice_sizes, lambda row: row[0]):
        _, slice_ids, counts = zip(*group_rows)
        offsets = list(accumulate(counts, initial=0))
        base_size, remainder = divmod(offsets[-1], num_tiles)
        for tile_idx in range(min(num_tiles, offsets[-1])):
            tile_offset = tile_idx * base_size + min(tile_idx, remainder)
            slice_idx = bisect_right(offsets, tile_offset) - 1
            yield (
                group_value,
                slice_ids[slice_idx],
                tile_offset - offsets[slice_idx] + 1,
            ), tile_idx + 1
