"""Sample-based detection of skewed groups that are too large for one task.

Sampling affects only how evenly the work is distributed; results are always exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from crewledger.functions.columns import count_at_most

# Session config: groups with fewer rows than this are never split.
MIN_SLICE_ROWS_CONF = "spark.crewledger.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000

# Bounds the sample size and the rows collected to the driver, regardless of input size.
MAX_SPLIT_POINTS = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_STORED_BYTES_PER_ROW = 8


@dataclass(frozen=True)
class SkewedGroups:
    """Expressions that split a table's skewed groups into slices of roughly equal size.

    ``is_hot`` is true for rows in a skewed group. For those rows, ``slice`` is an index that is
    non-decreasing in sort order. ``most_slices`` is the maximum number of slices per group.
    """

    is_hot: Column
    slice: Column
    most_slices: int


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count from source file sizes without scanning the data."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return max(sizes) // _STORED_BYTES_PER_ROW


def skewed_groups_from_sizes(
    sizes_df: DataFrame, group: Sequence[str], size_col: str
) -> SkewedGroups | None:
    """Find skewed groups from the row counts in ``size_col``. Slices are assigned by ``id`` hash."""
    rows_per_slice = _target_rows_per_slice(
        sizes_df, sizes_df.agg(F.sum(size_col)).first()[0] or 0
    )
    group_hash = xxhash64(*group)
    # A skewed group fills at least two slices, so there are fewer than MAX_SPLIT_POINTS of them.
    skewed_sizes = dict(
        sizes_df.filter(col(size_col) >= 2 * rows_per_slice)
        .select(group_hash, size_col)
        .collect()
    )
    if not skewed_sizes:
        return None
    num_slices = max(skewed_sizes.values()) // rows_per_slice
    return SkewedGroups(
        group_hash.isin(list(skewed_sizes)), pmod(F.hash("id"), num_slices), num_slices
    )


def _target_rows_per_slice(df: DataFrame, row_count: int) -> int:
    conf = df.sparkSession.conf
    num_slices = int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION
    min_rows = int(conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS)))
    return max(min_rows, row_count // min(num_slices, MAX_SPLIT_POINTS // 2), 1)


def find_skewed_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str] = (),
    row_count: int | None = None,
) -> SkewedGroups | None:
    """Sample ``df`` to find skewed groups, returning None if there are none.

    ``df`` should be cheap to scan. ``row_count`` may be an estimate; if omitted, it is computed.
    """
    row_count = df.count() if row_count is None else row_count
    rows_per_slice = _target_rows_per_slice(df, row_count)
    if row_count < 2 * rows_per_slice:
        return None

    group_hash = xxhash64(*group)
    sort_key = struct(group_hash.alias("_group"), *order)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.select(sort_key.alias("key")).sample(stride / rows_per_slice, seed=0)
    row_index = row_number().over(Window.partitionBy("key._group").orderBy("key")) - 1
    split_rows = (
        sample_df.withColumn("before", row_index)
        .filter((col("before") > 0) & (col("before") % stride == 0))
        .orderBy("key")
        .limit(MAX_SPLIT_POINTS)
        .select("key._group", to_json("key"))
        .collect()
    )
    if not split_rows:
        return None

    splits_per_group = Counter(hash_value for hash_value, _ in split_rows)
    split_points = from_json(
        lit(f"[{','.join(point for _, point in split_rows)}]"),
        ArrayType(sample_df.schema[0].dataType),
    )
    return SkewedGroups(
        is_hot=group_hash.isin(list(splits_per_group)),
        slice=count_at_most(split_points, sort_key),
        most_slices=max(splits_per_group.values()) + 1,
    )
