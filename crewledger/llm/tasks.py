"""Helpers for running numpy and Arrow code in Spark tasks, on batches of bounded size.

The supplied functions return their result as a mapping from column names to sequences.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.llm.arrays import iter_batch_slices, to_contiguous_array
from crewledger.sources.files import SharedPath
from crewledger.sources.scratch import scratch_path

Columns = Mapping[str, Sequence]

BATCH_BYTES = 4 << 20


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
    sized_by: str | None = "text",
) -> DataFrame:
    """Stream each partition through ``func`` in batches of a few MB of the ``sized_by`` column."""
    to_batch = _prepare_tasks(df.sparkSession, schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[sized_by]).to_numpy()
            yield from (
                batch[row_slice] for row_slice in iter_batch_slices(sizes, BATCH_BYTES)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(to_batch, func(split_batches(batches) if sized_by else batches))

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    sized_by: str | None = "text",
) -> DataFrame:
    """Apply ``func`` to each batch independently; the stateless form of ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema, sized_by)


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by an int column of ``n_groups`` consecutive IDs, spread evenly across partitions.

    Hash partitioning so few large groups would cause skew, with some tasks getting several times
    their share.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(n_groups, shuffle_partitions), group_col).groupBy(
        group_col
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    to_batch = _prepare_tasks(groups.session, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(func(group))])

    return groups.applyInArrow(process_group, schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but apply ``func`` to each pair of groups with the same key."""
    to_batch = _prepare_tasks(left.session, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(func(left_group, right_group))])

    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def sort_by_all_columns(group: pa.Table) -> pa.Table:
    """Sort by all columns, since row order within a group can differ between shuffle reads."""
    return group.sort_by([(name, "ascending") for name in group.column_names])


def _prepare_tasks(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.RecordBatch]:
    """Ship this package to the executors and return a converter from results to record batches."""
    _ship_package(spark.sparkContext)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        is_arrow = isinstance(values, pa.Array | pa.ChunkedArray)
        return (
            to_contiguous_array(values).cast(data_type)
            if is_arrow
            else pa.array(values, data_type)
        )

    return lambda columns: pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


@cache
def _ship_package(context: SparkContext) -> None:
    package = __name__.partition(".")[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files(package), package):
            zip_file.writestr(name, source)
    spark = SparkSession.active()
    archive_path = f"{scratch_path(spark, package)}.zip"
    SharedPath(spark, archive_path).create_bytes(archive.getvalue())
    context.addPyFile(archive_path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
