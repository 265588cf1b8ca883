"""Stream files from a landing directory and merge each micro-batch into a warehouse.

Rows can arrive years late and must still be processed, so no watermark can expire their state.
State is therefore kept in regular warehouse tables, which are columnar and allow hot keys to be
split, rather than in Spark's state store. The warehouse commits a batch's changes atomically with
its batch ID, which turns Spark's at-least-once batch replay into exactly-once processing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count
from pyspark.sql.streaming import StreamingQuery

from crewledger.operators.joins import lookup
from crewledger.schema import TableSchema
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import temporary_scratch
from crewledger.sources.snapshot import schema_ddl
from crewledger.sources.warehouse import Warehouse

# Broadcast a batch's keys if its row count, an upper bound on the key count, is within this limit.
MAX_BROADCAST_KEYS = 2_000_000


class MicroBatch:
    """A micro-batch's rows, with helpers to filter stored tables to the keys in the batch."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        key_columns = [name for name, dtype in rows.dtypes if dtype == "bigint"]
        range_exprs = (array(F.min(name), F.max(name)) for name in key_columns)
        self.size, *ranges = rows.agg(count("*"), *range_exprs).first()
        self._ranges = dict(zip(key_columns, ranges, strict=True))

    def narrow(
        self,
        df: DataFrame,
        column: str,
        key: str = "employee_id",
        how: str = "left_semi",
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``column`` matches a ``key`` value in this batch.

        Files outside the batch's key range are pruned. Unless the batch is very large, its keys
        are broadcast to avoid shuffling ``df``. The keys are distinct, so setting ``how`` to
        ``"inner"`` returns the same rows.
        """
        keys_df = self.rows.select(col(key).alias(column)).distinct()
        if self.size <= MAX_BROADCAST_KEYS:
            keys_df = broadcast(keys_df)
        in_range_df = df.filter(col(column).between(*self._ranges[key]))
        return lookup(in_range_df, keys_df, column, how)

    def touched(
        self, draft: Draft, name: str, column: str, key: str = "employee_id"
    ) -> DataFrame:
        """Apply ``narrow`` to a table that may have upserts keyed on ``column``."""
        # Spark would push a semi join down to each upsert's files and recompute the keys each time.
        how = "inner" if draft.upsert_count(name) else "left_semi"
        return draft.narrowed(name, lambda rows: self.narrow(rows, column, key, how))


def read_feed_stream(
    spark: SparkSession,
    path: str,
    table_schema: TableSchema,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using the table's schema."""
    return spark.readStream.schema(schema_ddl(table_schema.types)).load(
        path, "parquet", maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )


def start_merge_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    prepare: Callable[[Draft], None],
    merge: Callable[[Draft, DataFrame], None],
    interval: str | None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StreamingQuery:
    """Start or resume a stream: ``prepare`` its tables once, then ``merge`` every batch.

    With an ``interval`` such as ``"5 minutes"``, the query keeps running. Without one, it processes
    the available data and stops. Each batch is read once: the output of ``preprocess`` is cached
    for ``merge``. Scratch tables are dropped after each batch.
    """
    initial_commit = warehouse.run_once(f"start stream {name}", prepare)
    # Include the version so that a reprovisioned warehouse does not resume from stale offsets.
    run_id = f"{name}-{initial_commit.version}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = preprocess(batch_df).persist()
        try:
            with temporary_scratch(warehouse.spark):
                warehouse.run_batch(
                    run_id, batch_id, lambda draft: merge(draft, batch_df)
                )
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{run_id}")
        .trigger(**trigger)
        .start()
    )
