"""Staged table changes that are not visible to readers until committed."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Executor, Future
from dataclasses import replace
from itertools import takewhile
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from crewledger.functions.columns import ColumnOrName
from crewledger.operators.numbering import number_rows
from crewledger.operators.updates import column_types, conform_to_schema
from crewledger.policy import Period
from crewledger.sources.snapshot import (
    MONTH_PARTITION_COLUMN,
    RowFilter,
    Part,
    Snapshot,
    StoredTable,
    Tables,
    month_label,
)

# Upserts are merged on read, so a table is rewritten once it exceeds this many upsert parts.
MAX_UPSERT_PARTS = 16
# Streaming appends create small parts. This many consecutive small parts are compacted into one.
MAX_SMALL_PARTS = 32
SMALL_PART_ROWS = 1_000_000


class Draft(Tables):
    """An uncommitted transaction over the tables. Reads include the changes staged so far.

    Every write goes to a new directory, so files being read are never overwritten. Writes are
    submitted immediately and run concurrently; reading a table waits only for that table's writes.

    A change can produce *reports*: rows that explain it and are kept even if it is rejected.
    When a method is given a ``report`` name, the table and the report share a single write: the
    table exposes only its own columns, while the report also includes any extra ones.
    """

    def __init__(self, root: str, before: Snapshot, write_pool: Executor) -> None:
        self.spark = before.spark
        self.refusal: str | None = None
        self.starts_afresh = False
        self._root = root
        self._before = before
        self._writers = write_pool
        self._tables = dict(before.stored)
        self._reports: dict[str, StoredTable] = {}
        self._writes: dict[Part, Future[Part | None]] = {}

    def create(
        self, name: str, types: Mapping[str, str], month_of: str | None = None
    ) -> None:
        """Create an empty table, replacing any existing one of that name. Ids restart at 1."""
        self._tables[name] = StoredTable(dict(types), month_of=month_of)

    def clone(self, name: str, source_name: str) -> None:
        """Create a shallow clone of a table's current state, without copying data."""
        self._tables[name] = self._tables[source_name]

    def is_clone(self, name: str, source_name: str) -> bool:
        """Return whether ``name`` is a clone of ``source_name`` and neither has changed since."""
        return self._tables.get(name) == self._tables[source_name]

    def drop_everything(self) -> None:
        """Drop all tables and clear the step history."""
        self._tables = {}
        self.starts_afresh = True

    def add_column(self, name: str, column: str, kind: str) -> None:
        """Add a column if it is missing. Existing rows are not rewritten and read it as null."""
        table = self._tables[name]
        if table.types.get(column, kind) != kind:
            raise ValueError(
                f"{name}.{column} exists as {table.types[column]}, not as {kind}"
            )
        self._tables[name] = replace(table, types={**table.types, column: kind})

    def append(
        self,
        name: str,
        rows: DataFrame,
        report: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append rows, cast to the table's schema. A missing table is created with their schema."""
        if name in self._tables:
            self._merge_small_parts(name)
        self._add_part(name, rows, report, partition_by=partition_by)

    def replace(self, name: str, rows: DataFrame, report: str | None = None) -> None:
        """Overwrite the table with ``rows``, handling the schema as ``append`` does."""
        if name in self._tables:
            self._tables[name] = replace(self._tables[name], parts=())
        self._add_part(name, rows, report)

    def replace_where(self, name: str, condition: str, rows: DataFrame) -> None:
        """Overwrite the rows matching a SQL condition with ``rows``, which must also match it.

        Non-matching rows stay in their existing files. The condition must never evaluate to null.
        """
        table = self._settled(self._tables[name])
        negated = _negate(condition)
        if any(
            part.supersedes or part.only not in (None, condition, negated)
            for part in table.parts
        ):
            self.replace(name, self[name].filter(negated))
        else:
            retained_parts = (
                replace(part, only=negated)
                for part in table.parts
                if part.only != condition
            )
            self._tables[name] = replace(table, parts=tuple(retained_parts))
        self._add_part(name, rows, only=condition)

    def upsert(self, name: str, rows: DataFrame, key: str) -> None:
        """Upsert ``rows`` by ``key``, writing only the incoming rows (merge-on-read)."""
        self._add_part(name, rows, supersedes=key)
        if self.upsert_count(name) > MAX_UPSERT_PARTS:
            self.replace(name, self[name])

    def upsert_count(self, name: str) -> int:
        """Return the number of upserts since the table was last rewritten."""
        return sum(bool(part.supersedes) for part in self._tables[name].parts)

    def last_id(self, name: str) -> int:
        """Return the table's maximum id, or 0 if it is empty.

        Only externally written parts are scanned, and only for ids above the maximum recorded at
        write time. Once new ids have been assigned, Parquet statistics let that scan skip all rows.
        """
        table = self._settled(self._tables[name])
        max_ids = [part.last_id for part in table.parts if part.last_id is not None]
        if external_parts := tuple(
            part for part in table.parts if part.last_id is None
        ):
            external_df = StoredTable(table.types, external_parts).read(self.spark)
            if max_ids:
                external_df = external_df.filter(col("id") > max(max_ids))
            max_ids.append(external_df.agg(F.max("id")).first()[0])
        return max((max_id for max_id in max_ids if max_id is not None), default=0)

    def row_count(self, name: str) -> int:
        """Return the table's row count from write metrics if possible, otherwise by scanning it."""
        parts = self._settled(self._tables[name]).parts
        if any(part.rows is None or part.supersedes or part.only for part in parts):
            return self[name].count()
        return sum(part.rows for part in parts)

    def in_periods(self, name: str, periods: Sequence[Period]) -> DataFrame:
        """Read a table, pruning month partitions that overlap none of the periods."""
        return self._settled(self._tables[name]).read(self.spark, periods)

    def rows_where(self, name: str, condition: str) -> DataFrame:
        """Read rows matching a SQL condition, skipping parts ruled out by ``replace_where``."""
        table = self._settled(self._tables[name])
        parts = tuple(part for part in table.parts if part.only != _negate(condition))
        return replace(table, parts=parts).read(self.spark).filter(condition)

    def narrowed(self, name: str, narrow: RowFilter) -> DataFrame:
        """Return ``narrow(self[name])`` for a key filter, without shuffling the excluded rows."""
        return self._settled(self._tables[name]).read(self.spark, narrow=narrow)

    def with_new_ids(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[ColumnOrName],
        column: str = "id",
    ) -> DataFrame:
        """Assign consecutive ids in ``order``, starting after the table's maximum id."""
        return number_rows(rows, order, column, after=self.last_id(name))

    def add_report(self, name: str, rows: DataFrame) -> None:
        part = self._start_write(f"reports/{name}", rows)
        self._reports[name] = StoredTable(column_types(rows), (part,))

    def extend_report(self, name: str, rows: DataFrame) -> None:
        report = self._reports[name]
        part = self._start_write(
            f"reports/{name}", conform_to_schema(rows, report.types)
        )
        self._reports[name] = replace(report, parts=(*report.parts, part))

    def report(self, name: str) -> DataFrame:
        return self._settled(self._reports[name]).read(self.spark)

    def refuse(self, reason: str) -> None:
        """Roll back all table changes, keeping the reports to explain the rejection."""
        self.refusal = reason
        self.starts_afresh = False
        self._tables = dict(self._before.stored)

    def finish(self) -> tuple[Snapshot, Snapshot]:
        """Wait for pending writes and return snapshots of the tables and the reports."""
        tables, reports = (
            Snapshot(
                self.spark,
                {name: self._settled(table) for name, table in stored.items()},
            )
            for stored in (self._tables, self._reports)
        )
        return tables, reports

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables.get(name) is self._before.stored.get(name):
            return self._before[name]
        return self._settled(self._tables[name]).read(self.spark)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def _add_part(
        self,
        name: str,
        rows: DataFrame,
        report: str | None = None,
        **write_options: str | None,
    ) -> None:
        table = self._tables.get(name) or StoredTable(column_types(rows))
        write_schema = column_types(rows) | dict(table.types) if report else table.types
        rows = conform_to_schema(rows, write_schema)
        if table.month_of:
            rows = rows.withColumn(MONTH_PARTITION_COLUMN, month_label(table.month_of))
            write_options["partition_by"] = MONTH_PARTITION_COLUMN
        part = self._start_write(name, rows, **write_options)
        self._tables[name] = replace(table, parts=(*table.parts, part))
        if report:
            self._reports[report] = StoredTable(write_schema, (part,))

    def _merge_small_parts(self, name: str) -> None:
        table = self._tables[name]
        small_parts = tuple(takewhile(_is_small, reversed(table.parts)))
        if len(small_parts) >= MAX_SMALL_PARTS:
            self._tables[name] = replace(table, parts=table.parts[: -len(small_parts)])
            self._add_part(
                name,
                StoredTable(table.types, small_parts)
                .read(self.spark)
                .hint("rebalance"),
            )

    def _start_write(
        self,
        subdir: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **metadata: str | None,
    ) -> Part:
        # Use a Hive-style partition directory so that one scan can read many partitioned writes.
        base_path = f"{self._root}/{subdir}"
        part = Part(
            f"{base_path}/write=w{uuid4().hex}",
            base_path=base_path if partition_by else None,
            by_month=partition_by == MONTH_PARTITION_COLUMN,
            **metadata,
        )
        write = inheritable_thread_target(self.spark)(_write_part)
        self._writes[part] = self._writers.submit(write, rows, part, partition_by)
        return part

    def _settled(self, table: StoredTable) -> StoredTable:
        """Wait for the table's pending writes and return it without the parts that were empty."""
        parts = (
            self._writes[p].result() if p in self._writes else p for p in table.parts
        )
        return replace(table, parts=tuple(part for part in parts if part))


def _negate(condition: str) -> str:
    return f"NOT ({condition})"


def _is_small(part: Part) -> bool:
    is_compactable = not part.supersedes and (part.by_month or not part.base_path)
    return is_compactable and part.rows is not None and part.rows < SMALL_PART_ROWS


def _write_part(rows: DataFrame, part: Part, partition_by: str | None) -> Part | None:
    metric_exprs = [
        "count(*) AS rows",
        *(["max(id) AS last_id"] if "id" in rows.columns else []),
    ]
    observation = Observation()
    observed_df = rows.observe(observation, *map(expr, metric_exprs))
    observed_df.write.parquet(part.path, partitionBy=partition_by)
    metrics = observation.get
    return replace(part, **metrics) if metrics["rows"] else None
