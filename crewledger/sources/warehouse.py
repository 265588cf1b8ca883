"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, but a raise must update ``employees`` and ``salary_history``
atomically and must never be applied twice. Changed rows are therefore written to new directories,
then committed by a small versioned manifest listing each table's directories and the steps that
have run. A job that fails before writing its manifest leaves the tables unchanged.

A warehouse supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import SparkSession

from crewledger.schema import STORED_TABLES, TableSchema
from crewledger.sources.draft import Draft
from crewledger.sources.files import SharedPath
from crewledger.sources.scratch import scratch_path
from crewledger.sources.snapshot import Snapshot, StoredTable, Tables

logger = logging.getLogger(__name__)

# Job input: a directory of <table>.parquet files, a warehouse path, or DataFrames by table name.
Source = str | Tables

_MANIFESTS = "_manifests"
_PARALLEL_WRITES = 8


class StepRefused(Exception):
    """Raised when a required step was rejected because it violated a constraint."""


@dataclass(frozen=True)
class StepResult:
    """A named step's outcome, the warehouse version it committed and the reports it produced."""

    step: str
    version: int
    refusal: str | None
    reports: Snapshot

    @property
    def applied(self) -> bool:
        return self.refusal is None

    def require_applied(self) -> StepResult:
        if not self.applied:
            raise StepRefused(f"{self.step}: {self.refusal}")
        return self


class Warehouse:
    """The tables under ``root`` at the latest version, or at an earlier one for time travel reads.

    If ``root`` is None, a new warehouse is created in scratch storage, which suits dry runs.
    """

    def __init__(
        self, spark: SparkSession, root: str | None, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(SharedPath(spark, root or scratch_path(spark, "warehouse")))
        self.version = self._latest_version() if version is None else version
        self._manifest = {"tables": {}, "steps": {}, "batches": {}}
        if self.version:
            self._manifest = json.loads(self._manifest_path(self.version).read_text())
        self.tables = Snapshot.from_json(spark, self._manifest["tables"])

    @property
    def steps(self) -> list[str]:
        """The step names, ordered by when they last ran."""
        entries = self._manifest["steps"]
        return sorted(entries, key=lambda step: entries[step]["version"])

    def outcome(self, step: str) -> StepResult | None:
        entry = self._manifest["steps"].get(step)
        if entry is None:
            return None
        reports = Snapshot.from_json(self.spark, entry["reports"])
        return StepResult(step, entry["version"], entry["refusal"], reports)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft and commit it if the block exits without an exception."""
        with self._draft() as draft:
            yield draft
        self._publish(draft.finish()[0])

    def run(self, step: str, change_fn: Callable[[Draft], object]) -> StepResult:
        """Apply and commit a change, recording its outcome under the name ``step``."""
        with self._draft() as draft:
            change_fn(draft)
        tables, reports = draft.finish()
        version = self.version + 1
        entry = {
            "version": version,
            "refusal": draft.refusal,
            "reports": reports.to_json(),
        }
        previous_steps = {} if draft.starts_afresh else self._manifest["steps"]
        self._publish(tables, steps={**previous_steps, step: entry})
        if draft.refusal:
            logger.warning("%r was refused: %s", step, draft.refusal)
        return StepResult(step, version, draft.refusal, reports)

    def run_once(
        self,
        step: str,
        change_fn: Callable[[Draft], object],
        retry_refused: bool = True,
    ) -> StepResult:
        """Run a step idempotently. A rejected step is rerun only if ``retry_refused`` is set."""
        previous_result = self.outcome(step)
        if previous_result and (previous_result.applied or not retry_refused):
            logger.info("skipping %r, which has already run", step)
            return previous_result
        return self.run(step, change_fn)

    def run_batch(
        self, stream: str, batch_id: int, change_fn: Callable[[Draft], object]
    ) -> None:
        """Apply and commit a micro-batch's change, skipping batches that are already committed."""
        if batch_id <= self._manifest["batches"].get(stream, -1):
            return
        with self._draft() as draft:
            change_fn(draft)
        self._publish(
            draft.finish()[0], batches={**self._manifest["batches"], stream: batch_id}
        )

    @contextmanager
    def _draft(self) -> Iterator[Draft]:
        with ThreadPoolExecutor(_PARALLEL_WRITES) as write_pool:
            yield Draft(self.root, self.tables, write_pool)

    def _publish(self, tables: Snapshot, **progress: dict) -> None:
        manifest = {**self._manifest, **progress, "tables": tables.to_json()}
        self._manifest_path(self.version + 1).create_text(json.dumps(manifest))
        self.version += 1
        self._manifest = manifest
        self.tables = tables

    def _manifest_path(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{_MANIFESTS}/{version:010d}.json")

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        latest, stride = 0, 1
        while stride:
            if self._manifest_path(latest + stride).exists():
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


def step_name(action: str, parameters: object) -> str:
    """Build a deterministic step name from the action and a hash of its parameters."""
    return f"{action} [{sha256(repr(parameters).encode()).hexdigest()[:12]}]"


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a consistent snapshot of the source's tables."""
    if isinstance(source, Mapping):
        return source
    if SharedPath(spark, f"{source}/{_MANIFESTS}").exists():
        return Warehouse(spark, source).tables
    return Snapshot.of_delivery(spark, source)


def open_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None,
    empty: Sequence[TableSchema] = (),
) -> Warehouse:
    """Open the warehouse at ``target`` for writing.

    A new warehouse is initialized from the stored tables of ``source``, except that those in
    ``empty`` start with no rows. File-backed tables are referenced rather than copied, so
    appending a few payments does not rewrite the payroll. Files added to the source later are
    ignored, and the source is never modified.
    """
    warehouse = Warehouse(spark, target)
    if warehouse.version:
        return warehouse

    tables = open_tables(spark, source)
    names = [
        table.name
        for table in STORED_TABLES
        if table.name in tables and table not in empty
    ]
    empty_tables = {
        table.name: StoredTable(table.types, month_of=table.month_of) for table in empty
    }
    if isinstance(tables, Snapshot):
        warehouse.tables = Snapshot(
            spark, empty_tables | tables.pinned(names, warehouse.root).stored
        )
        return warehouse

    warehouse.tables = Snapshot(spark, empty_tables)
    with warehouse.change() as draft:
        for name in names:
            draft.replace(name, tables[name])
    return warehouse
