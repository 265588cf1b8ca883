"""Update employees and salary history from a change stream with late or duplicate events."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crewledger.history import replay
from crewledger.history.upkeep import PROCESSED_CHANGES_TABLE
from crewledger.history.versions import (
    TRACKED_COLUMNS,
    get_closed_versions,
    merge_new_versions,
)
from crewledger.operators.joins import deduplicate_feed, union_all
from crewledger.operators.numbering import number_rows
from crewledger.operators.updates import update_from
from crewledger.schema import EMPLOYEE_CHANGES, EMPLOYEES
from crewledger.sources.draft import Draft
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import schema_ddl
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.runner import MicroBatch, start_merge_stream

_TARGET_TABLES = ("employees", "salary_history")
# Clones of the target tables: the stream's baseline, and the state after its last batch.
_FOUND = "change_stream_found_{}"
_LEFT = "change_stream_left_{}"
# Changes that are in effect or could still take effect. Their id is the version ID.
_CANDIDATES = "change_stream_contenders"
_CANDIDATE_TYPES = EMPLOYEE_CHANGES.types | {
    "change_id": "bigint",
    "date_from": "date",
    "stored": f"struct<{schema_ddl({name: EMPLOYEES.types[name] for name in TRACKED_COLUMNS})}>",
}


def maintain_salary_history(
    changes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``employees`` and ``salary_history`` as if all changes had arrived in order.

    Follows the rules in ``history.replay``. Each batch recomputes versions and values for only the
    affected employees, so late changes can correct them. A change's version ID is stable.
    ``judged_changes`` records each change once, with a ``reason`` if it was rejected.

    Other jobs may modify the two tables while the stream is stopped. Their result becomes the new
    baseline: the stream resumes from it, and later changes no longer correct earlier ones.
    """

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch = MicroBatch(batch_df)
        if not batch.size:
            return
        with following_other_jobs(draft):
            employees_df = batch.touched(draft, "employees", "id")
            draft.upsert("employees", merge_changes(draft, batch, employees_df), "id")

    return start_merge_stream(
        warehouse, "salary_history", changes, prepare_changes, merge_batch, interval
    )


def prepare_changes(draft: Draft) -> None:
    """Create the column and table that ``merge_changes`` populates, if they do not exist."""
    draft.add_column("salary_history", "change_id", "bigint")
    if PROCESSED_CHANGES_TABLE not in draft:
        draft.create(
            PROCESSED_CHANGES_TABLE, EMPLOYEE_CHANGES.types | {"reason": "string"}
        )


@contextmanager
def following_other_jobs(draft: Draft) -> Iterator[None]:
    """Wrap a batch, resetting the baseline if the target tables changed since the last batch."""
    if not all(draft.is_clone(_LEFT.format(name), name) for name in _TARGET_TABLES):
        draft.create(_CANDIDATES, _CANDIDATE_TYPES)
        for name in _TARGET_TABLES:
            draft.clone(_FOUND.format(name), name)
    yield
    for name in _TARGET_TABLES:
        draft.clone(_LEFT.format(name), name)


def merge_changes(
    draft: Draft, batch: MicroBatch, employees_df: DataFrame
) -> DataFrame:
    """Merge a batch of changes into the history and return ``employees_df`` with updated values.

    ``employees_df`` must include the current row of every employee affected by the batch. The
    caller writes the result. Both the call and the write must run inside ``following_other_jobs``.
    """
    if not batch.size:
        return employees_df
    base_employees_table, base_history_table = map(_FOUND.format, _TARGET_TABLES)
    base_employees_df = batch.touched(draft, base_employees_table, "id").select(
        "id", *replay.ASSIGNABLE_COLUMNS
    )
    baseline = {
        "employees": materialize(base_employees_df),
        "salary_history": materialize(
            batch.touched(draft, base_history_table, "employee_id")
        ),
    }
    reference_tables = {
        "positions": draft["positions"],
        "employees": batch.touched(draft, base_employees_table, "id", key="manager_id"),
    }
    # The stream's state tables grow with every batch, so scan each one only once.
    processed_df = batch.touched(draft, PROCESSED_CHANGES_TABLE, "id", key="id")
    new_changes_df = materialize(
        deduplicate_feed(batch.rows, processed_df).select(*EMPLOYEE_CHANGES.columns)
    )
    prior_candidates_df = batch.touched(draft, _CANDIDATES, "employee_id")
    if draft.row_count(_CANDIDATES):
        prior_candidates_df = materialize(prior_candidates_df)

    # Reserve a version ID for each change, in case it ever produces a version.
    validated_df = number_rows(
        replay.validate_changes(
            new_changes_df, replay.get_initial_state(baseline), reference_tables
        ),
        ["changed_at", "id"],
        "version_id",
        after=draft.last_id(_CANDIDATES) or max(draft.last_id(base_history_table), 0),
    )
    candidates_df = union_all(
        [
            replay.select_candidate_changes(validated_df),
            replay.get_latest_manager_changes(validated_df),
        ]
    )
    candidates_df = candidates_df.withColumnsRenamed(
        {"id": "change_id", "version_id": "id"}
    )
    draft.append(_CANDIDATES, candidates_df)

    prior_candidates_df = prior_candidates_df.withColumnsRenamed(
        {"id": "version_id", "change_id": "id"}
    )
    changes = union_all([validated_df, prior_candidates_df])
    versions_df = materialize(
        replay.build_accepted_versions(changes).withColumnRenamed("version_id", "id")
    )
    recent_versions_df = merge_new_versions(
        baseline["salary_history"], versions_df, versions_df.filter("is_first")
    )
    history_df = union_all(
        [get_closed_versions(baseline["salary_history"]), recent_versions_df]
    )
    final_values_df = replay.with_final_values(
        baseline["employees"], changes, versions_df
    )
    draft.upsert(
        PROCESSED_CHANGES_TABLE,
        replay.with_rejection_reason(changes, versions_df),
        "id",
    )
    draft.upsert("salary_history", history_df, "employee_id")
    return update_from(
        employees_df, final_values_df.select("id", *replay.ASSIGNABLE_COLUMNS), "id"
    )
