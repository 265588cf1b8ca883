from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from crewledger import StepRefused, Warehouse, open_tables
from crewledger.sources import draft as drafts
from crewledger.sources.scratch import scratch_path
from crewledger.sources.warehouse import open_warehouse
from tests.records import employee
from tests.results import rows


def make_range_df(spark, first_id, last_id, tag="old"):
    return spark.range(first_id, last_id + 1, numPartitions=1).withColumn(
        "tag", lit(tag)
    )


@pytest.fixture
def warehouse(spark, target):
    seeded_warehouse = Warehouse(spark, target)
    with seeded_warehouse.change() as draft:
        draft.append("a", make_range_df(spark, 1, 2))
    return seeded_warehouse


def test_change_is_not_visible_until_committed(spark, warehouse, target):
    with warehouse.change() as draft:
        draft.append("a", make_range_df(spark, 3, 3))
        assert rows(draft["a"], "id") == [1, 2, 3]
        assert rows(open_tables(spark, target)["a"], "id") == [1, 2]
    assert rows(open_tables(spark, target)["a"], "id") == [1, 2, 3]
    assert rows(Warehouse(spark, target, version=1).tables["a"], "id") == [1, 2]


def test_failed_write_commits_no_tables(spark, warehouse, target):
    with pytest.raises(Exception, match="disk on fire"), warehouse.change() as draft:
        draft.replace("a", make_range_df(spark, 7, 9))
        draft.append(
            "b", make_range_df(spark, 1, 1).filter(raise_error("disk on fire").isNull())
        )
    tables = open_tables(spark, target)
    assert list(tables) == ["a"]
    assert rows(tables["a"], "id") == [1, 2]


def test_step_runs_once_across_sessions(spark, warehouse, target):
    for _ in range(2):
        Warehouse(spark, target).run_once(
            "add", lambda d: d.append("a", make_range_df(spark, 3, 3))
        )
    assert rows(open_tables(spark, target)["a"], "id") == [1, 2, 3]


def test_refused_step_persists_only_reports_and_can_be_retried(spark, warehouse):
    def append_and_refuse(draft):
        draft.append(
            "a",
            make_range_df(spark, 3, 3).withColumn("why", lit("odd")),
            report="tried",
        )
        draft.refuse("no")

    def append_row(draft):
        draft.append("a", make_range_df(spark, 4, 4))

    outcome = warehouse.run_once("add", append_and_refuse)
    assert rows(outcome.reports["tried"], "id", "why") == [(3, "odd")]
    with pytest.raises(StepRefused, match="add: no"):
        outcome.require_applied()
    assert not warehouse.run_once("add", append_row, retry_refused=False).applied
    assert warehouse.run_once("add", append_row).applied
    assert rows(warehouse.tables["a"], "id") == [1, 2, 4]


def test_steps_are_ordered_by_last_run(warehouse):
    for step in ("first", "second", "first"):
        warehouse.run(step, lambda draft: None)
    assert warehouse.steps == ["second", "first"]


def test_replayed_batch_is_skipped(spark, warehouse):
    for batch_id in (0, 1, 1):
        warehouse.run_batch(
            "feed", batch_id, lambda d: d.append("b", make_range_df(spark, 1, 1))
        )
    assert warehouse.tables["b"].count() == 2


def test_stale_writer_cannot_commit(spark, warehouse, target):
    Warehouse(spark, target).run("first", lambda draft: None)
    with pytest.raises(FileExistsError):
        warehouse.run("second", lambda draft: None)


def test_warehouse_opens_at_latest_version(spark, warehouse, target):
    for expected in range(2, 20):
        warehouse.run("nothing", lambda draft: None)
        assert Warehouse(spark, target).version == expected


def test_upserts_replace_existing_rows_and_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(drafts, "MAX_UPSERT_PARTS", 2)
    with warehouse.change() as draft:
        draft.upsert("a", make_range_df(spark, 2, 3, "x"), "id")
        draft.append("a", make_range_df(spark, 4, 4, "y"))
        draft.upsert("a", make_range_df(spark, 3, 4, "z"), "id")
    assert rows(warehouse.tables["a"]) == [(1, "old"), (2, "x"), (3, "z"), (4, "z")]

    with warehouse.change() as draft:
        draft.upsert("a", make_range_df(spark, 1, 1, "w"), "id")
    assert rows(warehouse.tables["a"]) == [(1, "w"), (2, "x"), (3, "z"), (4, "z")]
    assert len(warehouse.tables.stored["a"].parts) == 1


def test_compaction_merges_small_parts_and_skips_large_parts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(drafts, "MAX_SMALL_PARTS", 3)
    monkeypatch.setattr(drafts, "SMALL_PART_ROWS", 2)
    for row_id in range(3, 8):
        with warehouse.change() as draft:
            draft.append("a", make_range_df(spark, row_id, row_id))
    assert rows(warehouse.tables["a"], "id") == list(range(1, 8))
    assert [part.rows for part in warehouse.tables.stored["a"].parts] == [2, 3, 1, 1]


def test_added_column_is_null_in_existing_rows(spark, warehouse):
    with warehouse.change() as draft:
        draft.add_column("a", "size", "int")
        draft.append("a", make_range_df(spark, 3, 3).withColumn("size", lit(9)))
        with pytest.raises(ValueError, match="exists as int"):
            draft.add_column("a", "size", "date")
    assert rows(warehouse.tables["a"], "id", "size") == [(1, None), (2, None), (3, 9)]


def test_last_id_tracks_source_and_appended_rows_and_resets_when_table_is_recreated(
    spark, company, target
):
    with open_warehouse(
        spark, company(employees=[employee(-4)]), target
    ).change() as draft:
        assert (draft.last_id("employees"), draft.last_id("payroll")) == (-4, 0)
        draft.append("employees", make_range_df(spark, 8, 9))
        assert draft.last_id("employees") == 9
        draft.create("employees", {"id": "bigint"})
        assert draft.last_id("employees") == 0


def test_source_files_are_not_modified(spark, company, target):
    source = company(employees=[employee(1)])
    before = {path: path.read_bytes() for path in Path(source).iterdir()}
    with open_warehouse(spark, source, target).change() as draft:
        draft.append("employees", make_range_df(spark, 2, 2))
    assert rows(open_tables(spark, target)["employees"], "id") == [1, 2]
    assert {path: path.read_bytes() for path in Path(source).iterdir()} == before


def test_warehouse_can_be_initialized_from_dataframes(spark, company, target):
    source_dfs = {
        "employees": open_tables(spark, company(employees=[employee(1)]))["employees"]
    }
    assert rows(
        open_warehouse(spark, source_dfs, target).tables["employees"], "id"
    ) == [1]


def test_open_tables_raises_for_directory_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no workforce tables"):
        open_tables(spark, str(tmp_path))


def stub_session(master, **settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "x").startswith("hdfs:///shared/app/x-")


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    assert Path(scratch_path(stub_session("local[2]"), "x")).parents[1].is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(stub_session("yarn"), "x")
