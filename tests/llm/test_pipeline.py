"""Test the corpus pipeline end to end, along with the helpers its stages share."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, lit, spark_partition_id

from corpus_pipeline import STAGES, run
from crewledger.llm.cli import main
from crewledger.llm.corpus import with_group_totals, exclude_documents
from crewledger.llm.repeats import remove_repeats
from crewledger.llm.workspace import Workspace
from crewledger.sources.files import SharedPath
from crewledger.sources.scratch import materialize
from tests.llm.corpora import (
    to_arrow_table,
    make_documents_df,
    random_text,
    collect_sorted_tuples,
)

BENCHMARK_ITEM = random_text(900, 25)
CLEAN_DOCS = [(seed, random_text(seed, 60 + 5 * seed)) for seed in range(30)] + [
    (30, random_text(30, 20_000))
]
LOW_QUALITY_DOCS = [(seed, "SPAM!! " * seed) for seed in range(100, 130)] + [
    (130, None),
    (131, ""),
]
EXACT_DUPLICATES = [(200, CLEAN_DOCS[0][1].replace(" ", "\n", 1)), CLEAN_DOCS[1]]
NEAR_DUPLICATE = (300, CLEAN_DOCS[9][1] + " walso")
CONTAMINATED_DOC = (400, f"{random_text(400, 80)} {BENCHMARK_ITEM}")


def write_corpus(corpus_dir, rows) -> str:
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)}
        for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    pq.write_table(to_arrow_table(rows), corpus_dir / "documents.parquet")
    pq.write_table(
        to_arrow_table([(0, BENCHMARK_ITEM)], "item_id"),
        corpus_dir / "benchmark.parquet",
    )
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    remaining_by_stage = [
        [*EXACT_DUPLICATES, NEAR_DUPLICATE, CONTAMINATED_DOC],
        [NEAR_DUPLICATE, CONTAMINATED_DOC],
        [CONTAMINATED_DOC],
        [],
    ]
    source_dir = write_corpus(tmp_path, [])
    docs_df = input_df = make_documents_df(
        spark,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *remaining_by_stage[0], (None, "nameless")],
    )
    for (_, stage), remaining_rows in zip(STAGES, remaining_by_stage):
        docs_df = materialize(stage(spark, docs_df, source_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_tuples(docs_df, "doc_id", "text") == sorted(
            CLEAN_DOCS + remaining_rows
        )
    pieces_df = STAGES[-1][1](spark, docs_df, source_dir)
    assert collect_sorted_tuples(pieces_df.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in CLEAN_DOCS
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *EXACT_DUPLICATES,
            NEAR_DUPLICATE,
            CONTAMINATED_DOC,
        ],
    ],
    ids=len,
)
def test_pipeline_packs_only_clean_documents(spark, tmp_path, rows):
    pieces_df = run(spark, write_corpus(tmp_path, rows))
    assert set(collect_sorted_tuples(pieces_df, "doc_id")) == {
        (doc_id,) for doc_id, _ in rows if doc_id < 100
    }


def test_cli_writes_output(spark, tmp_path):
    source_dir = write_corpus(tmp_path, [CLEAN_DOCS[0], CONTAMINATED_DOC])
    output_dir = str(tmp_path / "found")
    main(["contamination", "--source", source_dir, "--output", output_dir])
    assert collect_sorted_tuples(spark.read.parquet(output_dir)) == [(400, 0, 0, 25)]


def test_excluded_ids_are_broadcast_only_within_threshold(spread):
    docs_df = make_documents_df(spread, [(doc_id, "x") for doc_id in range(6)])
    for threshold, expect_broadcast in ((4, True), (3, False)):
        filtered_df = exclude_documents(
            docs_df, docs_df.filter("doc_id < 4"), threshold
        )
        assert (
            "BroadcastHashJoin" in filtered_df._jdf.queryExecution().toString()
        ) == expect_broadcast
        assert collect_sorted_tuples(filtered_df, "doc_id") == [(4,), (5,)]


def test_group_totals_distribute_hot_key_across_partitions(spread):
    skewed_df = spread.range(3000).withColumn("key", lit(1))
    totals_df = with_group_totals(skewed_df, ["key"], "id", size=count("*"))
    partition_counts = collect_sorted_tuples(
        totals_df.groupBy(spark_partition_id(), "size").count(), "size", "count"
    )
    assert {size for size, _ in partition_counts} == {3000} and len(
        partition_counts
    ) > 1


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        workspace_df = workspace.table(spark.range(3))
        external_df, (workspace_file, *_) = (
            materialize(workspace_df),
            workspace_df.inputFiles(),
        )
    assert not SharedPath(spark, workspace_file).exists()
    assert external_df.count() == 3


def test_task_retries_do_not_change_results(spread):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure of a first attempt")

    docs_df = make_documents_df(
        spread, [(seed, random_text(seed % 40, 100 + seed)) for seed in range(100)]
    )
    retried_df = remove_repeats(
        docs_df.select("doc_id", "text").mapInArrow(fail_once, docs_df.schema[:2])
    )
    assert collect_sorted_tuples(
        retried_df.mapInArrow(fail_once, retried_df.schema)
    ) == collect_sorted_tuples(remove_repeats(docs_df))
