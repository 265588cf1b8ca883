"""Tests for rendezvous hashing: shard balance, stability under resharding and slot assignment."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from crewledger.llm.sharding import (
    assign_shards,
    shard_manifest,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    make_documents_df,
    random_text,
    collect_sorted_tuples,
)


def collect_shard_ids(spark, weights: list[float]) -> list[int]:
    return [
        shard
        for _, shard in collect_sorted_tuples(
            spark.range(20_000).select("id", shard_for_key("id", weights))
        )
    ]


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(collect_shard_ids(spark, [1, 2, 0, 5]))
    assert counts == pytest.approx({0: 2500, 1: 5000, 3: 12_500}, rel=0.06)


def test_resharding_minimizes_data_movement(spark):
    original_shards = collect_shard_ids(spark, [1, 1, 1, 1])
    target_shards = [
        new
        for old, new in zip(original_shards, collect_shard_ids(spark, [1, 1, 1, 1, 1]))
        if old != new
    ]
    assert Counter(target_shards) == pytest.approx({4: 4000}, rel=0.06)
    assert {
        new
        for old, new in zip(original_shards, collect_shard_ids(spark, [1, 3, 1, 1]))
        if old != new
    } == {1}
    assert {
        old
        for old, new in zip(original_shards, collect_shard_ids(spark, [1, 1, 0, 1]))
        if old != new
    } == {2}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key("id", weights)


def test_assign_shards_gives_duplicates_unique_slots_and_preserves_columns(spread):
    docs_df = make_documents_df(
        spread, [*((i % 60, "x") for i in range(100)), (None, "y")]
    )
    sharded_df = assign_shards(docs_df.withColumnRenamed("block", "shard"), [1, 1, 1])
    assert sharded_df.columns == [*docs_df.drop("block").columns, "shard", "slot"]
    assert len(collect_sorted_tuples(sharded_df, "slot")) == 100
    assert len(set(collect_sorted_tuples(sharded_df, "doc_id", "shard"))) == 60
    assert_contiguous_slots(collect_sorted_tuples(sharded_df, "shard", "slot"))


def test_written_shards_are_in_slot_order(spread, tmp_path):
    docs_df = make_documents_df(spread, [(doc_id, "x") for doc_id in range(200)])
    write_shards(docs_df, str(tmp_path / "shards"), [1, 2])
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assignments = collect_sorted_tuples(
        assign_shards(docs_df, [1, 2]), "shard", "slot", "doc_id"
    )
    assert written_ids == [doc_id for _, _, doc_id in assignments]


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS * 30, random_text(0, 50_000)]], ids=len
)
def test_manifest_describes_every_document(spark, tmp_path, texts):
    pq.write_table(to_arrow_table(enumerate(texts)), tmp_path / "documents.parquet")
    manifest_df = shard_manifest(spark, str(tmp_path))
    encoded = enumerate((text or "").encode() for text in texts)
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert (
        collect_sorted_tuples(manifest_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assert all(
        new_shard in (shard, 40)
        for shard, new_shard in collect_sorted_tuples(
            manifest_df, "shard", "grown_shard"
        )
    )
    assert_contiguous_slots(collect_sorted_tuples(manifest_df, "shard", "slot"))
