"""Benchmark decontamination: find documents with an exact or fuzzy match of a test item."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from crewledger.llm.arrays import to_contiguous_array
from crewledger.llm.cgk import ItemIndex
from crewledger.llm.corpus import read_table, select_texts, exclude_documents
from crewledger.llm.tasks import Columns, map_batches
from crewledger.operators.joins import union_all

EDIT_SHARE = 0.2
RECALL = 0.99
# Indexing this much benchmark text takes tens of MB of memory.
BENCHMARK_SLICE_BYTES = 4 << 20

_ITEM_BYTES = 128
_MATCHES_SCHEMA = "doc_id long, item_id long, edit_distance long, item_words long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    recall: float = RECALL,
    slice_bytes: int = BENCHMARK_SLICE_BYTES,
) -> DataFrame:
    """Match each row of ``docs`` to the ``benchmark`` items (``item_id``, ``text``) it contains.

    Returns ``doc_id``, ``item_id``, the minimum ``edit_distance`` in words, and ``item_words``.
    Case, punctuation and whitespace are ignored, and up to ``edit_share`` of an item's words may
    be inserted, deleted or replaced. Every match is verified, and unedited items are always found.
    Items with the maximum allowed edits are found with a probability of about ``recall``.

    Items without words never match, and duplicate benchmark rows count once. Distinct items with
    the same text are matched separately, as are rows that share a ``doc_id``.

    The documents are never shuffled. The benchmark is measured and indexed in slices of about
    ``slice_bytes``; each slice is broadcast and costs one scan of the documents.
    """
    if not (0 <= edit_share < 1 and 0 < recall <= 1):
        raise ValueError("edit_share must be in [0, 1) and recall in (0, 1]")
    items = (
        benchmark.selectExpr("bigint(item_id)", "string(text)")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    num_slices = total_bytes // slice_bytes + 1

    def match_slice(slice_id: int) -> DataFrame:
        slice_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_slices) == slice_id
        ).toArrow()
        slice_items = slice_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        index = ItemIndex(to_contiguous_array(slice_items["text"]), edit_share, recall)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            (to_contiguous_array(slice_items["item_id"]), index)
        )
        return map_batches(
            select_texts(docs), partial(_search_batch, broadcast_index), _MATCHES_SCHEMA
        )

    return union_all(map(match_slice, range(num_slices)))


def _search_batch(
    shared: Broadcast[tuple[pa.Array, ItemIndex]], batch: pa.RecordBatch
) -> Columns:
    item_ids, index = shared.value
    text_indices, item_indices, distances, word_counts = index.search(batch["text"])
    return {
        "doc_id": batch["doc_id"].take(text_indices),
        "item_id": item_ids.take(item_indices),
        "edit_distance": distances,
        "item_words": word_counts,
    }


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE
) -> DataFrame:
    """Drop all rows of any ``doc_id`` that contains a benchmark item; other rows are unchanged."""
    return exclude_documents(docs, find_contamination(docs, benchmark, edit_share))


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report contaminated documents, with one row for each benchmark item found in them."""
    return find_contamination(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )
