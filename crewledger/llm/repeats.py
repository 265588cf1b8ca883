"""Exact substring deduplication across documents, using many small suffix arrays.

A single suffix array over the corpus would be too large. Identical windows have identical anchors
(see ``stretches``), so the work can be partitioned by anchor without missing a match:

1. Count all anchors. An anchor that occurs in only one document cannot be part of a duplicate.
2. Send the bytes of the remaining stretches to their anchor's bucket, deduplicating excerpts per
   block. A hot anchor with thousands of contexts, such as at the edge of boilerplate, would skew
   its bucket, so its windows are routed individually by their own hash.
3. Build a suffix array over each bucket's excerpts to find each window's earliest document (see
   ``excerpts``). Hashes are only used for routing; every match is a byte comparison.
4. Send the duplicate spans back to their blocks and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from crewledger.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    to_list_column,
    list_sums,
    splitmix64,
    hash_multipliers,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    run_start_mask,
)
from crewledger.llm.blocks import DocumentBlocks, get_block_number
from crewledger.llm.corpus import read_table
from crewledger.llm.excerpts import EXCERPT_DTYPE, RepeatMatcher, unpack_spans
from crewledger.llm.routing import unpack_replies
from crewledger.llm.stretches import Stretches, find_stretches
from crewledger.llm.tally import PartitionedCounter
from crewledger.llm.tasks import Columns

MIN_REPEAT_BYTES = 50

# A key is an anchor followed by a few bits of its context. Collisions only add candidates.
_ANCHOR_BITS, _CONTEXT_BITS = 28, 12
_HOT_ANCHOR_CONTEXTS = 1 << (_CONTEXT_BITS - 1)
_ALONE, _SHARED, _CROWDED = range(3)

_EXCERPT_BATCH_SIZE = 1 << 18
_CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary,"
    " spans array<struct<start: long, length: long>>"
)


def remove_repeats(docs: DataFrame, min_length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the remaining bytes ``kept`` and
    the removed ``spans``, each a zero-based ``start`` and a ``length`` in bytes of the input.
    ``kept`` is binary because a span may split a multibyte character. Matches are computed on the
    original input and never cross document boundaries. Repeats within a substring's first document
    are retained. Shorter texts are unchanged, and null text is treated as empty. Rows are
    deduplicated by ``doc_id``, and rows with a null id are dropped. Other columns are not read,
    and an empty table returns no rows.
    """
    if min_length < 1:
        raise ValueError("the length must be at least 1")
    blocks = DocumentBlocks(docs)
    counter = PartitionedCounter(
        blocks.routes, _ANCHOR_BITS + _CONTEXT_BITS, derive=_classify_anchors
    )
    matcher = RepeatMatcher(
        blocks.routes, counter.bucket_shift - _CONTEXT_BITS, min_length
    )
    scanner = _RepeatScanner(counter, min_length)

    def build_requests(block: pa.Table, anchor_replies: pa.Table) -> Columns:
        return matcher.parcels(
            get_block_number(block), 1, scanner.excerpts(block, anchor_replies)
        )

    requests = blocks.visit_with(
        counter.totals(blocks, scanner.count_anchors),
        build_requests,
        RepeatMatcher.PARCELS,
    )
    spans = blocks.routes.ask(requests, matcher)
    return blocks.visit_with(spans, _remove_spans, _CLEANED_SCHEMA)


def repeat_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of what remains."""
    cleaned = remove_repeats(read_table(spark, source))
    return cleaned.withColumn("kept_sha256", sha2("kept", 256)).drop("kept", "spans")


@dataclass(frozen=True)
class _RepeatScanner:
    tally: PartitionedCounter
    length: int

    def count_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct keys and their document frequencies, capped at 2."""
        stretches, keys, key_index = self._keyed(block)
        representative_doc = np.empty(len(keys), np.int64)
        representative_doc[key_index] = stretches.text
        counts = np.ones(len(keys), np.int64)
        counts[key_index[representative_doc[key_index] != stretches.text]] = 2
        return keys, counts

    def _keyed(self, block: pa.Table) -> tuple[Stretches, np.ndarray, np.ndarray]:
        stretches = find_stretches(*flatten_bytes(block["text"]), self.length)
        anchor = self.tally.keys(stretches.anchor) >> _CONTEXT_BITS << _CONTEXT_BITS
        context = (stretches.context >> (64 - _CONTEXT_BITS)).view(np.int64)
        return stretches, *np.unique(anchor | context, return_inverse=True)

    def excerpts(
        self, block: pa.Table, anchor_replies: pa.Table
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield bounded batches of excerpts around the block's shared anchors, with their bytes."""
        data, _ = flatten_bytes(block["text"])
        stretches, _, key_index = self._keyed(block)
        anchor_class = unpack_replies(anchor_replies)[key_index]
        shared = np.flatnonzero(anchor_class != _ALONE)
        counts = np.where(anchor_class == _CROWDED, stretches.windows, 1)[shared]
        for batch_slice in iter_batch_slices(counts, _EXCERPT_BATCH_SIZE):
            stretch_index = np.repeat(shared[batch_slice], counts[batch_slice])
            start = concat_ranges(
                stretches.start[shared[batch_slice]], counts[batch_slice]
            )
            is_hot = anchor_class[stretch_index] == _CROWDED
            route_hash = stretches.anchor[stretch_index]
            windows = sliding_window_view(data, self.length)[start[is_hot]]
            route_hash[is_hot] = splitmix64(
                np.einsum("ij,j->i", windows, hash_multipliers(self.length))
            )

            excerpts = np.empty(len(stretch_index), EXCERPT_DTYPE)
            excerpts["route"], excerpts["start"] = (
                self.tally.keys(route_hash) >> _CONTEXT_BITS,
                start,
            )
            excerpts["size"] = (
                np.where(is_hot, 1, stretches.windows[stretch_index]) + self.length - 1
            )
            excerpts["doc_id"] = block["doc_id"].to_numpy()[
                stretches.text[stretch_index]
            ]
            yield excerpts, _extract_substrings(data, start, excerpts["size"])


def _classify_anchors(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Classify the anchor of each key in a bucket as unique, shared or hot."""
    run_starts = np.flatnonzero(run_start_mask(keys >> _CONTEXT_BITS))
    n_contexts = np.diff(run_starts, append=len(keys))
    anchor_class = np.where(np.add.reduceat(totals, run_starts) > 1, _SHARED, _ALONE)
    return np.repeat(
        np.where(n_contexts >= _HOT_ANCHOR_CONTEXTS, _CROWDED, anchor_class), n_contexts
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    max_size = sizes.max()
    rows = sliding_window_view(np.pad(data, (0, max_size)), max_size)[starts]
    return to_binary_column(
        rows[np.arange(max_size) < sizes[:, None]], lengths_to_offsets(sizes)
    )


def _merge_spans(
    spans: pa.Table, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document; return document indices, starts, stops."""
    starts, sizes = unpack_spans(spans)
    order = np.argsort(starts)
    starts, stops = starts[order], np.maximum.accumulate((starts + sizes)[order])
    doc_index = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = run_start_mask(doc_index)
    is_run_start[1:] |= starts[1:] > stops[:-1]
    return (
        doc_index[is_run_start],
        starts[is_run_start],
        stops[np.roll(is_run_start, -1)],
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> Columns:
    data, offsets = flatten_bytes(block["text"])
    doc_index, starts, stops = _merge_spans(spans, offsets)
    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_index], stops - starts], ["start", "length"]
    )
    n_spans = np.bincount(doc_index, minlength=len(block))
    n_bytes = np.diff(offsets)
    n_removed = list_sums(stops - starts, lengths_to_offsets(n_spans))
    return {
        "doc_id": block["doc_id"],
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "n_spans": n_spans,
        "kept": to_binary_column(
            data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
        ),
        "spans": to_list_column(removed_spans, lengths_to_offsets(n_spans)),
    }
