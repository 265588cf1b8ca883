"""Find duplicate spans in short document excerpts, using suffix arrays partitioned by routing key.

Each excerpt has a routing key (``route``), a hash shared by all excerpts with a window in common,
and the ``start`` and ``size`` of its bytes in the sender's buffer. The reply is the span, in the
sender's offsets, covered by the excerpt's windows that also occur in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from crewledger.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    iter_batch_slices,
    concat_ranges,
    run_start_mask,
    iter_runs,
)
from crewledger.llm.routing import BucketRouter, pack_integers, unpack_replies
from crewledger.llm.suffix_array import build_suffix_array
from crewledger.llm.tasks import Columns

EXCERPT_DTYPE = np.dtype(
    [("route", "<i8"), ("size", "<i4"), ("start", "<i4"), ("doc_id", "<i8")]
)

_SUFFIX_ARRAY_BYTES = 1 << 19


@dataclass(frozen=True)
class RepeatMatcher:
    """Finds repeated windows of ``length`` bytes. A routing key maps to bucket ``route >> shift``."""

    routes: BucketRouter
    shift: int
    length: int

    PARCELS = "sender int, receiver int, excerpts binary, bytes binary, spans binary"

    def parcels(
        self, sender: int, hop: int, batches: Iterable[tuple[np.ndarray, pa.Array]]
    ) -> Columns:
        """Build per-receiver messages from batches of excerpts and their bytes.

        Among identical excerpts, only the earliest document's is forwarded. The others are already
        known to be full duplicates, so their spans make the round trip in a separate message.
        """
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = []
        for excerpts, strings in batches:
            codes, first_doc_ids = _find_first_documents(
                strings.dictionary_encode(), excerpts["doc_id"]
            )
            is_duplicate = excerpts["doc_id"] > first_doc_ids[codes]
            duplicates = excerpts[is_duplicate]
            rows.append(
                (sender, b"", b"", _pack_spans(duplicates["start"], duplicates["size"]))
            )

            receivers = self.routes.receivers(
                sender, excerpts["route"] >> self.shift, hop
            )
            send_indices = np.flatnonzero(~is_duplicate)
            send_indices = send_indices[
                np.argsort(receivers[send_indices], kind="stable")
            ]
            excerpts, (data, offsets) = excerpts[send_indices], flatten_bytes(
                strings.take(send_indices)
            )
            for receiver, run in iter_runs(receivers[send_indices]):
                payload = data[offsets[run.start] : offsets[run.stop]]
                rows.append(
                    (
                        receiver,
                        compress(excerpts[run].tobytes()),
                        compress(payload),
                        None,
                    )
                )
        column_names = ("receiver", "excerpts", "bytes", "spans")
        columns = {
            name: [row[index] for row in rows]
            for index, name in enumerate(column_names)
        }
        return {"sender": [sender] * len(rows), **columns}

    def forward(self, messages: pa.Table, hop: int) -> Columns:
        """Forward the excerpts that a relay received, with the relay as their sender."""
        received = _ReceivedExcerpts(messages)
        excerpts = received.excerpts.copy()
        excerpts["start"] = received.offsets[:-1]
        return self.parcels(
            messages["receiver"][0].as_py(), hop, [(excerpts, received.strings)]
        )

    def relay(self, messages: pa.Table, replies: pa.Table) -> list[bytes]:
        """Translate the spans returned to a relay into its original senders' offsets."""
        received, (starts, sizes) = _ReceivedExcerpts(messages), unpack_spans(replies)
        excerpt_idx = np.searchsorted(received.offsets, starts, "right") - 1
        received.repeats[:, excerpt_idx] = starts - received.offsets[excerpt_idx], sizes
        return received.answers()

    def answer(self, messages: pa.Table) -> list[bytes]:
        """Find repeated spans in a bucket's excerpts, processing routing keys in bounded batches."""
        received = _ReceivedExcerpts(messages)
        for indices in _iter_multi_document_batches(received.excerpts):
            strings = received.strings.take(indices)
            doc_ids = received.excerpts["doc_id"][indices]
            received.repeats[:, indices] = self._repeated_parts(strings, doc_ids)
        return received.answers()

    def _repeated_parts(
        self, strings: pa.Array, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and size of each excerpt's span of windows seen in earlier documents."""
        encoded = strings.dictionary_encode()
        codes, first_doc_ids = _find_first_documents(encoded, doc_ids)
        data, offsets = flatten_bytes(encoded.dictionary)

        # Identical windows are adjacent in the suffix array.
        string_idx = list_parent_indices(offsets)
        suffixes = build_suffix_array(data, offsets)
        windows = suffixes[suffixes + self.length <= offsets[1:][string_idx[suffixes]]]
        window_bytes = (
            sliding_window_view(data, self.length)[windows]
            .view(f"S{self.length}")
            .ravel()
        )
        run_starts = np.flatnonzero(run_start_mask(window_bytes))
        first_doc_by_run = np.minimum.reduceat(
            first_doc_ids[string_idx[windows]], run_starts
        )
        first_doc_by_position = np.empty(len(data), np.int64)
        first_doc_by_position[windows] = np.repeat(
            first_doc_by_run, np.diff(run_starts, append=len(windows))
        )

        # All windows of an excerpt overlap, so the repeated ones form a single contiguous span.
        window_counts = np.diff(offsets)[codes] - self.length + 1
        positions = concat_ranges(offsets[codes], window_counts)
        starts = lengths_to_offsets(window_counts)[:-1]
        is_repeated = first_doc_by_position[positions] < np.repeat(
            doc_ids, window_counts
        )
        span_starts = np.minimum.reduceat(
            np.where(is_repeated, positions, len(data)), starts
        )
        span_stops = np.maximum.reduceat(
            np.where(is_repeated, positions + self.length, 0), starts
        )
        return span_starts - offsets[codes], np.maximum(span_stops - span_starts, 0)


def unpack_spans(replies: pa.Table) -> np.ndarray:
    """Decode the replies to a sender into span starts and sizes."""
    return unpack_replies(replies).reshape(-1, 2).T


class _ReceivedExcerpts:
    """Excerpts decoded from messages. ``repeats`` holds each one's repeated span (offset, size)."""

    def __init__(self, messages: pa.Table):
        decompress = zstandard.ZstdDecompressor().decompress
        headers, bodies = (
            [
                decompress(compressed) if compressed else b""
                for compressed in messages[name].to_pylist()
            ]
            for name in ("excerpts", "bytes")
        )
        self.excerpts = np.frombuffer(b"".join(headers), EXCERPT_DTYPE)
        self.offsets = lengths_to_offsets(self.excerpts["size"])
        self.strings = to_binary_column(
            np.frombuffer(b"".join(bodies), np.uint8), self.offsets
        )
        self.repeats = np.zeros((2, len(self.excerpts)), np.int64)
        self._cuts = lengths_to_offsets(
            [len(header) // EXCERPT_DTYPE.itemsize for header in headers]
        )[1:-1]
        self._passed_through = messages["spans"].to_pylist()

    def answers(self) -> list[bytes]:
        """Return the packed repeated spans for each message."""
        span_offsets, sizes = self.repeats
        starts = np.split(self.excerpts["start"] + span_offsets, self._cuts)
        packed_spans = map(_pack_spans, starts, np.split(sizes, self._cuts))
        return [
            passthrough or spans
            for passthrough, spans in zip(self._passed_through, packed_spans)
        ]


def _find_first_documents(
    encoded: pa.DictionaryArray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each excerpt's dictionary code and the minimum ``doc_id`` for each code."""
    codes = encoded.indices.to_numpy()
    first_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, codes, doc_ids)
    return codes, first_doc_ids


def _iter_multi_document_batches(excerpts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of excerpt indices for routing keys shared across documents, never splitting a key."""
    order = np.argsort(excerpts["route"])
    run_starts = np.flatnonzero(run_start_mask(excerpts["route"][order]))
    counts = np.diff(run_starts, append=len(order))
    doc_ids = excerpts["doc_id"][order]
    has_multiple_docs = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )
    sizes = list_sums(excerpts["size"][order], lengths_to_offsets(counts))[
        has_multiple_docs
    ]
    run_starts = run_starts[has_multiple_docs]
    counts = counts[has_multiple_docs]
    for batch in iter_batch_slices(sizes, _SUFFIX_ARRAY_BYTES):
        yield order[concat_ranges(run_starts[batch], counts[batch])]


def _pack_spans(starts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Serialise the non-empty spans as interleaved starts and sizes."""
    return pack_integers(np.column_stack([starts, sizes])[sizes > 0].ravel())
