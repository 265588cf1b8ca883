"""Multi-hop all-to-all shuffle of small records between blocks and buckets, in large batches.

If each of a million blocks wrote to each of a million buckets, a request would hold one record and
a frequent record would reach its bucket a million times. Each task is therefore limited to
``fanOut`` peers. Beyond that, records are routed through relays, which combine duplicates as in a
tree aggregation: each hop resolves more bits of the bucket id. Replies follow the reverse path.
With the defaults, 4 GB of text takes one hop, 4 TB two and 4 PB three.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from crewledger.llm.tasks import (
    Columns,
    group_round_robin,
    sort_by_all_columns,
    map_cogroups,
    map_groups,
)

# Session config for the maximum number of peers per task, a power of two.
FAN_OUT_CONF = "spark.crewledger.llm.fanOut"
_DEFAULT_FAN_OUT = 1024

_REPLIES_SCHEMA = "sender int, receiver int, answer binary"

_compressor = cache(lambda: zstandard.ZstdCompressor(level=1))
_decompressor = cache(zstandard.ZstdDecompressor)


class RequestHandler(Protocol):
    """Receiver-side handler for requests, each with a ``sender``, a ``receiver`` and records."""

    PARCELS: str

    def forward(self, requests: pa.Table, hop: int) -> Columns:
        """Build a relay's outgoing requests for the given next hop."""

    def relay(self, requests: pa.Table, replies: pa.Table) -> Sequence[bytes]:
        """Build a relay's reply to each request from the replies to those it forwarded.

        The requests are in the same order as they were for ``forward``.
        """

    def answer(self, requests: pa.Table) -> Sequence[bytes]:
        """Return the destination bucket's reply to each request."""


@dataclass(frozen=True)
class BucketRouter:
    """Routes requests to ``2 ** bits`` buckets. Block and relay ids fall in the same range."""

    bits: int
    hops: int

    @classmethod
    def among(cls, spark: SparkSession, blocks: int) -> BucketRouter:
        """Create a router with at least as many buckets as there are blocks."""
        bits = (blocks - 1).bit_length()
        bits_per_hop = max(
            int(spark.conf.get(FAN_OUT_CONF, str(_DEFAULT_FAN_OUT))).bit_length() - 1, 1
        )
        return cls(bits, max(-(-bits // bits_per_hop), 1))

    def open_bits(self, hop: int) -> int:
        """Return how many low bits of the bucket id remain unresolved after ``hop`` (1-based)."""
        return self.bits * (self.hops - hop) // self.hops

    def receivers(self, sender: int, buckets: np.ndarray, hop: int) -> np.ndarray:
        """Return the receiver id on this hop for each of the sender's destination buckets."""
        unresolved_mask = (1 << self.open_bits(hop)) - 1
        return buckets & ~unresolved_mask | sender & unresolved_mask

    def gather(self, rows: DataFrame, number: str) -> GroupedData:
        """Group rows by the block, relay or bucket id in the column named by ``number``."""
        return group_round_robin(rows, number, 1 << self.bits)

    def ask(
        self, requests: DataFrame, handler: RequestHandler, hop: int = 1
    ) -> DataFrame:
        """Route a hop's requests and return each ``answer``, addressed to its ``sender``."""

        def build_replies(received: pa.Table, payloads: Sequence[bytes]) -> Columns:
            return {"answer": payloads} | {
                name: received[name] for name in ("sender", "receiver")
            }

        def forward_requests(received: pa.Table) -> Columns:
            return handler.forward(sort_by_all_columns(received), hop + 1)

        def relay_replies(received: pa.Table, replies: pa.Table) -> Columns:
            sorted_requests = sort_by_all_columns(received)
            return build_replies(
                sorted_requests, handler.relay(sorted_requests, replies)
            )

        grouped_requests = self.gather(requests, "receiver")
        if hop == self.hops:
            return map_groups(
                grouped_requests,
                lambda group: build_replies(group, handler.answer(group)),
                _REPLIES_SCHEMA,
            )
        forwarded = map_groups(grouped_requests, forward_requests, handler.PARCELS)
        grouped_replies = self.gather(self.ask(forwarded, handler, hop + 1), "sender")
        return map_cogroups(
            grouped_requests, grouped_replies, relay_replies, _REPLIES_SCHEMA
        )


def pack_integers(values: np.ndarray) -> bytes:
    """Encode non-negative integers as byte planes, each compressed with its own code table."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, :width]
    )
    stream = _compressor().compressobj(planes.size)
    parts = [bytes([width])]
    for plane in planes.T:
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode integers encoded by ``pack_integers``."""
    planes = np.frombuffer(_decompressor().decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<i8").ravel()


def unpack_integers(column: pa.ChunkedArray) -> np.ndarray:
    """Decode a column of packed integers and concatenate them in row order."""
    return np.concatenate([np.empty(0, np.int64), *map(unpack, column.to_pylist())])


def unpack_replies(replies: pa.Table) -> np.ndarray:
    """Decode the integers in the replies to a sender, ordered by receiver."""
    return unpack_integers(replies.sort_by("receiver")["answer"])
