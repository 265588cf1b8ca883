"""Corpus-wide counts of hashed keys, for operators that produce a key for nearly every word.

One Spark row per key would shuffle many times the corpus size. Instead, each block pre-aggregates
its keys and sends them as packed messages to hash *buckets*. Each bucket sums its messages into one
partition of the count table, joins that to the keys it received and replies with the totals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crewledger.llm.arrays import lengths_to_offsets, run_start_mask, iter_runs
from crewledger.llm.blocks import DocumentBlocks, get_block_number
from crewledger.llm.routing import (
    BucketRouter,
    pack_integers,
    unpack,
    unpack_integers,
    unpack_replies,
)
from crewledger.llm.tasks import Columns


@dataclass(frozen=True)
class PartitionedCounter:
    """A hash-partitioned count table. A key is a bucket number followed by ``key_bits`` bits.

    A bucket holds about a million keys at any scale, so the collision probability per key stays
    near ``2 ** (20 - key_bits)`` until keys reach the 63-bit limit. If set, ``derive`` maps a
    bucket's sorted keys and their totals to the values to return instead of the totals.
    """

    routes: BucketRouter
    key_bits: int
    derive: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None

    PARCELS = "sender int, receiver int, keys binary, counts binary"

    @property
    def bucket_shift(self) -> int:
        """The number of key bits below the bucket number."""
        return min(self.key_bits, 63 - self.routes.bits)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate 64-bit hashes to count table keys."""
        return (hashes >> (64 - self.routes.bits - self.bucket_shift)).view(np.int64)

    def totals(
        self,
        blocks: DocumentBlocks,
        count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Aggregate the sorted distinct keys and counts that ``count_keys`` returns for each block.

        Returns the replies to each block, which ``unpack_replies`` decodes into its keys' totals.
        """
        messages_df = blocks.visit(
            lambda block: self._parcels(get_block_number(block), 1, *count_keys(block)),
            self.PARCELS,
        )
        return self.routes.ask(messages_df, self)

    def forward(self, messages: pa.Table, hop: int) -> Columns:
        """Aggregate a relay's incoming counts and forward them to the next hop."""
        relay_id = messages["receiver"][0].as_py()
        open_bits = self.routes.open_bits(hop - 1)
        keys, key_indices = _deduplicate_keys(messages)
        keys += relay_id >> open_bits << (open_bits + self.bucket_shift)
        return self._parcels(relay_id, hop, keys, _sum_counts(messages, key_indices))

    def relay(self, messages: pa.Table, replies: pa.Table) -> list[bytes]:
        """Join the totals returned to a relay to the keys of each incoming message."""
        values = unpack_replies(replies)
        return [
            pack_integers(values[indices]) for indices in _deduplicate_keys(messages)[1]
        ]

    def answer(self, messages: pa.Table) -> list[bytes]:
        """Aggregate a bucket's partition of the count table and join it to each message's keys."""
        keys, key_indices = _deduplicate_keys(messages)
        totals = _sum_counts(messages, key_indices)
        values = self.derive(keys, totals) if self.derive else totals
        return [pack_integers(values[indices]) for indices in key_indices]

    def _parcels(
        self, sender: int, hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Build messages of delta-encoded keys, omitting the high bits implied by the receiver."""
        receivers = self.routes.receivers(sender, keys >> self.bucket_shift, hop)
        local_keys = keys & (
            (1 << (self.bucket_shift + self.routes.open_bits(hop))) - 1
        )
        deltas = np.where(
            run_start_mask(receivers), local_keys, np.diff(local_keys, prepend=0)
        )
        runs_by_receiver = dict(iter_runs(receivers))
        return {
            "sender": [sender] * len(runs_by_receiver),
            "receiver": list(runs_by_receiver),
            "keys": [pack_integers(deltas[run]) for run in runs_by_receiver.values()],
            "counts": [pack_integers(counts[run]) for run in runs_by_receiver.values()],
        }


def _deduplicate_keys(messages: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys of all messages, and each message's indices into them."""
    keys_per_message = [
        unpack(deltas).cumsum() for deltas in messages["keys"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(keys_per_message), return_inverse=True)
    return keys, np.split(
        key_indices,
        lengths_to_offsets([len(message_keys) for message_keys in keys_per_message])[
            1:-1
        ],
    )


def _sum_counts(messages: pa.Table, key_indices: list[np.ndarray]) -> np.ndarray:
    return np.bincount(
        np.concatenate(key_indices), unpack_integers(messages["counts"])
    ).astype(np.int64)
