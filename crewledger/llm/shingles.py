"""Per-document word shingle sets, reduced by prefix filtering for a similarity join."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from crewledger.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
)
from crewledger.llm.blocks import DocumentBlocks
from crewledger.llm.routing import unpack_replies
from crewledger.llm.tally import PartitionedCounter
from crewledger.llm.tasks import Columns
from crewledger.llm.words import hash_words, hash_ngrams

# Key collisions only overestimate shingle frequencies, so they cause no false negatives.
_KEY_BITS = 30
_PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long,"
    " digest binary, prefix array<long>, shared binary"
)


def build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    A text with fewer than ``width`` words produces one shingle, and a text with no words has none.
    """
    word_hashes, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = hash_ngrams(padded, width)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(hashes, list_parent_indices(offsets))
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def build_shingle_profiles(
    docs_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``n_shared`` (also in other documents).

    With shingles sorted by ascending document frequency, two similar sets must overlap within the
    first ``1 - threshold`` of each. Most documents have no shared shingle in that prefix and cannot
    match, so their remaining columns are null. The rest get a ``digest`` of their set. The first
    document per digest in each block also gets its ``shared`` shingles and their ``prefix``.
    """
    blocks = DocumentBlocks(docs_df)
    profiler = _ShingleProfiler(
        PartitionedCounter(blocks.routes, _KEY_BITS), width, threshold
    )
    frequencies_df = profiler.tally.totals(blocks, profiler.count)
    return blocks.visit_with(frequencies_df, profiler.profile, _PROFILES_SCHEMA)


@dataclass(frozen=True)
class _ShingleProfiler:
    tally: PartitionedCounter
    width: int
    threshold: Fraction

    def count(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's shingle keys and their document frequencies within the block."""
        hashes, _ = build_shingle_sets(block["text"], self.width)
        return np.unique(self.tally.keys(hashes), return_counts=True)

    def profile(self, block: pa.Table, replies: pa.Table) -> Columns:
        """Build the block's profiles from the corpus-wide document frequencies in ``replies``."""
        hashes, offsets = build_shingle_sets(block["text"], self.width)
        _, key_indices = np.unique(self.tally.keys(hashes), return_inverse=True)
        doc_freqs = unpack_replies(replies)[key_indices]
        sizes = np.diff(offsets)
        n_shared = list_sums(doc_freqs > 1, offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)

        digests, prefixes, shared = ([None] * len(block) for _ in range(3))
        seen_digests = set()
        for doc in np.flatnonzero((n_shared >= min_overlap) & (sizes > 0)):
            doc_slice = slice(offsets[doc], offsets[doc + 1])
            digests[doc] = xxh3_128_digest(hashes[doc_slice])
            if digests[doc] not in seen_digests:
                seen_digests.add(digests[doc])
                hashes_by_freq = hashes[doc_slice][
                    np.argsort(doc_freqs[doc_slice], kind="stable")
                ]
                tokens = hashes_by_freq[-n_shared[doc] :].view(np.int64)
                prefixes[doc] = tokens[: len(tokens) - min_overlap[doc] + 1]
                shared[doc] = tokens.tobytes()
        return {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "n_shared": n_shared,
            "digest": digests,
            "prefix": prefixes,
            "shared": shared,
        }
