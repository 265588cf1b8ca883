"""Exact Jaccard similarity join over a bounded number of sets, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket. The
sum of the element-wise minimum of two vectors is an upper bound on the sets' overlap. The same sum
against a bounding box's upper corner holds for every set in the box, so the tree can prune whole
subtrees. The remaining candidate pairs are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from crewledger.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)

FANOUT = 16
# The overlap bound only prunes unrelated sets when each hash bucket holds few tokens.
_TOKENS_PER_GROUP = 2
_MAX_GROUPS = 4096


def meets_threshold(overlap, size, other_size, threshold: Fraction):
    """Check Jaccard similarity >= ``threshold``. Accepts integers, arrays and Spark columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class CountVectorTree:
    """A bulk-loaded R-tree that also stores the minimum set size in each bounding box."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        self._members = _bulk_load_order(points, members)
        self._levels = [(points[self._members], sizes[self._members])]
        while len(self._levels[0][0]) > FANOUT:
            corners, min_sizes = self._levels[0]
            box_starts = np.arange(0, len(corners), FANOUT)
            parents = np.maximum.reduceat(corners, box_starts), np.minimum.reduceat(
                min_sizes, box_starts
            )
            self._levels.insert(0, parents)

    def search(
        self, point: np.ndarray, size: int, threshold: Fraction, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible members that are not pruned, highest similarity bound first."""
        nodes = np.arange(FANOUT)
        for corners, min_sizes in self._levels[:-1]:
            nodes = nodes[nodes < len(corners)]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[
                meets_threshold(max_overlap, size, min_sizes[nodes], threshold)
            ]
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        points, sizes = self._levels[-1]
        nodes = nodes[nodes < len(points)]
        nodes = nodes[is_eligible[self._members[nodes]]]
        max_overlap = np.minimum(points[nodes], point).sum(axis=1, dtype=np.int64)
        is_candidate = meets_threshold(max_overlap, size, sizes[nodes], threshold)
        nodes = nodes[is_candidate]
        max_overlap = max_overlap[is_candidate]
        return self._members[nodes[np.argsort(-max_overlap / (size + sizes[nodes]))]]


def _bulk_load_order(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Order members for tight bounding boxes by recursively splitting on the widest dimension."""
    if len(members) <= FANOUT:
        return members
    member_points = points[members]
    members = members[
        np.argsort(
            member_points[:, np.ptp(member_points, axis=0).argmax()], kind="stable"
        )
    ]
    split = 1 << ((len(members) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(points, members[:split]),
            _bulk_load_order(points, members[split:]),
        ]
    )


class SetSimilarityJoin:
    """Joins query sets to the indexed ``members`` that meet the Jaccard threshold.

    Set ``i`` has ``sizes[i]`` tokens in total. Those that may also occur in other sets are stored
    in ``tokens[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        threshold: Fraction,
    ):
        n_buckets = min(len(tokens) // len(sizes) // _TOKENS_PER_GROUP + 1, _MAX_GROUPS)
        flat_indices = list_parent_indices(offsets) * n_buckets + tokens % n_buckets
        points = np.bincount(flat_indices, minlength=len(sizes) * n_buckets).reshape(
            -1, n_buckets
        )
        self._points = points.astype(np.min_scalar_type(points.max()))
        self._tree = CountVectorTree(self._points, sizes, members)
        distinct_tokens, self._codes = np.unique(tokens, return_inverse=True)
        self._in_query = np.zeros(len(distinct_tokens), bool)
        self._offsets = offsets
        self._sizes = sizes
        self._threshold = threshold

    def pairs(
        self, queries: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query, member, overlap)`` for each similar member with a smaller label."""
        for query in queries:
            matches, overlaps = self._verify(
                query, self._candidates(query, labels < labels[query])
            )
            yield from ((query, *match) for match in zip(matches, overlaps))

    def unite(self, queries: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the labels after merging each query's cluster with those of its matches.

        A merged cluster takes the smallest label. Sets with equal labels are never compared, so a
        large cluster of near-duplicates costs about one verification per set.
        """
        labels = labels.copy()
        for query in queries:
            is_eligible = labels != labels[query]
            if not is_eligible.any():
                break
            candidates = self._candidates(query, is_eligible)
            batch_size = 2
            while len(candidates):
                matches, _ = self._verify(query, candidates[:batch_size])
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                if len(matches):
                    merged_labels = np.append(labels[matches], labels[query])
                    labels[np.isin(labels, merged_labels, kind="sort")] = (
                        merged_labels.min()
                    )
                    candidates = candidates[labels[candidates] != labels[query]]
        return labels

    def _candidates(self, query: int, is_eligible: np.ndarray) -> np.ndarray:
        return self._tree.search(
            self._points[query], self._sizes[query], self._threshold, is_eligible
        )

    def _verify(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose exact similarity meets the threshold, and their overlaps."""
        offsets = self._offsets
        query_codes = self._codes[offsets[query] : offsets[query + 1]]
        counts = offsets[candidates + 1] - offsets[candidates]
        self._in_query[query_codes] = True
        hits = self._in_query[self._codes[concat_ranges(offsets[candidates], counts)]]
        self._in_query[query_codes] = False
        overlaps = list_sums(hits, lengths_to_offsets(counts))
        is_match = meets_threshold(
            overlaps, self._sizes[query], self._sizes[candidates], self._threshold
        )
        return candidates[is_match], overlaps[is_match]
