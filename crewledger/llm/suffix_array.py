"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, CPM 2016).

Suffixes are first grouped by their leading byte, and the groups are processed in descending order.
Each member's Lyndon prefix is appended to that of its previous smaller suffix, which moves to a new
group just above its old one. Afterwards the suffixes in a group share one Lyndon prefix, and their
order is determined by the suffixes following that prefix, all of which are in lower groups.

Each suffix is propagated once and emitted once. To vectorize with numpy, consecutive independent
groups are processed as one batch. Each batch is radix sorted, so the whole construction takes
linear time.
"""

from __future__ import annotations

import numpy as np

from crewledger.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    run_start_mask,
)

_MIN_LOOKAHEAD = 64
# Smaller inputs use a comparison sort, whose cost per key is bounded by this threshold.
_MIN_RADIX_KEYS = 1 << 13


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the generalized suffix array of the strings in ``data`` delimited by ``offsets``.

    A suffix stops at the end of its string. Ties between equal suffixes are broken by string index.
    """
    # Add a separator before and after each string. Separators sort first, in position order.
    padded_positions = np.arange(len(data)) + list_parent_indices(offsets) + 1
    separators = offsets + np.arange(len(offsets))
    groups = _SuffixGroups(data, padded_positions, separators)
    groups.split_by_lyndon_prefix()
    groups.emit_orders()
    original_positions = np.empty(len(groups.order), np.int64)
    original_positions[padded_positions] = np.arange(len(data))
    return original_positions[groups.order[len(separators) :]]


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative keys. numpy's stable sort of 16-bit digits is a counting sort."""
    if len(keys) < _MIN_RADIX_KEYS:
        return keys.argsort()
    order = keys.astype(np.uint16).argsort(kind="stable")
    for shift in range(16, int(keys.max()).bit_length(), 16):
        order = order[(keys >> shift).astype(np.uint16)[order].argsort(kind="stable")]
    return order


class _SuffixGroups:
    """Suffixes ordered by group. Each group is identified by its first slot in ``order``.

    ``_previous`` and ``_following`` form a doubly linked list of unprocessed suffixes. By the time
    a suffix is processed, all entries between it and its previous smaller suffix have been removed,
    except for repeats of its own Lyndon prefix. The suffix then consists of ``1 + _repeats`` copies
    of that prefix followed by the suffix at ``_following``.
    """

    def __init__(
        self, data: np.ndarray, padded_positions: np.ndarray, separators: np.ndarray
    ):
        self._size = len(padded_positions) + len(separators)
        self._floor = len(separators)
        indices = np.arange(self._size)
        self.order = np.concatenate(
            [separators, padded_positions[np.argsort(data, kind="stable")]]
        )
        self._slot = np.empty_like(indices)
        self._slot[self.order] = indices
        bounds = lengths_to_offsets(np.bincount(data, minlength=256)) + self._floor
        self._group = self._slot.copy()
        self._group[padded_positions] = bounds[data]
        self._group_end = indices + 1
        distinct_bytes = np.flatnonzero(np.diff(bounds))
        self._group_end[bounds[distinct_bytes]] = bounds[distinct_bytes + 1]
        self._previous = indices - 1
        self._following = indices + 1
        self._repeats = np.zeros_like(indices)

    def split_by_lyndon_prefix(self) -> None:
        """Refine the groups by Lyndon prefix, processing them in descending order."""
        high, lookahead = self._size, _MIN_LOOKAHEAD
        while high > self._floor:
            low = self._group[self.order[max(high - lookahead, self._floor)]]
            if self._group_end[low] < high:
                low = self._group_end[low]
            members = self.order[low:high]
            member_groups = self._group[members]
            parents = self._previous[members]
            parent_groups = self._group[parents]
            is_head = member_groups != parent_groups
            # When linked suffixes are in different groups, the higher group must be processed first.
            blocked_group = (np.minimum(member_groups, parent_groups) * is_head).max()
            n_deferred = (
                self._group_end[blocked_group] - low if blocked_group >= low else 0
            )
            heads = is_head[n_deferred:].nonzero()[0] + n_deferred
            member_groups = member_groups[heads]
            parents = parents[heads]
            parent_groups = parent_groups[heads]
            if len(heads) < len(members) - n_deferred:
                self._chain_repeats(members[n_deferred:][~is_head[n_deferred:]])
                member_groups += self._repeats[members[heads]]
            successors = self._following[members[heads]]
            self._following[parents], self._previous[successors] = successors, parents
            self._promote(parents, parent_groups, member_groups)
            lookahead = 2 * (len(members) - n_deferred) + _MIN_LOOKAHEAD
            high = low + n_deferred

    def _chain_repeats(self, repeats: np.ndarray) -> None:
        """Link each copy of a repeated prefix past the last copy, and count the copies after it."""
        group = self._group
        current = repeats[group[self._following[repeats]] != group[repeats]]
        while len(current):
            previous = self._previous[current]
            self._following[previous] = self._following[current]
            self._repeats[previous] = self._repeats[current] + 1
            current = previous[group[self._previous[previous]] == group[previous]]

    def _promote(
        self, parents: np.ndarray, groups: np.ndarray, prefix_keys: np.ndarray
    ) -> None:
        """Move the parents to the top of their groups, forming new groups by appended prefix."""
        ends = self._group_end[groups]
        non_singletons = (ends - groups > 1).nonzero()[0]
        keys = (groups * self._size + prefix_keys)[non_singletons]
        descending = _radix_argsort(keys)[::-1]
        keys = keys[descending]
        selected = non_singletons[descending]
        parents = parents[selected]
        groups = groups[selected]
        index = np.arange(len(selected))
        slots = (
            ends[selected]
            - 1
            - index
            + np.maximum.accumulate(index * run_start_mask(groups))
        )
        # For repeated indices numpy keeps the last value, which is the group's lowest assigned slot.
        self._group_end[groups] = slots

        free_slots = self._slot[parents]
        free_slots = free_slots[free_slots < self._group_end[groups]]
        self._slot[parents] = -1
        displaced = self.order[slots]
        displaced = displaced[self._slot[displaced] >= 0]
        self.order[free_slots], self._slot[displaced] = displaced, free_slots
        self.order[slots], self._slot[parents] = parents, slots

        parents, slots = parents[::-1], slots[::-1]
        starts = np.maximum.accumulate(slots * run_start_mask(keys[::-1]))
        self._group[parents], self._group_end[starts] = starts, slots + 1

    def emit_orders(self) -> None:
        """Sort each group's members into their final order, starting with the lowest group."""
        group, rank = self._group, self._slot
        is_tied = self._group_end[group] - group > 1
        slots = np.flatnonzero(is_tied[self.order])
        members = self.order[slots]
        successors = self._following[members]
        major_keys = (group[members] + self._repeats[members]) * self._size
        group_starts = np.arange(len(slots)) - (slots - group[members])
        max_dependency = np.maximum.accumulate(group[successors] * is_tied[successors])
        ready_counts = lengths_to_offsets(
            np.bincount(max_dependency, minlength=self._size)
        )
        start = 0
        while start < len(slots):
            first_blocked = ready_counts[slots[start]]
            batch = slice(
                start,
                (
                    group_starts[first_blocked]
                    if first_blocked < len(slots)
                    else len(slots)
                ),
            )
            sorted_members = members[batch][
                _radix_argsort(major_keys[batch] + rank[successors[batch]])
            ]
            self.order[slots[batch]], rank[sorted_members] = (
                sorted_members,
                slots[batch],
            )
            start = batch.stop
