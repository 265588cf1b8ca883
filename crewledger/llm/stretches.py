"""Minimizers that route equal substrings to one partition without enumerating every substring.

A *window* is a substring of ``length`` bytes within one text. Its *anchor* is the hash of a *seed*,
a content-defined substring longer than half the window, so equal windows have equal anchors.
Adjacent windows usually share an anchor, and a run of such windows is a *stretch*.

Seeds are mod-minimizers (Groot Koerkamp and Pibiri, WABI 2024): the seed ends with the window's
smallest short n-gram if it then fits in the window, and otherwise starts with it. This gives longer
stretches than selecting the smallest seed, and only the selected seeds need to be hashed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crewledger.llm.arrays import (
    splitmix64,
    hash_multipliers,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
)

# Process this many windows at a time so the arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 15
_GRAM_BYTES = 3
_GRAM_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class Stretches:
    """Parallel arrays covering each window once. ``context`` is a hash of the stretch's ends."""

    start: np.ndarray
    windows: np.ndarray
    text: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


def find_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
    """Return the stretches of the texts delimited by ``offsets``, ordered by position."""
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    empty_ints = np.empty(0, np.int64)
    empty_hashes = np.empty(0, np.uint64)
    chunks = [(empty_ints, empty_ints, empty_ints, empty_hashes, empty_hashes)]
    for start in range(0, len(data) - length + 1, _SLICE_BYTES):
        first_text, last_text = (
            np.searchsorted(offsets[:-1], [start, start + _SLICE_BYTES], "right") - 1
        )
        text_slice = slice(first_text, last_text + 1)
        chunk = _find_stretches_in_slice(
            data[start : start + _SLICE_BYTES + length - 1],
            offsets[text_slice] - start,
            window_ends[text_slice] - start,
            length,
        )
        chunks.append(
            (
                chunk.start + start,
                chunk.windows,
                chunk.text + first_text,
                chunk.anchor,
                chunk.context,
            )
        )
    return Stretches(*map(np.concatenate, zip(*chunks)))


def _find_stretches_in_slice(
    data: np.ndarray, offsets: np.ndarray, window_ends: np.ndarray, length: int
) -> Stretches:
    """Return the stretches in one slice. Its first and last texts may extend beyond the slice."""
    gram_size = min(_GRAM_BYTES, length)
    n_windows = len(data) - length + 1
    max_windows = (length - gram_size) // 2 + 1
    seed_size = length - max_windows + 1
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    ).copy()

    minimizer_starts = _find_minimizers(words, gram_size, length)
    seed_fits = minimizer_starts >= np.arange(
        max_windows, n_windows + max_windows, dtype=np.uint32
    )
    seed_starts = minimizer_starts - seed_fits * np.uint32(max_windows)
    boundaries = np.concatenate([offsets, window_ends])
    is_boundary = np.zeros(n_windows, bool)
    is_boundary[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
    change_points = np.flatnonzero(run_start_mask(seed_starts) | is_boundary)
    anchors = splitmix64(
        _hash_substrings(words, seed_starts[change_points].astype(np.int64), seed_size)
    )
    is_run_start = run_start_mask(anchors) | is_boundary[change_points]
    run_starts = change_points[is_run_start]
    anchors = anchors[is_run_start]
    text_ids = np.searchsorted(offsets, run_starts, "right") - 1
    window_counts = np.diff(run_starts, append=n_windows) * (
        run_starts < window_ends[text_ids]
    )

    # Periodic text can repeat one anchor indefinitely, so split runs every ``max_windows`` windows.
    splits_per_run = -(-window_counts // max_windows)
    run_ids = list_parent_indices(lengths_to_offsets(splits_per_run))
    run_offsets = concat_ranges(0, splits_per_run) * max_windows
    starts, window_counts = run_starts[run_ids] + run_offsets, np.minimum(
        window_counts[run_ids] - run_offsets, max_windows
    )
    head, tail = (
        _hash_substrings(words, positions, seed_size)
        for positions in (starts, starts + window_counts + max_windows - 2)
    )
    return Stretches(
        starts,
        window_counts,
        text_ids[run_ids],
        anchors[run_ids],
        splitmix64(splitmix64(head) + tail),
    )


def _find_minimizers(words: np.ndarray, gram_size: int, length: int) -> np.ndarray:
    """Return the start position of the leftmost n-gram with the smallest hash in each window."""
    # The shift discards the bytes after the n-gram. Its position replaces the low bits of its hash.
    grams = words[: len(words) - gram_size + 1].astype(np.uint32) << np.uint32(
        32 - 8 * gram_size
    )
    position_mask = np.uint32((1 << (_SLICE_BYTES + length).bit_length()) - 1)
    sort_keys = grams * np.uint32(_GRAM_HASH_MULTIPLIER) & ~position_mask | np.arange(
        len(grams), dtype=np.uint32
    )
    return _sliding_minimum(sort_keys, length - gram_size + 1) & position_mask


def _hash_substrings(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash ``size`` bytes from each start. ``words`` holds the 64-bit word at each byte offset."""
    mask = np.uint64((1 << 8 * min(size, 8)) - 1)
    byte_offsets = [*range(0, size - 8, 8), max(size - 8, 0)]
    hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in zip(byte_offsets, hash_multipliers(len(byte_offsets))):
        hashes += (words[offset:][starts] & mask) * multiplier
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
