"""Tests for ``find_stretches`` on texts that start at, end at or span search chunk boundaries."""

from __future__ import annotations

import random

import pytest

from crewledger.llm.stretches import find_stretches
from tests.llm.corpora import random_text
from tests.llm.test_repeats import flatten_strings


@pytest.mark.parametrize("length", [1, 7, 50])
def test_long_inputs_are_covered_once_with_one_anchor_per_window(length):
    rng = random.Random(length)
    sizes = [1 << 15, 0, 0, (1 << 15) - 3, 5, (1 << 15) + length - 3, 70_000, 0]
    data, offsets = flatten_strings(
        [bytes(rng.choices(b"aaaaaaaaab", k=size)) for size in sizes]
    )
    stretches = find_stretches(data, offsets, length)
    anchor_by_window = {}
    covered = []
    for first_start, num_windows, text_index, anchor in zip(
        stretches.start, stretches.windows, stretches.text, stretches.anchor
    ):
        for start in range(first_start, first_start + num_windows):
            covered.append((text_index, start))
            assert (
                anchor_by_window.setdefault(
                    data[start : start + length].tobytes(), anchor
                )
                == anchor
            )
    assert covered == [
        (text_index, start)
        for text_index, (low, high) in enumerate(zip(offsets, offsets[1:]))
        for start in range(low, high - length + 1)
    ]


@pytest.mark.parametrize(
    "text",
    [random_text(0, 20_000), "x" * 100_000, "la " * 30_000],
    ids=["prose", "run", "periodic"],
)
def test_mean_stretch_length_exceeds_minimizer_baseline(text):
    window_counts = find_stretches(*flatten_strings([text.encode()]), 50).windows
    # A plain minimizer over a window's 26 half-length seeds would span 13.5 windows on average.
    assert window_counts.mean() > 15
    assert window_counts.max() <= 25
