"""Tests for suffix array construction on inputs with groups large enough to use radix sort."""

from __future__ import annotations

import random

import pytest

from crewledger.llm.suffix_array import build_suffix_array
from tests.llm.test_repeats import flatten_strings


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"aaab\x00\xff"])
def test_sorts_large_suffix_groups(alphabet):
    rng = random.Random(len(alphabet))
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(24))) for _ in range(20_000)]
    data, offsets = flatten_strings(strings)
    suffixes = sorted(
        (string[start:], offset + start)
        for string, offset in zip(strings, offsets.tolist())
        for start in range(len(string))
    )
    assert build_suffix_array(data, offsets).tolist() == [
        position for _, position in suffixes
    ]
