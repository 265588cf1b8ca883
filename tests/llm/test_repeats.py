"""Tests comparing suffix arrays and substring deduplication with brute-force implementations."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm import routing
from crewledger.llm.arrays import lengths_to_offsets
from crewledger.llm.repeats import remove_repeats, repeat_report
from crewledger.llm.stretches import find_stretches
from crewledger.llm.suffix_array import build_suffix_array
from crewledger.llm.tasks import map_cogroups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    make_documents_df,
    read_stored_rows,
    random_text,
    collect_sorted_tuples,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"aab\x00\xff"), max_size=40).map(bytes), max_size=8
)


def brute_force_repeats(rows: Rows, length: int = 50) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(set(rows)):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removed_mask)
        ]
        results.append(
            (doc_id, len(data), sum(removed_mask), len(spans), deduplicated, spans)
        )
    return results


def flatten_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        [len(string) for string in strings]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(STRINGS)
def test_suffix_array_matches_sorted_suffixes(strings):
    data, offsets = flatten_strings(strings)
    suffixes = [
        (string[start:], offset + start)
        for string, offset in zip(strings, offsets)
        for start in range(len(string))
    ]
    assert build_suffix_array(data, offsets).tolist() == [
        position for _, position in sorted(suffixes)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(STRINGS, st.integers(1, 24))
def test_stretches_cover_each_window_once_and_equal_windows_share_an_anchor(
    strings, length
):
    data, offsets = flatten_strings(strings)
    stretches = find_stretches(data, offsets, length)
    anchor_by_window = {}
    covered = []
    for first_start, num_windows, anchor in zip(
        stretches.start, stretches.windows, stretches.anchor
    ):
        for start in range(first_start, first_start + num_windows):
            covered.append(start)
            assert (
                anchor_by_window.setdefault(
                    data[start : start + length].tobytes(), anchor
                )
                == anchor
            )
    bounds = zip(offsets, offsets[1:])
    assert covered == [
        start for low, high in bounds for start in range(low, high - length + 1)
    ]


def test_default_minimum_repeat_length_is_50_bytes(spark):
    passage = random_text(1, 30)[:50]
    rows = [
        (5, f"<{passage}>{passage}"),
        (7, f"[{passage[:49]}]"),
        (8, passage[:25]),
        (9, passage[25:]),
        (10, f"({passage}) and ({passage})"),
    ]
    result = collect_sorted_tuples(remove_repeats(make_documents_df(spark, rows)))
    assert [row[2:4] for row in result] == [(0, 0), (0, 0), (0, 0), (0, 0), (100, 2)]
    assert result[-1][4:] == (b"() and ()", [(1, 50), (58, 50)])


@pytest.mark.parametrize("length", [3, 50])
def test_edge_case_and_overlapping_texts_match_brute_force(spread, length):
    rng = random.Random(length)
    passages = [random_text(seed, rng.randint(5, 60)) for seed in range(30)]
    overlapping_texts = [
        "é".join(rng.choices(passages, k=4))[rng.randrange(40) :] for _ in range(150)
    ]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(99, 40_000),
        random_text(99, 30_000),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += rows[:5]
    result_df = remove_repeats(
        make_documents_df(spread, [*rows, (None, overlapping_texts[0])]), length
    )
    assert collect_sorted_tuples(result_df) == brute_force_repeats(rows, length)


def test_high_frequency_boilerplate_removal_matches_brute_force(spread):
    boilerplate = random_text(0, 12)
    rows = [
        (seed, f"{random_text(seed, 3)} {boilerplate} {random_text(-seed - 9000, 3)}")
        for seed in range(5000)
    ]
    assert collect_sorted_tuples(
        remove_repeats(make_documents_df(spread, rows))
    ) == brute_force_repeats(rows)


def test_routing_is_independent_of_shuffle_read_order(spread, monkeypatch):
    def map_cogroups_reversed(left, right, func, schema):
        return map_cogroups(
            left,
            right,
            lambda left_group, right_group: func(left_group[::-1], right_group),
            schema,
        )

    # Shuffle read order is deterministic on a single machine, but not across executors.
    monkeypatch.setattr(routing, "map_cogroups", map_cogroups_reversed)
    rows = [
        (seed, f"{random_text(seed + 100, 40)} {random_text(seed % 70, 60)}")
        for seed in range(200)
    ]
    assert collect_sorted_tuples(
        remove_repeats(make_documents_df(spread, rows))
    ) == brute_force_repeats(rows)


def test_handles_empty_input_and_input_without_repeats(spark):
    assert collect_sorted_tuples(remove_repeats(make_documents_df(spark, []))) == []
    for rows in ([(1, None)], [(1, random_text(1, 50)), (2, random_text(2, 50))]):
        assert collect_sorted_tuples(
            remove_repeats(make_documents_df(spark, rows))
        ) == brute_force_repeats(rows)


def test_repeat_report_matches_brute_force(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    expected = brute_force_repeats(read_stored_rows(input_dir))
    expected_report = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert (
        collect_sorted_tuples(repeat_report(spark, str(input_dir))) == expected_report
    )
