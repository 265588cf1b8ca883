"""Test best-fit sequence packing against a linear search and by reconstructing the documents."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_documents,
    packing_report,
    assign_pieces_to_sequences,
)
from crewledger.llm.tokenizing import BYTE_BPE, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_stored_rows,
    random_text,
    collect_sorted_tuples,
)
from tests.llm.test_tokenizing import reference_token_ids


def expected_pieces(rows, window_size: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(BYTE_BPE, text), 1], "<u4")
        for start in range(0, len(token_ids), window_size):
            piece = token_ids[start : start + window_size]
            pieces.append((doc_id, start, len(piece), len(token_ids), piece.tobytes()))
    return sorted(pieces)


def sequence_lengths(packed_df) -> Counter:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return token_counts


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 40))
def test_assigns_each_piece_to_best_fit_bin(data, window_size):
    lengths = data.draw(st.lists(st.integers(1, window_size)))
    free_by_bin = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, window_size)):
        min_free = min(
            (free for free in free_by_bin.values() if free >= length),
            default=window_size,
        )
        assert free_by_bin.get(bin_id, window_size) == window_size - offset == min_free
        free_by_bin[bin_id] = min_free - length


def test_sequences_contain_every_token_exactly_once(spread):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
        *(random_text(seed, seed % 30) for seed in range(90)),
    ]
    rows = [*enumerate(texts), (20, texts[20])]
    pieces_df = tokenize_and_split(
        make_documents_df(spread, [*rows, (None, "a")]), tokenizer_path(BYTE_BPE), 48
    )
    packed_df = assign_pieces_to_sequences(pieces_df, pools=3, window=48)
    columns = ("doc_id", "start", "length", "doc_tokens", "ids")
    assert collect_sorted_tuples(packed_df, *columns) == expected_pieces(rows, 48)

    token_counts = sequence_lengths(packed_df)
    sequences = dict(
        collect_sorted_tuples(
            assemble_sequences(packed_df, 48, pad_id=7), "sequence_id", "ids"
        )
    )
    for sequence_id, offset, token_ids in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)
    for sequence_id, token_ids in sequences.items():
        padding = (
            0
            if token_counts[sequence_id].bit_count() == 1
            else 48 - token_counts[sequence_id]
        )
        assert token_counts[sequence_id] <= 48
        assert (
            np.frombuffer(token_ids, "<u4")[token_counts[sequence_id] :].tolist()
            == [7] * padding
        )


def test_handles_empty_input(spark):
    packed_df = pack_documents(make_documents_df(spark, []), tokenizer_path(BYTE_BPE))
    assert collect_sorted_tuples(assemble_sequences(packed_df)) == []


def test_report_packs_all_documents_with_low_padding_overhead(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    packed_df = packing_report(spark, str(source_dir))
    pieces = expected_pieces(read_stored_rows(source_dir), 2048)
    expected = [(*row[:4], zlib.crc32(row[4])) for row in pieces]
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
        )
        == expected
    )
    token_counts = sequence_lengths(packed_df)
    assert max(token_counts.values()) == 2048
    assert token_counts.total() > 0.98 * 2048 * len(token_counts)
