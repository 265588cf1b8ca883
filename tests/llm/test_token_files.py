"""Round-trip tests for patched frame-of-reference (PFOR) encoding and token stores."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from crewledger.llm import pfor
from crewledger.llm.token_files import read_tokens, token_file_report, write_tokens
from crewledger.llm.tokenizing import WORD_BPE, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    make_documents_df,
    read_stored_rows,
    random_text,
    collect_sorted_tuples,
)
from tests.llm.test_tokenizing import reference_token_ids


def expected_stream(rows: Rows) -> list[tuple]:
    stream, offset = [], 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        token_ids = np.array([*reference_token_ids(WORD_BPE, text), 1], "<u4")
        stream.append((doc_id, offset, len(token_ids), token_ids.tobytes()))
        offset += len(token_ids)
    return stream


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.data(),
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 98, 100]),
)
def test_pfor_round_trips_full_arrays_and_slices(data, size, bits, percentile):
    values = np.random.default_rng(size).integers(0, 2**bits, size, dtype=np.uint32)
    values[:: data.draw(st.integers(1, 200))] = data.draw(
        st.sampled_from([0, 70_000, 2**32 - 1])
    )
    start = data.draw(st.integers(0, size))
    count = data.draw(st.integers(0, size - start))
    encoded = pfor.encode(values, percentile)
    assert pfor.decode(*encoded, 0, size).tolist() == values.tolist()
    assert (
        pfor.decode(*encoded, start, count).tolist()
        == values[start : start + count].tolist()
    )


def test_pfor_patches_outlier_without_increasing_block_bit_width():
    values = 50_000 + np.arange(128, dtype=np.uint32) % 4
    values[77] = 2**31
    data, block_offsets = pfor.encode(values)
    assert block_offsets.tolist() == [0]
    assert data[:6].tobytes() == (50_000).to_bytes(4, "little") + bytes([2, 1])
    assert len(data) == 6 + 2 * 16 + 5


def test_token_store_supports_full_and_range_reads(spread, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
        *(random_text(seed, seed) for seed in range(60)),
    ]
    rows = [(500 - 11 * index, text) for index, text in enumerate(texts)]
    rows += [rows[30], (rows[31][0], "another text")]
    path = str(tmp_path / "store")
    docs_df = make_documents_df(spread, [*rows, (None, "a")])
    write_tokens(docs_df, path, tokenizer_path(WORD_BPE), segment_tokens=300)
    expected = expected_stream(rows)
    assert collect_sorted_tuples(read_tokens(spread, path)) == expected
    for min_id, max_id in ((-30, 170), (6, 15)):
        expected_in_range = [row for row in expected if min_id <= row[0] <= max_id]
        assert (
            collect_sorted_tuples(read_tokens(spread, path, min_id, max_id))
            == expected_in_range
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, path, tokenizer_path(WORD_BPE))


def test_token_store_handles_empty_input(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, []), str(tmp_path / "store"), tokenizer_path(WORD_BPE)
    )
    assert collect_sorted_tuples(read_tokens(spark, str(tmp_path / "store"))) == []


def test_token_file_report_matches_reference_tokenizer(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_stream(read_stored_rows(input_dir))
    ]
    assert collect_sorted_tuples(token_file_report(spark, str(input_dir))) == expected
