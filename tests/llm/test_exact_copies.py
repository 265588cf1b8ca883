"""Test exact deduplication against a reference implementation that groups by full text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length, xxhash64

from crewledger.crosscheck import load_crosscheck_sql
from crewledger.llm.exact_copies import (
    drop_exact_duplicates,
    exact_copy_report,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    make_documents_df,
    random_text,
    collect_sorted_tuples,
)

LONG_TEXT = random_text(0, 30_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *("a b", "a \t\r\n b", " a b", "a b ", "A b", "b a", "a b"),
    *(LONG_TEXT, LONG_TEXT.replace(" ", "\n"), LONG_TEXT[:-1] + "!"),
    *(random_text(seed % 9, 60, 4) for seed in range(40)),
    *["the same"] * 50,
]
ROWS = [(1000 - 7 * index, text) for index, text in enumerate(TEXTS)]


def brute_force_exact_duplicates(rows: Rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(sorted(ids))
    )


@pytest.mark.parametrize("fingerprint", [xxhash64, lambda chunk: length(chunk) % 2])
def test_groups_match_brute_force_despite_hash_collisions(spread, fingerprint):
    rows = [*ROWS, *ROWS[-3:]]
    result_df = find_exact_duplicates(
        make_documents_df(spread, [*rows, (None, "a b")]), 8, fingerprint
    )
    assert collect_sorted_tuples(result_df) == brute_force_exact_duplicates(rows)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [(2, "a  b"), (2, "a  b"), (3, "a b"), (3, "c"), (4, None), (5, "")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (2, "a  b"),
        (3, "c"),
        (4, None),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(drop_exact_duplicates(make_documents_df(spark, []))) == []
    )


def test_report_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(source_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(load_crosscheck_sql("llm", "exact_copies")).fetchall()
    assert collect_sorted_tuples(exact_copy_report(spark, str(source_dir))) == sorted(
        expected
    )
