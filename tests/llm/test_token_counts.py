"""Tests comparing incremental token counts with a full retokenization of the edited text."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

from crewledger.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    build_trees,
    count_with_edits,
)
from crewledger.llm.tokenizing import BYTE_BPE, WORD_BPE, tokenizer_path
from crewledger.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_sorted_tuples,
)
from tests.llm.test_tokenizing import FRAGMENTS, reference_token_ids


def with_edits(df: DataFrame, edits: dict[int, list]) -> DataFrame:
    edits_df = df.sparkSession.createDataFrame(
        list(edits.items()), f"doc_id long, edits {EDITS_TYPE}"
    )
    return df.join(edits_df, "doc_id", "left")


def test_counts_match_reference_after_each_round_of_random_edits(spark):
    rng = random.Random(0)
    tokenizer = tokenizer_path(BYTE_BPE)

    def sample_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = dict(enumerate([*EDGE_CASE_TEXTS, *(sample_text(300) for _ in range(300))]))
    trees_df = build_trees(make_documents_df(spark, texts.items()), tokenizer)
    for _ in range(4):
        edits, previous_texts = {}, {
            doc_id: text or "" for doc_id, text in texts.items()
        }
        for doc_id, text in previous_texts.items():
            boundaries = sorted(
                rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 6))
            )
            edits[doc_id] = [
                (
                    start,
                    rng.choice([0, stop - start]),
                    sample_text(rng.choice([0, 2, 200])),
                )
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            ]
            for start, length, replacement in reversed(edits[doc_id]):
                text = text[:start] + replacement + text[start + length :]
            texts[doc_id] = text
        trees_df = materialize(apply_edits(with_edits(trees_df, edits), tokenizer))
        assert collect_sorted_tuples(
            trees_df, "doc_id", "text", "tokens_before", "n_tokens"
        ) == [
            (
                doc_id,
                text,
                len(reference_token_ids(BYTE_BPE, previous_texts[doc_id])),
                len(reference_token_ids(BYTE_BPE, text)),
            )
            for doc_id, text in texts.items()
        ]


def test_small_edit_retokenizes_only_a_small_part_of_long_text(spark):
    text = random_text(0, 50_000)
    docs_df = with_edits(
        make_documents_df(spark, [(1, text), (1, text)]),
        {1: [(100_000, 3, "a new phrase")]},
    )
    edited_text = f"{text[:100_000]}a new phrase{text[100_003:]}"
    first, second = collect_sorted_tuples(
        count_with_edits(docs_df, tokenizer_path(WORD_BPE))
    )
    assert first == second
    assert first[:3] == (
        1,
        len(reference_token_ids(WORD_BPE, text)),
        len(reference_token_ids(WORD_BPE, edited_text)),
    )
    assert 0 < first[3] < 200


def test_apply_edits_handles_edge_cases(spark):
    cases = [
        (None, "abcdef"),
        ([], "abcdef"),
        ([None, (None, 2, "x")], "abcdef"),
        ([(1, None, "x"), (4, 1, None)], "axbcdf"),
        ([(-2, 3, "x"), (99, 5, "y")], "xbcdefy"),
        ([(2, 3, "y"), (1, 3, "x")], "axyf"),
        ([(3, 0, "x"), (3, -4, "y")], "abcxydef"),
        ([(0, 6, "")], ""),
    ]
    tokenizer = tokenizer_path(BYTE_BPE)
    docs_df = make_documents_df(
        spark, [*((doc_id, "abcdef") for doc_id in range(len(cases))), (None, "a")]
    )
    trees_df = with_edits(
        build_trees(docs_df, tokenizer), dict(enumerate(edits for edits, _ in cases))
    )
    result = collect_sorted_tuples(apply_edits(trees_df, tokenizer), "doc_id", "text")
    assert result == list(enumerate(text for _, text in cases))


def test_count_with_edits_handles_empty_input(spark):
    docs_df = with_edits(make_documents_df(spark, []), {})
    assert (
        collect_sorted_tuples(count_with_edits(docs_df, tokenizer_path(BYTE_BPE))) == []
    )
