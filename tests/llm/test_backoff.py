"""Test n-gram backoff scores against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import Counter
from math import log10

import duckdb
import pytest
from pyspark.sql.functions import col

from crewledger.crosscheck import load_crosscheck_sql
from crewledger.llm.backoff import perplexity_report, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    split_ascii_words,
    make_documents_df,
    random_text,
    collect_sorted_tuples,
)


def count_ngrams(tokens: list, order: int) -> Counter:
    counts = Counter({(): len(tokens) - 1})
    for size in range(1, order + 1):
        counts.update(zip(*(tokens[offset:] for offset in range(size))))
    return counts


def brute_force_scores(
    rows: Rows, order: int = 3, counted=lambda doc_id: True
) -> list[tuple]:
    doc_tokens = {
        doc_id: ["<s>", *split_ascii_words(text), "</s>"] for doc_id, text in rows
    }
    doc_counts = {
        doc_id: count_ngrams(doc_tokens[doc_id], order)
        for doc_id in doc_tokens
        if counted(doc_id)
    }
    corpus_counts = Counter()
    for counts in doc_counts.values():
        corpus_counts.update(counts)

    def score_ngram(ngram: tuple, held_out: Counter) -> float:
        ngram_count, context_count = (
            corpus_counts[key] - held_out[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (ngram_count + 1) / (context_count + 1)
        return (
            ngram_count / context_count
            if ngram_count
            else 0.4 * score_ngram(ngram[1:], held_out)
        )

    results = []
    for doc_id, tokens in sorted(doc_tokens.items()):
        ngrams = [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]
        scores = (
            log10(score_ngram(ngram, doc_counts.get(doc_id, Counter())))
            for ngram in ngrams
        )
        results.append((doc_id, len(ngrams), pytest.approx(sum(scores))))
    return results


def collect_scores(df) -> list[tuple]:
    return collect_sorted_tuples(df, "doc_id", "n_tokens", "log10_score")


def test_score_matches_manual_calculation(spark):
    result_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, "A c")]), order=2
    )
    # The other document has the bigram "<s> a"; "b" is unseen; "</s>" backs off to its unigram.
    expected = 1 * (0.4 * 1 / 4) * (0.4 * 2 / 4)
    assert collect_sorted_tuples(result_df)[0] == pytest.approx(
        (1, 3, log10(expected), expected ** (-1 / 3))
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_edge_case_scores_match_brute_force(spread, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed % 80, 90, 12) for seed in range(100)),
        random_text(0, 30_000),
    ]
    rows = list(enumerate(texts))
    result_df = score_documents(
        make_documents_df(spread, [*rows, *rows[:20], (None, "a")]), order
    )
    assert collect_scores(result_df) == brute_force_scores(rows, order)


def test_model_trained_on_subset_scores_all_documents(spread):
    rows = [(seed, random_text(seed, 80, 10)) for seed in range(120)]
    result_df = score_documents(
        make_documents_df(spread, rows), counted=col("doc_id") < 50
    )
    assert collect_scores(result_df) == brute_force_scores(
        rows, counted=lambda doc_id: doc_id < 50
    )


def test_handles_empty_input_and_single_document(spark):
    assert collect_sorted_tuples(score_documents(make_documents_df(spark, []))) == []
    assert collect_scores(
        score_documents(make_documents_df(spark, [(1, None)]))
    ) == brute_force_scores([(1, None)])


def test_report_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    with duckdb.connect() as connection:
        connection.read_parquet(str(source_dir / "documents.parquet")).create_view(
            "documents"
        )
        sql_rows = connection.sql(
            load_crosscheck_sql("llm", "backoff_scores")
        ).fetchall()
    expected = [
        (doc_id, num_tokens, pytest.approx(score))
        for doc_id, num_tokens, score in sorted(sql_rows)
    ]
    assert collect_scores(perplexity_report(spark, str(source_dir))) == expected
