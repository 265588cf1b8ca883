"""Tests for the quality classifier: text features, boosted trees and holdout accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.llm.boosting import fit_forest
from crewledger.llm.quality import (
    STATISTICS,
    drop_low_quality,
    quality_report,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array(["", "Go go go\nGo go go\n12!!"]))
    assert not stats[0].any()
    expected = {
        "bytes": 22,
        "upper_case": 2 / 22,
        "symbols": 2 / 22,
        "words": 7,
        "word_length": 16 / 7,
        "distinct_words": 3 / 7,
        "top_word": 4 / 7,
        "distinct_word_pairs": 4 / 6,
        "distinct_lines": 2 / 3,
    }
    assert {
        name: stats[1, STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_manual_tree_traversal():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    forest = fit_forest(features[:3000], labels[:3000])
    scores = forest.predict(features[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.98

    for row, score in zip(features[3000:3020], scores):
        log_odds = forest.bias
        for feature, threshold, leaf in zip(
            forest.feature, forest.threshold, forest.leaf
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            log_odds += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def make_labelled_corpus(spark):
    """Build rows of random prose (even ids) or one repeated word (odd ids), and label half of them."""
    rows = [
        (seed, random_text(seed, 40 + seed, 1 if seed % 2 else 5000))
        for seed in range(200)
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(200) if seed % 4 < 2]
    return rows, spark.createDataFrame(
        [*labels, (2, None), (None, 1), (999, 0)], LABELS_SCHEMA
    )


def test_drop_low_quality_keeps_prose_and_preserves_columns(spark):
    rows, labels_df = make_labelled_corpus(spark)
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == rows[::2]


def test_edge_case_scores_are_independent_of_partitioning(spark, spread):
    def collect_scores(session, num_partitions: int) -> list[tuple]:
        rows, labels_df = make_labelled_corpus(session)
        rows += [
            *enumerate([*EDGE_CASE_TEXTS, random_text(0, 50_000)], 300),
            rows[0],
            (None, "a"),
        ]
        docs_df = make_documents_df(session, rows).repartition(num_partitions)
        return collect_sorted_tuples(
            score_quality(docs_df, labels_df, max_training_rows=60)
        )

    scores = collect_scores(spark, 1)
    assert scores == collect_scores(spread, 5)
    assert len(scores) == 202 + len(EDGE_CASE_TEXTS) and scores[0] == scores[1]
    assert all(0 <= score <= 1 for _, score in scores)


def test_score_quality_handles_empty_labels_and_documents(spark):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert collect_sorted_tuples(
        score_quality(make_documents_df(spark, [(1, "a")]), empty_labels_df)
    ) == [(1, 0.5)]
    assert (
        collect_sorted_tuples(
            score_quality(make_documents_df(spark, []), empty_labels_df)
        )
        == []
    )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    input_dir = data_dir / "sf0.01"
    report = collect_sorted_tuples(quality_report(spark, str(input_dir)))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_holdout, _, _ in report
    )
    labels = pq.read_table(input_dir / "labels.parquet").to_pylist()
    predictions = {
        doc_id: predicted for doc_id, is_holdout, _, predicted in report if is_holdout
    }
    holdout_labels = [label for label in labels if label["doc_id"] in predictions]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]] == label["quality"]
                for label in holdout_labels
            ]
        )
        > 0.93
    )

    for label in holdout_labels:
        label["quality"] = 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(input_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted_tuples(quality_report(spark, str(tmp_path))) == report
