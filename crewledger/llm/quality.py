"""Quality classifier using gradient-boosted trees over document-level text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, shiftrightunsigned, xxhash64

from crewledger.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_column,
    list_sums,
    list_parent_indices,
    run_start_mask,
)
from crewledger.llm.boosting import BoostingParams, Forest, fit_forest
from crewledger.llm.corpus import read_table, select_texts, exclude_documents
from crewledger.llm.tasks import Columns, map_batches
from crewledger.llm.words import flatten_non_empty, split_words
from crewledger.sources.scratch import materialize

MIN_QUALITY_SCORE = 0.3
MAX_TRAINING_ROWS = 100_000
FOLDS = 5

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,",
    "symbols": bytes(set(string.punctuation.encode()) - set(b".,")),
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "bytes",
    "byte_entropy",
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "distinct_word_pairs",
    "top_word_pair",
    "words_per_line",
    "distinct_lines",
    "top_line",
)


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Compute a row of ``STATISTICS`` per text. Most are ratios; all are 0 for an empty text."""
    data, offsets = flatten_bytes(column)
    sizes = np.diff(offsets)
    texts = np.split(data, offsets[1:-1])
    byte_counts = np.stack([np.bincount(text, minlength=256) for text in texts])
    byte_freqs = _safe_ratio(byte_counts, sizes[:, None])
    stats = {
        name: byte_freqs[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    stats["bytes"] = sizes
    stats["byte_entropy"] = -(
        byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
    ).sum(axis=1)

    words, offsets = split_words(column)
    counts = np.diff(offsets)
    lengths = pc.binary_length(words).to_numpy()
    doc_index = list_parent_indices(offsets)
    stats["words"] = counts
    stats["word_length"] = _safe_ratio(list_sums(lengths, offsets), counts)
    stats["short_words"] = _safe_ratio(list_sums(lengths <= 3, offsets), counts)
    codes = _codes(words)
    stats["distinct_words"], stats["top_word"] = _distinct_and_top_shares(
        codes, doc_index, len(column)
    )
    same_doc = doc_index[1:] == doc_index[:-1]
    bigrams = _codes(pa.array((codes[:-1] << 32 | codes[1:])[same_doc]))
    ratios = _distinct_and_top_shares(bigrams, doc_index[1:][same_doc], len(column))
    stats["distinct_word_pairs"], stats["top_word_pair"] = ratios

    lines, offsets = flatten_non_empty(pc.split_pattern(column, "\n"))
    stats["words_per_line"] = _safe_ratio(counts, np.diff(offsets))
    ratios = _distinct_and_top_shares(
        _codes(lines), list_parent_indices(offsets), len(column)
    )
    stats["distinct_lines"], stats["top_line"] = ratios
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _distinct_and_top_shares(
    codes: np.ndarray, doc_index: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct items and the share of its most frequent item."""
    items = np.sort(doc_index << 32 | codes)
    run_starts = np.flatnonzero(run_start_mask(items))
    max_counts = np.zeros(num_docs, np.int64)
    np.maximum.at(
        max_counts, doc_index[run_starts], np.diff(run_starts, append=len(items))
    )
    totals = np.bincount(doc_index, minlength=num_docs)
    return _safe_ratio(
        np.bincount(doc_index[run_starts], minlength=num_docs), totals
    ), _safe_ratio(max_counts, totals)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array for every row, in one pass without a shuffle."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = compute_text_statistics(batch["text"])
        offsets = np.arange(len(features) + 1) * len(STATISTICS)
        return {
            "doc_id": batch["doc_id"],
            "statistics": to_list_column(features.ravel(), offsets),
        }

    return map_batches(
        select_texts(docs), featurize_batch, "doc_id long, statistics array<float>"
    )


def train_classifier(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest to ``labels`` (``doc_id``, ``quality``); values other than 0 and 1 are ignored.

    At most ``max_training_rows`` labelled documents are collected, sampled by a hash of their id,
    so the model does not depend on how the input is partitioned.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    examples = statistics.join(valid_labels, "doc_id")
    # Downsample before sorting, so the tasks send only slightly more rows in total than the limit.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    sample = (
        examples.filter(sample_key * examples.count() < 1.2 * max_training_rows)
        .orderBy(sample_key, "quality", "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    return fit_forest(
        _to_feature_matrix(sample["statistics"]), sample["quality"].to_numpy(), params
    )


def apply_classifier(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the document is of good quality."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": forest.predict(_to_feature_matrix(batch["statistics"])),
        }

    return map_batches(
        statistics, score_batch, "doc_id long, score double", sized_by=None
    )


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(column)[0].reshape(-1, len(STATISTICS))


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train on the labelled documents and score every row, including duplicate and empty ones.

    Scores depend only on the text, so identical texts tie. Without labels all scores are 0.5.
    """
    statistics = materialize(compute_document_statistics(docs))
    return apply_classifier(
        statistics, train_classifier(statistics, labels, max_training_rows)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Drop documents that score below ``min_score``, along with all rows that share their id."""
    return exclude_documents(
        docs, score_quality(docs, labels).filter(col("score") < min_score)
    )


def is_held_out() -> Column:
    """Return a predicate for the fifth of documents held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the labels in ``source``, excluding the holdout set."""
    return read_table(spark, source, "labels").filter(~is_held_out())


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's score and prediction, and whether it is in the holdout set."""
    scores = score_quality(
        read_table(spark, source), read_training_labels(spark, source)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
