"""Score documents with a Stupid Backoff language model built from corpus-wide n-gram counts.

The plan is relational: explode the documents into n-grams, aggregate them into a hash-partitioned
count table, join the table back to the n-grams, and sum the scores per document. ``tally``
shuffles the rows between these steps in packed form. Counts are never pruned or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from crewledger.llm.arrays import (
    hash_multipliers,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from crewledger.llm.blocks import DocumentBlocks
from crewledger.llm.corpus import read_table
from crewledger.llm.routing import unpack_replies
from crewledger.llm.tally import PartitionedCounter
from crewledger.llm.tasks import Columns
from crewledger.llm.words import hash_words, hash_ngrams

ORDER = 3
BACKOFF_FACTOR = 0.4

# About one n-gram in a million shares its count with another because of a hash collision.
_KEY_BITS = 40
_BEGIN, _END = hash_multipliers(2)
_SCORES_SCHEMA = "doc_id long, n_tokens long, log10_score double"


def score_documents(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF_FACTOR,
    counted: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log10_score`` and ``perplexity`` for every document.

    Tokens are the words, with ASCII letters lowercased, plus an end token; an empty text has only
    the end token. A token's score is the relative frequency of the longest known n-gram ending in
    it, multiplied by ``backoff`` for each context word dropped. Unigrams use add-one smoothing,
    so that out-of-vocabulary words have a score.

    The model is trained on the documents where ``counted`` is true, by default all. Scoring is
    leave-one-out: a document's own counts are excluded, as otherwise all its n-grams would be
    known and gibberish would score best. Rows with a duplicate ``doc_id`` count once.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    counted = lit(True) if counted is None else coalesce(counted, lit(False))
    blocks = DocumentBlocks(docs, counted.alias("counted"))
    model = _BackoffModel(PartitionedCounter(blocks.routes, _KEY_BITS), order, backoff)
    scored = blocks.visit_with(
        model.tally.totals(blocks, model.count), model.score, _SCORES_SCHEMA
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -col("log10_score") / col("n_tokens"))
    )


def perplexity_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model of all other documents."""
    return score_documents(read_table(spark, source))


@dataclass(frozen=True)
class _BlockNgrams:
    """The n-grams of a block of documents, whose token ranges are given by ``offsets``.

    For each order from 1 up, ``ends`` holds the index of each n-gram's last token, and ``rows``
    holds its index into the distinct ``keys``. The first key, 0, is for the total token count.
    """

    offsets: np.ndarray
    keys: np.ndarray
    ends: list[np.ndarray]
    rows: list[np.ndarray]


@dataclass(frozen=True)
class _BackoffModel:
    tally: PartitionedCounter
    order: int
    backoff: float

    def count(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's n-gram keys and their partial counts."""
        ngrams = self._explode(block)
        counted = block["counted"].to_numpy()
        token_mask = counted[list_parent_indices(ngrams.offsets)]
        counts = np.zeros(len(ngrams.keys), np.int64)
        counts[0] = (np.diff(ngrams.offsets) - 1)[counted].sum()
        for ends, rows in zip(ngrams.ends, ngrams.rows):
            counts += np.bincount(rows[token_mask[ends]], minlength=len(counts))
        return ngrams.keys, counts

    def score(self, block: pa.Table, replies: pa.Table) -> Columns:
        """Sum the log10 token scores per document, given global counts of the block's n-grams."""
        ngrams = self._explode(block)
        totals = unpack_replies(replies)
        counted = block["counted"].to_numpy()
        doc_indices = list_parent_indices(ngrams.offsets)
        n_tokens = np.diff(ngrams.offsets) - 1

        def count_in_other_docs(ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
            _, inverse, in_doc_counts = np.unique(
                doc_indices[ends] * len(totals) + rows,
                return_inverse=True,
                return_counts=True,
            )
            counts = np.zeros(len(doc_indices), np.int64)
            counts[ends] = (
                totals[rows] - in_doc_counts[inverse] * counted[doc_indices[ends]]
            )
            return counts

        lower_order_counts = count_in_other_docs(ngrams.ends[0], ngrams.rows[0])
        scores = (lower_order_counts + 1) / (totals[0] - n_tokens * counted + 1)[
            doc_indices
        ]
        for ends, rows in zip(ngrams.ends[1:], ngrams.rows[1:]):
            higher_order_counts = count_in_other_docs(ends, rows)
            ngram_counts = higher_order_counts[ends]
            context_counts = np.maximum(lower_order_counts[ends - 1], 1)
            frequency = np.minimum(ngram_counts / context_counts, 1)
            scores[ends] = np.where(
                ngram_counts > 0, frequency, self.backoff * scores[ends]
            )
            lower_order_counts = higher_order_counts
        scores[ngrams.offsets[:-1]] = 1
        log10_score = np.bincount(doc_indices, np.log10(scores))
        return {
            "doc_id": block["doc_id"],
            "n_tokens": n_tokens,
            "log10_score": log10_score,
        }

    def _explode(self, block: pa.Table) -> _BlockNgrams:
        words, word_offsets = hash_words(block["text"])
        lengths = np.diff(word_offsets) + 2
        offsets = lengths_to_offsets(lengths)
        tokens = np.full(offsets[-1], _END)
        tokens[offsets[:-1]] = _BEGIN
        tokens[concat_ranges(offsets[:-1] + 1, lengths - 2)] = words

        ends, keys = [], [np.zeros(1, np.int64)]
        for context_length in range(self.order):
            starts = concat_ranges(
                offsets[:-1], np.maximum(lengths - context_length, 0)
            )
            keys.append(
                self.tally.keys(hash_ngrams(tokens, context_length + 1)[starts])
            )
            ends.append(starts + context_length)
        split_indices = lengths_to_offsets([len(order_keys) for order_keys in keys])[
            1:-1
        ]
        keys, rows = np.unique(np.concatenate(keys), return_inverse=True)
        return _BlockNgrams(offsets, keys, ends, np.split(rows, split_indices)[1:])
