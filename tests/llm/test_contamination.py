"""Test benchmark decontamination against a reference edit distance. All items are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.arrays import splitmix64
from crewledger.llm.cgk import ItemIndex, substring_edit_distance, cgk_embed
from crewledger.llm.contamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    make_documents_df,
    random_words,
    read_stored_rows,
    random_text,
    collect_sorted_tuples,
)


def min_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(to_arrow_table(items, "item_id"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == min_edit_distance(pattern, text)


def test_cgk_walks_resynchronize_after_deletion():
    original = splitmix64(np.arange(1, 62, dtype=np.uint64))
    symbols = np.concatenate([original, np.delete(original, 5), original])
    embeddings = cgk_embed(
        symbols, np.array([0, 61]), np.array([60, 121]), steps=100, walks=200
    )
    assert (embeddings[..., 0] == embeddings[..., 1]).mean() > 0.6


def test_finds_edited_items_at_target_recall_without_false_positives():
    rng = random.Random(1)
    items = [
        random_words(seed, rng.choice([3, 7, 15, 24, 40, 60, 150]), 300)
        for seed in range(60)
    ]
    texts, expected = [], set()
    for doc_id in range(600):
        item = items[doc_id % 60]
        words = list(item)
        for _ in range(round(len(item) * rng.choice([0, 0.1, 0.2, 0.2, 0.4]))):
            pos = rng.randrange(len(words))
            edit_type = rng.randrange(3)
            words[pos : pos + (edit_type > 0)] = random_words(
                pos, int(edit_type < 2), 300
            )
        words = (
            random_words(1000 + doc_id, doc_id % 30, 300)
            + words
            + random_words(doc_id + 2000, doc_id % 7)
        )
        texts.append(" ".join(words))
        if (distance := min_edit_distance(item, words)) <= len(item) // 5:
            expected.add((doc_id, doc_id % 60, distance, len(item)))

    index = ItemIndex(pa.array(map(" ".join, items)), edit_share=0.2, recall=0.99)
    matches = set(map(tuple, index.search(pa.array(texts)).T.tolist()))
    assert matches <= expected
    assert len(expected) > 400 and len(matches) >= 0.98 * len(expected)
    assert all(distance > 0 for _, _, distance, _ in expected - matches)


def test_handles_edge_case_documents_and_items_across_slices(spark):
    item_a = random_text(1, 20) + " école"
    item_b = random_text(2, 30)
    items = [
        (1, item_a),
        (1, item_a),
        (2, item_b),
        (3, item_b),
        (4, None),
        (5, "?!"),
        (None, "zzz"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *[(1, "“" + item_a.upper().replace(" ", ",\n") + "”—" + item_a)] * 2,
        (2, f"{random_text(3, 60_000)} {item_b.replace(' ', ' extra ', 2)}"),
        (3, item_b[:80]),
        (4, item_b[80:]),
        (None, item_a),
    ]
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), slice_bytes=400
    )
    assert collect_sorted_tuples(matches_df) == [
        (1, 1, 0, 21),
        (1, 1, 0, 21),
        (2, 2, 2, 30),
        (2, 3, 2, 30),
    ]


def test_drops_contaminated_documents_and_handles_empty_inputs(spark):
    docs_df = make_documents_df(
        spark, [(1, random_text(1, 50)), (2, random_text(2, 50)), (3, None)]
    )
    benchmark_df = make_benchmark_df(spark, [(0, random_text(1, 20))])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == [(2,), (3,)]
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 3
    assert drop_contaminated(make_documents_df(spark, []), benchmark_df).count() == 0


def test_report_has_all_exact_matches_and_correct_distances(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    docs, items = (
        {
            key: re.findall(r"[^\W_]+", text.lower())
            for key, text in read_stored_rows(source_dir, name)
        }
        for name in ("documents", "benchmark")
    )
    report = collect_sorted_tuples(contamination_report(spark, str(source_dir)))
    normalized_texts = {
        doc_id: f" {' '.join(words)} " for doc_id, words in docs.items()
    }
    exact_matches = {
        (doc_id, item_id)
        for item_id, words in items.items()
        for doc_id in docs
        if f" {' '.join(words)} " in normalized_texts[doc_id]
    }
    assert exact_matches and exact_matches == {row[:2] for row in report if row[2] == 0}
    assert all(
        min_edit_distance(items[row[1]], docs[row[0]]) == row[2] for row in report
    )
