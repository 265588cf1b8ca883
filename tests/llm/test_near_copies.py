"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from crewledger.llm.components import contract_to_stars
from crewledger.llm.near_copies import (
    drop_near_duplicates,
    find_near_duplicates,
    near_copy_report,
    find_similar_pairs,
)
from crewledger.llm.rtree import CountVectorTree, meets_threshold
from crewledger.llm.workspace import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Rows,
    split_ascii_words,
    make_documents_df,
    random_words,
    read_stored_rows,
    random_text,
    collect_sorted_tuples,
)


def shingle_sets(rows: Rows, width: int = 5) -> dict[int, set]:
    doc_shingles = {}
    for doc_id, text in rows:
        words = split_ascii_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        doc_shingles[doc_id] = {
            hash(tuple(words[start : start + width])) for start in starts
        }
    return doc_shingles


def brute_force_near_duplicates(
    rows: Rows, threshold_pct: int = 80, width: int = 5
) -> list[tuple]:
    doc_shingles = shingle_sets(rows, width)
    component_ids = {doc_id: doc_id for doc_id in doc_shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(
        doc_shingles.items(), 2
    ):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        overlap = len(left_set & right_set) if low != high else 0
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            component_ids = {
                key: low if label == high else label
                for key, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(doc_shingles[doc_id]), component_ids[doc_id])
        for doc_id in doc_shingles
    )


def make_edge_case_corpus() -> Rows:
    """Build near-threshold clusters, an edit chain, templated texts, duplicates and edge cases."""
    rng = random.Random(7)

    def apply_random_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices("abc", k=pos % 2)
        return words

    word_lists = [
        apply_random_edits(random_words(seed % 3, 120), rng.randint(0, 9))
        for seed in range(300)
    ]
    for _ in range(40):
        word_lists.append(apply_random_edits(word_lists[-1], 2))
    word_lists += [
        random_words(5, 100) + random_words(1000 + seed, rng.randint(8, 30))
        for seed in range(80)
    ]
    word_lists += [
        random_words(6, 30_000),
        apply_random_edits(random_words(6, 30_000), 300),
    ]
    texts = [
        *map(" ".join, word_lists),
        *[random_text(8, 40)] * 60,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
    ]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_tree_search_returns_exactly_the_points_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    centroids = rng.poisson(2, (12, 40))
    points = (centroids[np.arange(700) % 12] + rng.poisson(0.3, (700, 40))).astype(
        np.uint8
    )
    sizes = points.sum(axis=1, dtype=int)
    is_eligible = np.arange(700) % 5 > 0
    threshold = Fraction(4, 5)
    tree = CountVectorTree(points, sizes, np.arange(700))
    for point, size in zip(points[:50], sizes):
        is_candidate = meets_threshold(
            np.minimum(points, point).sum(axis=1, dtype=int), size, sizes, threshold
        )
        matches = tree.search(point, size, threshold, is_eligible)
        assert sorted(matches) == np.flatnonzero(is_candidate & is_eligible).tolist()


def test_long_chain_and_hub_contract_to_stars(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in pairwise(chain)]
    edges += [(999, leaf) for leaf in range(500, 600)]
    with Workspace(spark) as workspace:
        stars_df = contract_to_stars(
            spark.createDataFrame(edges, "high long, low long"), workspace
        )
        expected = [(node, 0) for node in range(1, 100)]
        assert collect_sorted_tuples(stars_df) == expected + [
            (node, 500) for node in [*range(501, 600), 999]
        ]


def test_similarity_threshold_is_inclusive(spark):
    text_specs = {1: (1, 104), 2: (1, 84), 3: (2, 104), 4: (2, 83)}
    docs_df = make_documents_df(
        spark, [(doc_id, random_text(*spec)) for doc_id, spec in text_specs.items()]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(1,), (3,), (4,)]


@pytest.mark.parametrize(
    ("percent", "width", "tile"), [(80, 5, 1 << 20), (80, 5, 3000), (90, 2, 5000)]
)
def test_components_match_brute_force_across_tile_sizes(spread, percent, width, tile):
    rows = make_edge_case_corpus()
    docs_df = make_documents_df(spread, [*rows, *rows[:9], (None, rows[0][1])])
    result_df = find_near_duplicates(docs_df, percent / 100, width, tile)
    assert collect_sorted_tuples(result_df) == brute_force_near_duplicates(
        rows, percent, width
    )


def test_returns_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(spread):
    rows = make_edge_case_corpus()
    canonical_ids = {}
    expected = []
    for doc_id, shingles in sorted(shingle_sets(rows).items()):
        if shingles and canonical_ids.setdefault(frozenset(shingles), doc_id) != doc_id:
            expected.append((doc_id, canonical_ids[frozenset(shingles)], 1.0))
    for (left_set, left_id), (right_set, right_id) in combinations(
        canonical_ids.items(), 2
    ):
        overlap = len(left_set & right_set)
        if 5 * overlap >= 4 * (union_size := len(left_set) + len(right_set) - overlap):
            expected.append((right_id, left_id, overlap / union_size))
    assert collect_sorted_tuples(
        find_similar_pairs(make_documents_df(spread, rows), tile_shingles=3000)
    ) == sorted(expected)


def test_handles_empty_input_and_blank_texts(spark):
    assert (
        collect_sorted_tuples(find_near_duplicates(make_documents_df(spark, []))) == []
    )
    blank_df = make_documents_df(spark, [(1, None), (2, ""), (3, "")])
    assert collect_sorted_tuples(find_near_duplicates(blank_df)) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
    ]


def test_report_matches_brute_force(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    assert collect_sorted_tuples(
        near_copy_report(spark, str(source_dir))
    ) == brute_force_near_duplicates(read_stored_rows(source_dir))
