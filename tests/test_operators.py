"""Test the distributed operators against pure Python reference implementations on random data."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql.functions import col, count, desc, lit, ntile

from crewledger.operators import hierarchy
from crewledger.operators.id_sets import IdCounts, count_rows_and_ids, find_new_rows
from crewledger.operators.numbering import (
    number_rows,
    number_rows_within_group,
    with_ntile,
)
from crewledger.operators.timeline import join_version_as_of
from crewledger.operators.updates import conform_to_schema, update_from, update_where
from crewledger.operators.windows import with_running_totals, with_adjacent_rows
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize, materialize_with_metrics
from tests.results import collect_by_key, rows


def make_bigint_df(session, values, *columns):
    return create_literal_df(
        session, values, dict.fromkeys(columns, "bigint")
    ).repartition(4)


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture(scope="module")
def grouped_rows():
    """Return sorted (group, order, id, amount) rows with key skew and nulls in non-ID columns."""
    rng = random.Random(3)
    records = [
        (
            rng.choice((7, 7, None, rng.randrange(100))),
            rng.choice((None, 1, 1, rng.randrange(9))),
            row_id,
            rng.choice((None, -2, 5)),
        )
        for row_id in rng.sample(range(10_000), 400)
    ]
    return sorted(records, key=nulls_first)


def group_by_key(records):
    return [list(group) for _, group in groupby(records, lambda row: row[0])]


def test_row_numbers_are_contiguous_across_partitions(cluster_like, grouped_rows):
    df = make_bigint_df(cluster_like, grouped_rows, "g", "o", "id", "amount")
    numbered_df = number_rows(df, ["g", "o", "id"], "n", after=2**40)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_by_key(numbered_df, "id", "n") == {
        row[2]: row_number for row_number, row in enumerate(grouped_rows, 2**40 + 1)
    }


def test_task_retries_do_not_affect_row_numbers_or_metrics(cluster_like):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flaky_df = cluster_like.range(0, 300, numPartitions=3).mapInArrow(
        fail_first_attempt, "id long"
    )
    materialized_df, metrics = materialize_with_metrics(flaky_df, rows=count("*"))
    assert materialized_df.count() == metrics["rows"] == 300
    assert rows(number_rows(flaky_df, [desc("id")], "n")) == [
        (i, 300 - i) for i in range(300)
    ]


def test_rows_are_numbered_within_groups(cluster_like, grouped_rows):
    df = make_bigint_df(cluster_like, grouped_rows, "g", "o", "id", "amount")
    assert collect_by_key(
        number_rows_within_group(df, ["g"], ["o", "id"], "n"), "id", "n", "group_size"
    ) == {
        row[2]: (row_number, len(group))
        for group in group_by_key(grouped_rows)
        for row_number, row in enumerate(group, 1)
    }


@pytest.mark.parametrize("tiles", [1, 4, 10])
def test_with_ntile_matches_builtin_ntile(cluster_like, tiles):
    sizes = [*range(1, 45), 1001]
    records = [(size, i * 7 % 3, -i) for size in sizes for i in range(size)]
    df = materialize(make_bigint_df(cluster_like, records, "size", "tied", "id"))
    result_df = with_ntile(
        df, "size", ["tied", "id"], tiles, "ours", len(records)
    ).select(
        "ours", ntile(tiles).over(Window.partitionBy("size").orderBy("tied", "id"))
    )
    assert [actual == expected for actual, expected in result_df.collect()] == [
        True
    ] * len(records)


def test_with_ntile_handles_empty_input(spark):
    result_df = with_ntile(
        make_bigint_df(spark, [], "g", "id"), "g", ["id"], 4, "tile", 0
    )
    assert result_df.dtypes[-1] == ("tile", "int") and result_df.isEmpty()


def test_running_totals_accumulate_across_partitions(cluster_like, grouped_rows):
    df = make_bigint_df(cluster_like, grouped_rows, "g", "o", "id", "amount")
    totals_df = with_running_totals(
        df, ["g"], ["o", "id"], {"n": lit(1), "sum": col("amount")}
    )
    expected = {}
    for group in group_by_key(grouped_rows):
        for row_number, row in enumerate(group, 1):
            amounts = [
                record[3] for record in group[:row_number] if record[3] is not None
            ]
            expected[row[2]] = (row_number, sum(amounts) if amounts else None)
    assert collect_by_key(totals_df, "id", "n", "sum") == expected


def test_adjacent_rows_are_found_across_partitions(cluster_like, grouped_rows):
    df = make_bigint_df(cluster_like, grouped_rows, "g", "o", "id", "amount")
    adjacent_df = with_adjacent_rows(df, ["g"], ["o", "id"], ["id", "amount"])
    expected = {}
    for group in group_by_key(grouped_rows):
        padded = [None, *(row[2:] for row in group), None]
        expected |= {row[2]: (padded[i], padded[i + 2]) for i, row in enumerate(group)}
    assert collect_by_key(adjacent_df, "id", "previous", "next") == expected


def test_as_of_join_handles_gaps_and_nested_overlaps(spark):
    rng = random.Random(5)
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(40)]
    versions = [
        (
            version_id,
            rng.randrange(12),
            rng.choice(days),
            rng.choice([*days, None, None]),
        )
        for version_id in range(120)
    ]
    schema = {
        "id": "bigint",
        "employee_id": "bigint",
        "date_from": "date",
        "date_to": "date",
    }
    events = [(emp_id, day) for emp_id in range(13) for day in days]
    events_df = create_literal_df(
        spark, events, {"employee_id": "bigint", "day": "date"}
    )

    def find_version(emp_id, day):
        candidates = [
            (start, version_id)
            for version_id, version_emp_id, start, end in versions
            if version_emp_id == emp_id and start <= day <= (end or day)
        ]
        return max(candidates)[1] if candidates else None

    joined_df = join_version_as_of(
        events_df, "day", create_literal_df(spark, versions, schema), ["id"]
    )
    assert rows(joined_df) == [
        (emp_id, day, find_version(emp_id, day)) for emp_id, day in events
    ]


def walk_manager_chain(managers, node):
    """Traverse up the manager chain and return the visited IDs and the ID where traversal stops."""
    path = []
    while node in managers and node not in path:
        path.append(node)
        node = managers[node]
    return path, node


def make_manager_graph(depth: int, cycle_length: int) -> dict[int, int | None]:
    """Build a rooted chain, a dangling chain, a cycle with an equally deep tail, and random edges."""
    rng = random.Random(depth)
    managers = {0: None} | {i: i - 1 for i in range(1, depth + 1)}
    managers |= {1000: 9999} | {1000 + i: 999 + i for i in range(1, depth + 1)}
    cycle = rng.sample(range(2500, 2900), cycle_length)
    managers |= dict(zip(cycle, [*cycle[1:], cycle[0]], strict=True))
    managers |= {2000: cycle[0]} | {2000 + i: 1999 + i for i in range(1, depth + 1)}
    return managers | {3000 + i: rng.choice([0, 1000, None, *cycle]) for i in range(20)}


# Cover depths on both sides of the per-pass hop limit, and cycle lengths that do and don't divide it.
@pytest.mark.parametrize(("depth", "loop"), [(2, 1), (3, 4), (15, 16), (16, 21)])
def test_hierarchy_operators_match_reference_traversal(spark, depth, loop):
    managers = make_manager_graph(depth, loop)
    edges_df = make_bigint_df(spark, managers.items(), "id", "manager_id").withColumn(
        "weight", col("id") + 1
    )
    traversals = {node: walk_manager_chain(managers, node) for node in managers}
    acyclic = {
        node: result for node, result in traversals.items() if result[1] not in managers
    }

    assert collect_by_key(
        hierarchy.find_roots(edges_df), "id", "root_id", "depth", "exit_id"
    ) == {
        node: (path[-1], len(path) - 1, exit_id)
        for node, (path, exit_id) in acyclic.items()
    }
    assert collect_by_key(hierarchy.find_cycle_members(edges_df), "id", "cycle_id") == {
        node: min(path)
        for node, (path, exit_id) in traversals.items()
        if exit_id == node
    }
    subtree_paths = {
        root: [path for path, _ in acyclic.values() if root in path] for root in acyclic
    }
    assert collect_by_key(
        hierarchy.compute_subtree_totals(edges_df, ["weight"]),
        "id",
        "weight",
        "levels_below",
    ) == {
        root: (
            sum(path[0] + 1 for path in paths),
            max(path.index(root) for path in paths),
        )
        for root, paths in subtree_paths.items()
    }


def test_id_sets_are_exact_at_word_boundaries_and_int64_limits(cluster_like):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]
    all_ids_df = make_bigint_df(cluster_like, zip(ids), "id")
    subset_df = make_bigint_df(cluster_like, zip(ids[::2]), "id")
    invalid_df = make_bigint_df(cluster_like, zip([63, 63, None, -1]), "id")

    assert rows(find_new_rows(all_ids_df, subset_df), "id") == ids[1::2]
    assert count_rows_and_ids(
        {"sound": all_ids_df, "faulty": invalid_df, "empty": subset_df.limit(0)}
    ) == {
        "sound": IdCounts(11, 11),
        "faulty": IdCounts(4, 2),
        "empty": IdCounts(0, 0),
    }


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = make_bigint_df(spark, [(1, 2), (5, 3), (None, 4)], "a", "b")
    swapped_df = update_where(df, col("a") > col("b"), {"a": col("b"), "b": col("a")})
    assert rows(swapped_df) == [(None, 4), (1, 2), (3, 5)]


def test_update_from_assigns_nulls_and_preserves_unmatched_rows(spark):
    target_df = make_bigint_df(spark, [(1, 10), (2, 20), (3, 30)], "id", "value")
    updates_df = make_bigint_df(spark, [(1, None), (2, 21), (9, 90)], "id", "value")
    assert rows(update_from(target_df, updates_df, "id")) == [
        (1, None),
        (2, 21),
        (3, 30),
    ]


def test_conform_to_schema_casts_orders_and_fills_columns(spark):
    conformed_df = conform_to_schema(
        make_bigint_df(spark, [(1, 2)], "extra", "b"), {"a": "date", "b": "string"}
    )
    assert conformed_df.dtypes == [("a", "date"), ("b", "string")]
    assert rows(conformed_df) == [(None, "2")]
