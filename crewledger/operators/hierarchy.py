"""Traverse reporting hierarchies of any depth, allowing for dangling references and cycles.

Every operator takes rows with a unique ``id`` and a ``manager_id``, and uses pointer jumping.
Each node's ``up`` column points to the ancestor one stride above it. An iteration follows these
pointers several times, multiplying the stride, so a chain of n edges takes about log(n)
iterations. Each iteration keeps at most one row per node; the transitive closure is never built.
Iterations are materialized to shared storage, so query plans stay short and executor loss
recomputes at most one. Pointers converge on the top of the hierarchy, so hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode, when

from crewledger.operators.joins import Salting, fits_broadcast, lookup, union_all
from crewledger.operators.skew import SkewedGroups, skewed_groups_from_sizes
from crewledger.operators.updates import column_types
from crewledger.sources.scratch import materialize, materialize_with_metrics

# Stride multiplier per iteration. A factor of 4 needs half as many writes as pointer doubling.
_GROWTH_FACTOR = 4


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root and its depth below that root.

    Returns ``id``, ``root_id``, ``depth`` and ``exit_id``, which is the root's ``manager_id``:
    null, or an id missing from ``edges``. Nodes in a cycle, or leading into one, are excluded.
    """
    active_df = edges.selectExpr(
        "id", "id AS root_id", "0L AS depth", "manager_id AS up"
    )
    resolved_dfs: list[DataFrame] = []
    for iteration in count(1):
        join_ancestor = _make_ancestor_join(
            active_df, union_all([active_df, *resolved_dfs])
        )
        for _ in range(_GROWTH_FACTOR - 1):
            active_df = join_ancestor(active_df).selectExpr(
                "id",
                "coalesce(above.root_id, root_id) AS root_id",
                "depth + coalesce(above.depth + 1, 0) AS depth",
                "if(above IS NULL, up, above.up) AS up",
            )
        # A node with less than this iteration's maximum depth has reached its root.
        max_depth = _GROWTH_FACTOR**iteration - 1
        reached_root = col("depth") < max_depth
        state_df, metrics = materialize_with_metrics(
            active_df, deepest=F.max(when(reached_root, col("depth")))
        )
        resolved_dfs.append(state_df.filter(reached_root))
        active_df = state_df.filter(~reached_root)
        # Depths are contiguous, so if no node resolved at max_depth - 1, only cycles remain.
        if metrics["deepest"] != max_depth - 1:
            break
    return union_all(resolved_dfs).withColumnRenamed("up", "exit_id")


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` over each node and all of its descendants.

    Returns ``id``, ``levels_below`` and the measures. Each node holds a partial sum over the nodes
    fewer than ``stride`` levels below it. An iteration propagates that sum to the next few
    ancestors at multiples of ``stride``, whose sums then cover ``next_stride`` levels. Nodes in a
    cycle, or leading into one, are excluded.
    """
    types = column_types(nodes)
    active_df = nodes.selectExpr(
        "id", "manager_id AS up", "0L AS levels_below", *measures
    )
    sum_exprs = [F.sum(name).cast(types[name]).alias(name) for name in measures]
    resolved_dfs: list[DataFrame] = []
    for iteration in count(1):
        stride = _GROWTH_FACTOR ** (iteration - 1)
        next_stride = _GROWTH_FACTOR**iteration
        join_ancestor = _make_ancestor_join(active_df, active_df.select("id", "up"))
        paths_df = active_df.selectExpr("*", "array(id) AS path")
        for _ in range(_GROWTH_FACTOR - 1):
            paths_df = join_ancestor(paths_df).selectExpr(
                "id",
                "concat(path, array(up)) AS path",
                "above.up",
                "levels_below",
                *measures,
            )
        is_self = col("hop") == 0
        totals_df = (
            paths_df.drop("id")
            .select("*", posexplode("path").alias("hop", "id"))
            .filter(col("id").isNotNull())
            .groupBy("id")
            .agg(
                F.max(when(is_self, col("up"))).alias("up"),
                F.max(col("levels_below") + col("hop") * stride).alias("levels_below"),
                *sum_exprs,
                F.max(is_self).alias("known"),
            )
            .filter("known")
            .drop("known")
        )
        reached_root = col("up").isNull()
        at_depth_limit = col("levels_below") == next_stride - 1
        state_df, metrics = materialize_with_metrics(
            totals_df, growing=count_if(reached_root & at_depth_limit)
        )
        resolved_dfs.append(state_df.filter(reached_root & ~at_depth_limit))
        active_df = state_df.filter(~reached_root | at_depth_limit)
        if not metrics["growing"]:
            break
    return union_all(resolved_dfs).drop("up")


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return the ``id`` of every node in a cycle, with the cycle's minimum id as ``cycle_id``.

    Each iteration prunes nodes whose path terminates or that have no incoming pointer, since they
    cannot be in a cycle, and propagates the minimum id seen. Once an iteration prunes no node and
    lowers no id, only cycles remain.
    """
    state_df = edges.selectExpr("id", "manager_id AS up", "id AS cycle_id").dropna()
    previous_count = None
    while True:
        join_ancestor = _make_ancestor_join(state_df, state_df, "inner")
        active_df = state_df.join(
            state_df.selectExpr("up AS id").distinct(), "id", "left_semi"
        )
        active_df = active_df.selectExpr("*", "cycle_id AS before")
        for _ in range(_GROWTH_FACTOR - 1):
            active_df = join_ancestor(active_df).selectExpr(
                "id",
                "above.up",
                "least(cycle_id, above.cycle_id) AS cycle_id",
                "before",
            )
        active_df, metrics = materialize_with_metrics(
            active_df,
            remaining=F.count("*"),
            lowered=count_if(col("cycle_id") < col("before")),
        )
        state_df = active_df.drop("before")
        if metrics["remaining"] in (0, previous_count) and not metrics["lowered"]:
            return state_df.drop("up")
        previous_count = metrics["remaining"]


def _make_ancestor_join(
    active_df: DataFrame, state_df: DataFrame, how: str = "left"
) -> Callable[[DataFrame], DataFrame]:
    """Build one iteration's join function, which adds the state of node ``up`` as ``above``."""
    ancestors = state_df.selectExpr("id AS up", "struct(* EXCEPT (id)) AS above")
    # Key types must match: hot keys are identified by hash, and int and bigint hash differently.
    can_salt = active_df.select("up").dtypes == ancestors.select("up").dtypes
    hot_keys = (
        _find_hot_ancestors(active_df, ancestors)
        if can_salt and not fits_broadcast(ancestors)
        else None
    )
    if hot_keys is None:
        return lambda df: lookup(df, ancestors, "up", how, spread_nulls_by="id")
    salting = Salting(hot_keys)
    return lambda df: lookup(
        salting.scatter(df),
        salting.copy(ancestors),
        ["up", "_salt"],
        how,
        spread_nulls_by="id",
    ).drop("_salt")


def _find_hot_ancestors(
    active_df: DataFrame, ancestors: DataFrame
) -> SkewedGroups | None:
    """Find ancestors that are hot keys on any hop of an iteration, propagating only row counts."""
    hop_counts = [
        active_df.dropna(subset="up").groupBy("up").agg(F.count("*").alias("visitors"))
    ]
    for _ in range(_GROWTH_FACTOR - 2):
        next_hop = (
            hop_counts[-1].join(ancestors, "up").select("above.up", "visitors").dropna()
        )
        hop_counts.append(
            next_hop.groupBy("up").agg(F.sum("visitors").alias("visitors"))
        )
    max_counts = (
        union_all(hop_counts).groupBy("up").agg(F.max("visitors").alias("visitors"))
    )
    return skewed_groups_from_sizes(materialize(max_counts), ["up"], "visitors")
