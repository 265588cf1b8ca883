"""Joins and unions for tables that may have skewed keys.

Nothing here forces a broadcast. Spark broadcasts a side whose measured size is under the
broadcast threshold, and otherwise shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from crewledger.operators.skew import (
    SkewedGroups,
    estimate_row_count,
    find_skewed_groups,
    skewed_groups_from_sizes,
)
from crewledger.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` so that hot keys can be split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from the join's own shuffles and nothing downstream relies on its partitioning. An aggregation
    on the same key, before or after the join, would silently disable this. Wrapping the keys in
    ``greatest(key, key)`` preserves their values but gives the join its own shuffles.

    Null keys hash to a single partition even when they cannot match. Set ``spread_nulls_by`` to a
    column of the same type as the keys to partition those rows by that column instead.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    equality_op = "<=>" if match_nulls else "="
    left_template = (
        f"{{0}} IS NOT NULL AND coalesce({{0}}, {spread_nulls_by})"
        if spread_nulls_by
        else "{0}"
    )
    join_condition = " AND ".join(
        f"{left_template.format(key)} {equality_op} greatest(_their_{key}, _their_{key})"
        for key in keys
    )
    right_aliases = {key: f"_their_{key}" for key in keys}
    joined_df = rows.join(
        table.withColumnsRenamed(right_aliases), expr(join_condition), how
    )
    return joined_df.selectExpr(
        *(
            f"greatest({name}, {name}) AS {name}" if name in keys else f"`{name}`"
            for name in joined_df.columns
            if name not in right_aliases.values()
        )
    )


@dataclass(frozen=True)
class Salting:
    """Adds a ``_salt`` join key with multiple values for hot keys and one value for the rest."""

    hot: SkewedGroups | None

    @classmethod
    def sampled(cls, rows: DataFrame, keys: Sequence[str]) -> Salting:
        """Detect hot keys in one sampling scan of ``rows``, skipping the scan for small tables."""
        return cls(find_skewed_groups(rows, keys, row_count=estimate_row_count(rows)))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values by hashing its ``id``."""
        return rows.withColumn("_salt", pmod(F.hash("id"), self._ways()))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return table.withColumn("_salt", explode(sequence(lit(0), self._ways() - 1)))

    def _ways(self) -> Column:
        return (
            when(self.hot.is_hot, self.hot.most_slices).otherwise(1)
            if self.hot
            else lit(1)
        )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    sizes: str | None = None,
) -> DataFrame:
    """Like ``lookup``, but salt hot keys before the shuffle. ``rows`` must have an ``id`` column.

    Salting handles skew without relying on AQE. It costs a sampling scan of the keys, unless
    ``table`` is small enough to broadcast or ``sizes`` names a column of ``table`` that holds the
    row count per key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    # Key types must match: hot keys are identified by hash, and int and bigint hash differently.
    if rows.select(keys).dtypes != table.select(keys).dtypes or fits_broadcast(table):
        return lookup(rows, table, keys, how)
    if sizes:
        salting = Salting(skewed_groups_from_sizes(table, keys, sizes))
    else:
        salting = Salting.sampled(rows, keys)
    if salting.hot is None:
        return lookup(rows, table, keys, how)
    return lookup(
        salting.scatter(rows), salting.copy(table), [*keys, "_salt"], how
    ).drop("_salt")


def with_known_size(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate if needed, so the planner knows its size before a join.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side of
    the join before learning the actual size. Unless the estimate is already small, the aggregate
    is written first. Spark then uses a broadcast join if it fits, and a shuffle join otherwise.
    """
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def find_unknown_keys(rows: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``column`` with no matching ``id`` in ``parent_df``.

    The result is usually small, so joining to it instead of a large parent avoids shuffling
    ``rows``.
    """
    distinct_keys = rows.select(column).dropna().distinct()
    return distinct_keys.join(
        parent_df.select(col("id").alias(column)), column, "left_anti"
    )


def flag_unknown_keys(
    rows: DataFrame,
    column: str,
    parent_df: DataFrame,
    flag_col: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, true where ``column`` is non-null and matches no ``id`` in ``parent_df``.

    A large parent requires an extra scan of the column. Pass ``among`` to run that scan on a
    cheaper DataFrame with the same values.
    """
    parent_keys = parent_df.select(col("id").alias(column), lit(False).alias(flag_col))
    if fits_broadcast(parent_keys):
        is_not_null = col(column).isNotNull()
        return lookup(rows, parent_keys, column).withColumn(
            flag_col, coalesce(flag_col, is_not_null)
        )
    unknown_keys = with_known_size(
        find_unknown_keys(rows if among is None else among, column, parent_df)
    )
    return lookup(rows, unknown_keys.withColumn(flag_col, lit(True)), column).fillna(
        False, [flag_col]
    )


def deduplicate_feed(
    feed_df: DataFrame, seen_df: DataFrame | None, seen_id_col: str = "id"
) -> DataFrame:
    """Deduplicate the feed by ``id`` and drop rows whose id is already in ``seen_df``."""
    deduped_df = feed_df.dropDuplicates(["id"])
    if seen_df is None:
        return deduped_df
    return deduped_df.join(
        seen_df.select(col(seen_id_col).alias("id")), "id", "left_anti"
    )
