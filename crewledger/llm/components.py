"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from crewledger.llm.corpus import salted_left_join, with_group_totals
from crewledger.llm.workspace import Workspace


def contract_to_stars(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Rewire edges (``high``, ``low``) until each node points to its component's minimum node.

    The result has one edge for every non-root node. The number of iterations is logarithmic in the
    component size, and no iteration collects all of a node's neighbours in a single task.
    """
    edges, num_changed = workspace.measured_table(
        edges.select("high", "low").distinct(), count("*")
    )
    while num_changed:
        next_edges = _small_star(_large_star(edges))
        edges, num_changed = workspace.measured_table(next_edges, count_if("moved"))
    return edges.select("high", "low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbors = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lower")
    )
    return salted_left_join(edges, min_neighbors, "low", spread_by="high").select(
        "high",
        coalesce("lower", "low").alias("low"),
        col("lower").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbor = col("low") == col("least")
    return (
        with_group_totals(edges, ["high"], spread_by="low", least=F.min("low"))
        .select(
            when(is_min_neighbor, col("high")).otherwise(col("low")).alias("high"),
            col("least").alias("low"),
            (col("moved") | ~is_min_neighbor).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
