"""Near-duplicate detection: connected components of an exact Jaccard join on word shingles.

The join itself runs in count-vector R-trees (``rtree``). This module partitions the documents so
that every similar pair shares at least one tree and every tree fits in a task:

1. Documents with identical shingle sets form an equivalence class with one representative.
2. Documents that share one of their rarest shingles (``shingles``) are assigned to a *cell*.
3. A large cell is split into *tiles*. The cell's most typical document is replicated to each
   tile, which connects a cluster of any size without cross-tile comparisons.
4. Only documents still outside a cell's largest component are then queried against all its tiles.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from crewledger.llm.arrays import flatten_bytes
from crewledger.llm.components import contract_to_stars
from crewledger.llm.corpus import (
    read_table,
    salted_left_join,
    with_group_totals,
    exclude_documents,
)
from crewledger.llm.rtree import SetSimilarityJoin, meets_threshold
from crewledger.llm.shingles import build_shingle_profiles
from crewledger.llm.tasks import Columns, map_groups
from crewledger.llm.workspace import Workspace
from crewledger.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_SHINGLES = 1 << 20

# Fixed per-document overhead added to a tile's weight, measured in shingles.
_DOCUMENT_SHINGLES = 128
_MIN_SHINGLES_PER_TASK = 1 << 14
_PAIRS_SCHEMA = "doc_id long, other_id long, similarity double"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are connected if the
    Jaccard similarity of their shingles, compared by 64-bit hashes, is at least ``threshold``. A
    text with too few words is a single shingle; one without words matches nothing. Rows are
    deduplicated by ``doc_id``. ``tile_shingles`` limits task size and never changes the result.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, threshold, shingle_words, tile_shingles, workspace)
        stars = contract_to_stars(
            join.links(_build_intra_tile_groups(join.cells)), workspace
        )
        if join.most_tiles > 1:
            groups = _build_cross_tile_groups(join.cells, stars, tile_shingles)
            groups, row_count = workspace.measured_table(groups, count("*"))
            if row_count:
                stars = contract_to_stars(stars.union(join.links(groups)), workspace)

        roots = salted_left_join(
            join.classes, stars.toDF("class_id", "root"), "class_id", "doc_id"
        )
        return materialize(
            join.profiles.join(roots, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("root", "class_id", "doc_id").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return near-duplicate pairs as ``doc_id``, a smaller ``other_id`` and ``similarity``.

    Documents with identical shingle sets are paired only with the one with the smallest id, which
    represents them in all other pairs. A large cluster can still produce very many pairs; to get
    just the clusters, use ``find_near_duplicates``, which never enumerates the pairs.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, threshold, shingle_words, tile_shingles, workspace)
        exact_pairs = join.classes.filter("doc_id != class_id").select(
            "doc_id", "class_id", lit(1.0)
        )
        members = join.cells.withColumns(
            {"label": col("doc_id"), "parties": col("tiles")}
        )
        return materialize(
            join.pairs(_pair_queries_with_tiles(members, members))
            .distinct()
            .union(exact_pairs)
        )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, unchanged."""
    return exclude_documents(
        docs, find_near_duplicates(docs, threshold).filter("doc_id != component_id")
    )


def near_copy_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the near-duplicate cluster of every document."""
    return find_near_duplicates(read_table(spark, source))


class _SimilarityJoin:
    """Builds shingle profiles, equivalence classes and cells, and runs per-group similarity joins.

    A group is keyed by ``cell``, ``tile`` and ``party`` (the query bucket). Within a group, each
    document flagged ``asks`` is queried against those flagged ``indexed``.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        tile_shingles: int,
        workspace: Workspace,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.profiles = workspace.table(
            build_shingle_profiles(docs, shingle_words, self._threshold)
        )
        candidates = self.profiles.select("doc_id", "digest").dropna()
        classes = with_group_totals(
            candidates, ["digest"], "doc_id", class_id=F.min("doc_id")
        )
        self.classes = workspace.table(classes.drop("digest"))
        representatives = self.profiles.join(
            self.classes.filter("doc_id = class_id"), "doc_id", "semi"
        )
        cells = _assign_cells(
            representatives, self._threshold, tile_shingles, workspace
        )
        self.cells, self.most_tiles = workspace.measured_table(cells, F.max("tiles"))

    def links(self, groups: DataFrame) -> DataFrame:
        """Return edges between labels with the same connectivity as the groups' similar pairs."""
        find_edges = partial(_find_component_edges, self._threshold)
        return map_groups(self._gathered(groups), find_edges, "high long, low long")

    def pairs(self, groups: DataFrame) -> DataFrame:
        """Return the similar pairs within each group."""
        return map_groups(
            self._gathered(groups),
            partial(_find_group_pairs, self._threshold),
            _PAIRS_SCHEMA,
        )

    def _gathered(self, groups: DataFrame) -> GroupedData:
        shingle_sets = self.profiles.select("doc_id", "n_shingles", "shared").dropna()
        return groups.join(shingle_sets, "doc_id").groupBy("cell", "tile", "party")


def _assign_cells(
    representatives: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Return cell assignments: ``cell``, ``doc_id``, ``weight``, ``tile`` and the cell's ``tiles``.

    Candidates are pruned by positional filtering. All overlap between two similar documents lies
    at or after their rarest shared shingle. That suffix must be long enough to match the smallest
    document with the shingle and, in the smaller of the two, a document of its own size. The cell
    id is the document with the fewest rarer shingles, so a cluster's many shingles map to only a
    few cells.
    """
    size = col("n_shingles")
    suffix_size = col("n_shared") - col("place")
    postings = representatives.select(
        "doc_id",
        "n_shingles",
        "n_shared",
        posexplode("prefix").alias("place", "shingle"),
    )
    members = (
        with_group_totals(
            postings,
            ["shingle"],
            "doc_id",
            useful=(count("*") > 1)
            & F.max(meets_threshold(suffix_size, size, size, threshold)),
            smallest=F.min(size),
            cell=F.min(struct(size - suffix_size, "doc_id"))["doc_id"],
        )
        .filter(
            col("useful")
            & meets_threshold(suffix_size, size, col("smallest"), threshold)
        )
        .select(
            "cell", "doc_id", (col("n_shared") + _DOCUMENT_SHINGLES).alias("weight")
        )
        .distinct()
    )
    members, total_weight = workspace.measured_table(members, F.sum("weight"))
    # To limit skew, also split a cell that exceeds one task's share of the total work.
    weight_per_task = total_weight // int(
        representatives.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = ceil(
        F.sum("weight")
        / min(tile_shingles, max(weight_per_task, _MIN_SHINGLES_PER_TASK))
    )
    with_tile_counts = with_group_totals(members, ["cell"], "doc_id", tiles=tiles)
    return with_tile_counts.withColumn("tile", _hash_bucket("tiles"))


def _build_intra_tile_groups(cells: DataFrame) -> DataFrame:
    """Build one join group per tile, adding the pivot document whose id is the cell id."""
    pivots = cells.filter("tiles > 1").select(
        "cell", "tile", col("cell").alias("doc_id")
    )
    return (
        cells.select("cell", "tile", "doc_id")
        .union(pivots.distinct())
        .selectExpr(
            "*", "0L AS party", "doc_id AS label", "true AS asks", "true AS indexed"
        )
    )


def _build_cross_tile_groups(
    cells: DataFrame, stars: DataFrame, tile_shingles: int
) -> DataFrame:
    """Pair each tile of a split cell with the documents outside the cell's largest component."""
    members = (
        cells.filter("tiles > 1")
        .join(stars.toDF("doc_id", "label"), "doc_id", "left")
        .withColumn("label", coalesce("label", "doc_id"))
    )
    cell_stats = (
        members.groupBy("cell", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max(struct("weight", "label"))["label"].alias("main"),
            ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("parties"),
        )
    )
    members = salted_left_join(members, cell_stats, "cell", "doc_id").filter(
        "parties > 0"
    )
    return _pair_queries_with_tiles(members.filter("label != main"), members)


def _pair_queries_with_tiles(queries: DataFrame, indexed: DataFrame) -> DataFrame:
    """Hash a cell's queries into ``parties`` buckets and pair each with every indexed tile."""
    indexed = indexed.withColumn("party", _explode_buckets("parties")).withColumn(
        "asks", lit(False)
    )
    queries = queries.withColumns({"party": _hash_bucket("parties"), "asks": lit(True)})
    return indexed.unionByName(
        queries.withColumn("tile", _explode_buckets("tiles"))
    ).selectExpr(
        "cell", "tile", "party", "doc_id", "label", "asks", "NOT asks AS indexed"
    )


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("doc_id", "cell"), col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _prepare_group_join(
    meeting: pa.Table, threshold: Fraction
) -> tuple[SetSimilarityJoin, np.ndarray, np.ndarray]:
    """Return a group's similarity join, its query row indices and the label of every row."""
    data, offsets = flatten_bytes(meeting["shared"])
    tokens = data.view(np.int64)
    sizes = meeting["n_shingles"].to_numpy()
    members, queries = (
        np.flatnonzero(meeting[flag].to_numpy()) for flag in ("indexed", "asks")
    )
    join = SetSimilarityJoin(
        tokens, offsets // tokens.itemsize, sizes, members, threshold
    )
    return join, queries, meeting["label"].to_numpy()


def _find_component_edges(threshold: Fraction, meeting: pa.Table) -> Columns:
    join, queries, labels = _prepare_group_join(meeting, threshold)
    roots = join.unite(queries, labels)
    return {"high": labels[roots != labels], "low": roots[roots != labels]}


def _find_group_pairs(threshold: Fraction, meeting: pa.Table) -> Columns:
    join, queries, labels = _prepare_group_join(meeting, threshold)
    query, other, overlap = np.fromiter(join.pairs(queries, labels), (np.int64, 3)).T
    sizes = meeting["n_shingles"].to_numpy()
    similarity = overlap / (sizes[query] + sizes[other] - overlap)
    return {
        "doc_id": labels[query],
        "other_id": labels[other],
        "similarity": similarity,
    }
