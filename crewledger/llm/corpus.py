"""Helpers for reading, measuring and filtering a table of documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from crewledger.sources.scratch import materialize_with_metrics

# Broadcast up to this many ids (about 100 MB as a hash table) to avoid shuffling the corpus.
MAX_BROADCAST_IDS = 2_000_000
# Every map task emits the set of salts it saw for each key, so keep the number of salts small.
_MAX_SALTS = 1024


def read_table(
    spark: SparkSession, base_path: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``base_path``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Drop null ids; treat null texts as empty."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols,
    )


def measure_corpus(docs: DataFrame) -> tuple[int, int]:
    """Return the document count and the total text size in UTF-8 bytes."""
    num_docs, total_bytes = (
        select_texts(docs).agg(count("*"), F.sum(octet_length("text"))).first()
    )
    return num_docs, total_bytes or 0


def exclude_documents(
    docs: DataFrame,
    excluded_docs: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_docs``, keeping all columns.

    The ids are counted first. A small set is broadcast to avoid shuffling the text; a large one
    falls back to a shuffle join.
    """
    excluded_ids, metrics = materialize_with_metrics(
        excluded_docs.select("doc_id"), rows=count("*")
    )
    if metrics["rows"] <= max_broadcast_ids:
        excluded_ids = broadcast(excluded_ids)
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.join(
        excluded_ids, docs_with_id["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def with_group_totals(
    df: DataFrame, group_keys: Sequence[str], spread_by: str, **aggregations: Column
) -> DataFrame:
    """Add group aggregates to each row, tolerating skewed groups. The keys must not be null.

    A window function would send a whole group to one task. Instead, rows are salted by
    ``spread_by``, groups are pre-aggregated map-side, and each result is replicated only to the
    salts that occur in its group.
    """
    salted = df.withColumn("_salt", _salt(df, spread_by))
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    aggregated = salted.groupBy(*group_keys).agg(
        *agg_exprs, collect_set("_salt").alias("_salt")
    )
    replicated = aggregated.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*group_keys, "_salt"]).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key to mitigate skew."""
    salted = df.withColumn("_salt", _salt(df, spread_by))
    replicated = salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def _salt(df: DataFrame, column: str) -> Column:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(column), min(num_partitions, _MAX_SALTS)).cast("int")
