"""Weighted rendezvous hashing of records to shards, using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    crc32,
    from_json,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from crewledger.llm.corpus import read_table, select_texts
from crewledger.operators.numbering import number_rows_within_group

SHARDS = 40
# Assumed storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def shard_for_key(key_col: str, weights: Sequence[float]) -> Column:
    """Return the key's shard number, choosing shard ``i`` in proportion to ``weights[i]``.

    Each shard gets an exponentially distributed score from a hash of the key and the shard number,
    and the lowest score is selected. Scores are independent of the other shards, so adding a shard
    or raising its weight only moves records into that shard, and setting a weight to zero only
    moves that shard's records out.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    active_shards = [
        {"shard": shard, "weight": weight}
        for shard, weight in enumerate(weights)
        if weight
    ]
    shards = from_json(
        lit(json.dumps(active_shards)), "array<struct<shard int, weight double>>"
    )

    def score_shard(shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_col, shard["shard"]), 12) + 0.5
        ) / 2.0**52
        score = -log(uniform) / shard["weight"]
        return struct(score.alias("wait"), shard["shard"].alias("shard"))

    return array_min(transform(shards, score_shard))["shard"]


def assign_shards(
    records_df: DataFrame, weights: Sequence[float], key_col: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based row number within the shard.

    Slots are ordered by a hash of the key, which gives each shard a deterministic pseudorandom
    order, and are numbered in parallel across tasks. Rows with duplicate keys get the same shard
    and adjacent slots. Rows with a null key are dropped. Existing ``shard`` and ``slot`` columns
    are replaced.
    """
    keyed_df = records_df.filter(col(key_col).isNotNull()).drop("shard", "slot")
    sharded_df = keyed_df.select(
        struct("*").alias("record"),
        shard_for_key(key_col, weights).alias("shard"),
        col(key_col).alias("key"),
    )
    numbered_df = number_rows_within_group(
        sharded_df, ["shard"], [xxhash64("key"), "key"], "slot"
    )
    return numbered_df.select("record.*", "shard", (col("slot") - 1).alias("slot"))


def write_shards(
    records_df: DataFrame, path: str, weights: Sequence[float], key_col: str = "doc_id"
) -> None:
    """Write a new Parquet partition per shard. Reading its files in name order gives slot order."""
    sharded_df = records_df.filter(col(key_col).isNotNull()).withColumn(
        "shard", shard_for_key(key_col, weights)
    )
    sharded_df.orderBy("shard", xxhash64(key_col), key_col).write.partitionBy(
        "shard"
    ).parquet(path)


def shard_manifest(spark: SparkSession, source: str, shards: int = SHARDS) -> DataFrame:
    """Return each document's equal-weight shard and slot, and its shard if one more were added."""
    records_df = select_texts(read_table(spark, source)).select(
        "doc_id",
        (octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", [1.0] * (shards + 1))
    return assign_shards(records_df, [1.0] * shards).withColumn(
        "grown_shard", shard_after_resize
    )
