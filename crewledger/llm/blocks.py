"""Partition a corpus into blocks of a few MB that tasks can process whole, in multiple passes."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from crewledger.llm.arrays import run_start_mask
from crewledger.llm.corpus import measure_corpus, select_texts
from crewledger.llm.routing import BucketRouter
from crewledger.llm.tasks import Columns, sort_by_all_columns, map_cogroups, map_groups

# Session config: bytes of text per block. A task needs about fifty times as much memory.
BLOCK_BYTES_CONF = "spark.crewledger.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 4 << 20
# Estimated per-row overhead, so that empty texts also count towards the block size.
_ROW_BYTES = 32


class DocumentBlocks:
    """Documents hash-partitioned by id, so that duplicates and sources are evenly distributed.

    Block contents and row order are deterministic, so a retried task sees the same input as the
    failed attempt. All passes within one query reuse the same shuffle. Rows are deduplicated by
    ``doc_id``; if their texts differ, the one that sorts first is kept.
    """

    def __init__(self, docs: DataFrame, *extra_cols: Column):
        spark, (num_docs, total_bytes) = docs.sparkSession, measure_corpus(docs)
        block_bytes = int(spark.conf.get(BLOCK_BYTES_CONF, str(_DEFAULT_BLOCK_BYTES)))
        num_blocks = (total_bytes + num_docs * _ROW_BYTES) // block_bytes + 1
        self.routes = BucketRouter.among(spark, num_blocks)
        block_id = pmod(xxhash64("doc_id"), num_blocks).cast("int")
        self._groups = self.routes.gather(
            select_texts(docs, *extra_cols).withColumn("block", block_id), "block"
        )

    def visit(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block, with its rows sorted by ``doc_id``."""
        return map_groups(self._groups, lambda block: func(_settled(block)), schema)

    def visit_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like ``visit``, but cogroup each block with the replies to the messages it sent."""
        return map_cogroups(
            self._groups,
            self.routes.gather(replies, "sender"),
            lambda block, block_replies: func(_settled(block), block_replies),
            schema,
        )


def _settled(block: pa.Table) -> pa.Table:
    sorted_block = sort_by_all_columns(block)
    return sorted_block.filter(run_start_mask(sorted_block["doc_id"].to_numpy()))


def get_block_number(block: pa.Table) -> int:
    """Return the number of the block that these rows belong to."""
    return block["block"][0].as_py()
