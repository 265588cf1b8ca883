"""Exact set operations on the ids of very large tables, using bitmaps to reduce shuffle size.

Ids are packed into 64-bit words, one bit per id. Ids are mostly sequential, so adjacent ids share
a file and a word, and map-side aggregation reduces the row count by up to 64x. Sparse ids take
one word each, which is no worse than shuffling the ids themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count, expr

from crewledger.operators.joins import union_all
from crewledger.sources.scratch import materialize
from crewledger.sources.snapshot import Tables

_WORD_INDEX_SQL = "shiftright(id, 6)"
_BIT_MASK_SQL = "shiftleft(1L, CAST(id & 63 AS int))"


@dataclass(frozen=True)
class IdCounts:
    """Row count and distinct non-null id count of a table."""

    rows: int = 0
    distinct_ids: int = 0

    @property
    def is_key(self) -> bool:
        """Whether all ids are unique and non-null."""
        return self.rows == self.distinct_ids


def count_rows_and_ids(tables: Tables) -> dict[str, IdCounts]:
    """Count the rows and distinct non-null ids of each table in a single job."""
    id_bits = union_all(
        table.selectExpr(
            f"{index} AS source",
            f"{_WORD_INDEX_SQL} AS word",
            f"{_BIT_MASK_SQL} AS bit",
        )
        for index, table in enumerate(tables.values())
    )
    counts_df = (
        id_bits.groupBy("source", "word")
        .agg(count("*").alias("rows"), bit_count(bit_or("bit")).alias("ids"))
        .groupBy("source")
        .sum("rows", "ids")
    )
    counts = {
        source: IdCounts(n_rows, n_ids or 0)
        for source, n_rows, n_ids in counts_df.collect()
    }
    return {name: counts.get(index, IdCounts()) for index, name in enumerate(tables)}


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of ``incoming_df`` whose ``id`` is not in ``existing_df``.

    A bitmap of the new ids is materialized first. If it is small, as when most incoming ids
    already exist, Spark broadcasts it and the incoming rows are never shuffled.
    """
    incoming_bits = incoming_df.selectExpr(
        f"{_WORD_INDEX_SQL} AS _word", f"{_BIT_MASK_SQL} AS offered", "0L AS held"
    )
    new_bits = materialize(
        incoming_bits.union(
            existing_df.selectExpr(_WORD_INDEX_SQL, "0L", _BIT_MASK_SQL)
        )
        .groupBy("_word")
        .agg(expr("bit_or(offered) & ~bit_or(held)").alias("_new"))
        .filter(col("_new") != 0)
    )
    return incoming_df.join(
        new_bits,
        expr(f"{_WORD_INDEX_SQL} = _word AND {_BIT_MASK_SQL} & _new != 0"),
        "left_semi",
    )
