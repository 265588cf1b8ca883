"""Pack tokenized documents into training sequences using best-fit decreasing."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from crewledger.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from crewledger.llm.corpus import measure_corpus, read_table, select_texts
from crewledger.llm.tasks import Columns, group_round_robin, map_groups, map_batches
from crewledger.llm.tokenizing import (
    BYTE_BPE,
    END_OF_DOCUMENT,
    encoder_for,
    broadcast_tokenizer,
    tokenizer_path,
)

WINDOW = 2048
# A pool is packed by one task. Larger pools leave slightly less padding.
POOL_DOCUMENTS = 50_000
POOL_BYTES = 24 << 20

_ID_BYTES = 4


class OpenWindows:
    """Segment tree of partially filled windows, indexed by remaining capacity.

    Each node holds the maximum remaining capacity in its subtree, or 0. Finding the best fit
    therefore takes one descent, regardless of the number of windows.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        """Register a window with its remaining capacity."""
        self._with_room[capacity].append(window_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its id and capacity, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return window_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])


def pack_best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Pack positive lengths in the given order and return their window ids and offsets."""
    windows, num_windows = OpenWindows(window), 0
    window_ids, offsets = [], []
    for length in lengths:
        window_id, capacity = windows.take_tightest(length) or (num_windows, window)
        num_windows += window_id == num_windows
        window_ids.append(window_id)
        offsets.append(window - capacity)
        if capacity > length:
            windows.add(window_id, capacity - length)
    return window_ids, offsets


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the ids into full windows and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``ids`` as
    little-endian 32-bit integers. An empty text yields one piece containing only ``end_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
            batch["text"], end_id
        )
        doc_tokens = np.diff(offsets)
        counts = -(-doc_tokens // window)
        doc_index = list_parent_indices(lengths_to_offsets(counts))
        start = concat_ranges(0, counts) * window
        bounds = np.append(offsets[doc_index] + start, len(ids))
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "start": start,
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_index],
            "ids": to_binary_column(ids.astype("<u4", copy=False), bounds),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_texts(docs), split_batch, schema)


def compute_pool_count(docs: DataFrame) -> int:
    """Return the number of pools needed to keep each within the per-task limits."""
    num_docs, total_bytes = measure_corpus(docs)
    return max(num_docs // POOL_DOCUMENTS, total_bytes // POOL_BYTES) + 1


def assign_pieces_to_sequences(
    pieces: DataFrame, pools: int, window: int = WINDOW
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, preserving other columns.

    Pieces are hash-partitioned into pools, so each pool has the same length distribution and a
    long document is spread over many pools. Ties in length are broken by ``doc_id`` and ``start``.
    Sequence ids are unique but not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Pool p numbers its sequences p, p + pools, p + 2 * pools and so on.
    pool = pmod(xxhash64("doc_id", "start"), pools).cast("int")
    grouped = group_round_robin(
        pieces.withColumn("sequence_id", pool), "sequence_id", pools
    )
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_groups(grouped, partial(_pack_pool, pools, window), schema)


def _pack_pool(pools: int, window: int, pool: pa.Table) -> Columns:
    pool = pool.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    window_ids, offsets = pack_best_fit(pool["length"].to_numpy().tolist(), window)
    sequence_ids = pool["sequence_id"].to_numpy() + np.array(window_ids) * pools
    input_columns = dict(zip(pool.column_names, pool.columns))
    return {**input_columns, "sequence_id": sequence_ids, "offset": offsets}


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Tokenize, split and assign documents to sequences. Duplicate rows are each packed."""
    return assign_pieces_to_sequences(
        tokenize_and_split(docs, tokenizer, window), compute_pool_count(docs), window
    )


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence: ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, ``ids``.

    The ids are padded to the window size unless the token count is already a power of two.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    pad_hex = lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    padding = unhex(repeat(pad_hex, (padded_length - n_tokens).cast("int")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            concat(token_ids, padding).alias("ids"),
        )
    )


def build_packing_plan(
    docs: DataFrame, tokenizer: str, window: int = WINDOW
) -> DataFrame:
    """Pack like ``pack_documents``, but replace token ids with checksums to avoid shuffling ids."""
    pieces = tokenize_and_split(docs, tokenizer, window).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(pieces, compute_pool_count(docs), window)


def packing_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the position of every document piece in sequences of 2048 byte-level tokens."""
    return build_packing_plan(read_table(spark, source), tokenizer_path(BYTE_BPE))
