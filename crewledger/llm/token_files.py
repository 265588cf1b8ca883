"""Store a corpus's token ids as compressed files, sorted by ascending ``doc_id``.

A token store is a directory with two tables. Spark writes both, so any storage backend works and
task retries leave no partial output. Parquet is only the container; ids are ``pfor``-encoded.

``segments``
    One file per ``doc_id`` range. Each row holds several complete documents: their ``doc_ids``
    and ``lengths``, the encoded ``blocks``, the ``block_starts`` index, and the ``offset`` of the
    row's first token within the file. ``file`` is the file's first ``doc_id``.
``files``
    One row per file, with its ``start`` offset in the global token stream. This table is written
    last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from crewledger.llm import pfor
from crewledger.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    iter_batch_slices,
)
from crewledger.llm.corpus import read_table, select_texts
from crewledger.llm.tasks import Columns, map_partitions
from crewledger.llm.tokenizing import (
    END_OF_DOCUMENT,
    WORD_BPE,
    encoder_for,
    broadcast_tokenizer,
    tokenizer_path,
)
from crewledger.sources.scratch import scratch_path

SEGMENT_TOKENS = 1 << 17

_SEGMENTS_SCHEMA = (
    "file long, offset long, n_tokens long, first_doc_id long, last_doc_id long,"
    " doc_ids array<long>, lengths array<long>, block_starts array<int>, blocks binary"
)
_FILES_SCHEMA = "file long, start long, n_tokens long"
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_OF_DOCUMENT,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new token store at ``path``.

    An empty text is stored as just ``end_id``. Rows with a duplicate ``doc_id`` are all kept,
    ordered by text.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_id, tokens_written = None, 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            file_id = doc_ids[0] if file_id is None else file_id
            ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            lengths = np.diff(offsets)
            doc_slices = list(iter_batch_slices(lengths, segment_tokens))
            bounds = np.array([0, *(doc_slice.stop for doc_slice in doc_slices)])
            encoded = [
                pfor.encode(segment) for segment in np.split(ids, offsets[bounds[1:-1]])
            ]
            yield {
                "file": np.full(len(doc_slices), file_id),
                "offset": tokens_written + offsets[bounds[:-1]],
                "n_tokens": np.diff(offsets[bounds]),
                "first_doc_id": doc_ids[bounds[:-1]],
                "last_doc_id": doc_ids[bounds[1:] - 1],
                "doc_ids": [doc_ids[doc_slice] for doc_slice in doc_slices],
                "lengths": [lengths[doc_slice] for doc_slice in doc_slices],
                "block_starts": [starts.astype(np.int32) for _, starts in encoded],
                "blocks": [data.tobytes() for data, _ in encoded],
            }
            tokens_written += len(ids)

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segments = map_partitions(sorted_docs, encode_partition, _SEGMENTS_SCHEMA)
    segments.write.options(**_WRITE_OPTIONS).parquet(f"{path}/segments")

    # The unpartitioned window is safe: its input is only one row per shuffle partition.
    file_sizes = (
        _read_segments(spark, path)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    file_sizes.select("file", start.alias("start"), "n_tokens").write.parquet(
        f"{path}/files"
    )


def read_tokens(
    spark: SparkSession,
    path: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read documents from a token store, optionally filtered to an inclusive ``doc_id`` range.

    Returns ``doc_id``, its ``start`` offset in the global token stream, ``n_tokens``, and ``ids``
    as little-endian 32-bit integers. Blocks outside the range are not decoded.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for segment in batch.to_struct_array():
                doc_ids = segment["doc_ids"].values.to_numpy()
                low = np.searchsorted(doc_ids, first_doc_id)
                high = np.searchsorted(doc_ids, last_doc_id, "right")
                offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())[
                    low : high + 1
                ]
                data = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
                block_starts = segment["block_starts"].values.to_numpy()
                ids = pfor.decode(
                    data, block_starts, offsets[0], offsets[-1] - offsets[0]
                )
                yield {
                    "doc_id": doc_ids[low:high],
                    "start": segment["start"].as_py()
                    + segment["offset"].as_py()
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_column(
                        ids.astype("<u4", copy=False), offsets - offsets[0]
                    ),
                }

    file_starts = (
        spark.read.schema(_FILES_SCHEMA)
        .parquet(f"{path}/files")
        .select("file", "start")
    )
    segments = _read_segments(spark, path).filter(
        (col("last_doc_id") >= first_doc_id) & (col("first_doc_id") <= last_doc_id)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        segments.join(file_starts, "file"), decode_partition, schema, sized_by=None
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def token_file_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a word-level token store and report each document's offset, length and checksum."""
    target = target or scratch_path(spark, "tokens")
    write_tokens(read_table(spark, source), target, tokenizer_path(WORD_BPE))
    tokens_df = read_tokens(spark, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
