"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "_salt",
    "_place",
    "row",
    "recipe",
    "words",
    "chunks",
    "count",
    "key",
    "score",
    "statistics",
    "quality",
    "kept",
    "text_sha256",
    "component_id",
    "digest",
    "item_id",
    "start",
    "length",
    "offset",
    "ids",
    "tree",
    "record",
    "counted",
    "group_size",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "It's 12,345.6 -- isn't it?!  Yes...\n\n\nNo\t\tmore ",
    "Ünï çödé ΣΊΣΥΦΟΣ İstanbul 日本語　 \U0001f600 é ́x",
    "no  break    wide\u0085     space\x1c \x00 nul",
    "a<|endoftext|> b <|endoftext|>  <|startoftext|>.",
    "x" * 3000,
    "la " * 3000,
]


def random_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeinorstul")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(random_words(seed, num_words, vocab_size))


def split_ascii_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def to_arrow_table(
    rows: Iterable[tuple[int | None, str | None]], id_column: str = "doc_id"
) -> pa.Table:
    schema = pa.schema([(id_column, pa.int64()), ("text", pa.string())])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of the rows plus all ``CONFLICTING_COLUMNS``, half of which are null."""
    literals = (
        lit("x" if index % 2 else None).cast("string")
        for index in range(len(CONFLICTING_COLUMNS))
    )
    extra_columns = (
        column.alias(name) for column, name in zip(literals, CONFLICTING_COLUMNS)
    )
    return (
        spark.createDataFrame(to_arrow_table(rows))
        .repartition(2)
        .select("*", *extra_columns)
    )


def read_stored_rows(source_dir: Path, table_name: str = "documents") -> Rows:
    table = pq.read_table(source_dir / f"{table_name}.parquet")
    return list(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))
