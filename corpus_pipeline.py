"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables, and processes the previous stage's full output.
Every stage except the last returns the filtered documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewledger.llm.contamination import drop_contaminated
from crewledger.llm.corpus import read_table
from crewledger.llm.exact_copies import drop_exact_duplicates
from crewledger.llm.near_copies import drop_near_duplicates
from crewledger.llm.packing import pack_documents
from crewledger.llm.quality import drop_low_quality, read_training_labels
from crewledger.llm.tokenizing import BYTE_BPE, tokenizer_path
from crewledger.llm.workspace import Workspace
from crewledger.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents, if there are any."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row per document chunk, with its token ids and position in a 2048-token sequence."""
    return pack_documents(docs, tokenizer_path(BYTE_BPE))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet.

    Null texts are treated as empty. The first stage drops rows with a null ``doc_id`` and the
    second drops duplicate rows. Other columns are never read, and empty input yields no chunks.
    """
    *filter_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir))
