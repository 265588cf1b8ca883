"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Texts are split at content-defined boundaries. The distinct chunks are shuffled once and compared
byte by byte to detect fingerprint collisions. Each document is then represented by its *signature*
(the ``recipe`` column), the list of its chunk ids, and only signatures are grouped and joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from crewledger.llm.corpus import (
    read_table,
    salted_left_join,
    select_texts,
    with_group_totals,
    exclude_documents,
)
from crewledger.llm.workspace import Workspace
from crewledger.sources.scratch import materialize

MEAN_CHUNK_WORDS = 256
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def find_exact_duplicates(
    docs: DataFrame,
    mean_chunk_words: int = MEAN_CHUNK_WORDS,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; the digest is computed on that normalised text. Each group keeps its smallest ``doc_id``.
    Null and empty texts form one group. Repeated rows all count towards the group size, but at
    most one is kept. The result is independent of the chunk size and of ``fingerprint`` collisions.
    """
    with Workspace(docs.sparkSession) as workspace:
        chunked = workspace.table(_chunk_documents(docs, mean_chunk_words, fingerprint))
        grouped = with_group_totals(
            _build_chunk_signatures(chunked, workspace),
            ["recipe"],
            spread_by="row",
            first=F.min(struct("doc_id", "row")),
            group_size=count("*"),
        )
        return materialize(
            grouped.select(
                "doc_id",
                col("first.doc_id").alias("keep_id"),
                "group_size",
                (col("row") == col("first.row")).alias("kept"),
                "text_sha256",
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged: one per distinct text."""
    report = find_exact_duplicates(docs)
    deduplicated = exclude_documents(docs, report.filter(~col("kept")))
    # An id that is both kept and dropped occurs in multiple input rows. Disambiguate them by text.
    conflicts = report.filter("kept").join(
        report.filter(~col("kept")), "doc_id", "left_semi"
    )
    if conflicts.isEmpty():
        return deduplicated
    normalized_text = regexp_replace(coalesce("text", lit("")), _WHITE_SPACE, " ")
    hashed_docs = docs.select(
        "doc_id",
        sha2(normalized_text, 256).alias("text_sha256"),
        struct("*").alias("row"),
    )
    docs_to_restore = hashed_docs.join(
        conflicts, ["doc_id", "text_sha256"], "left_semi"
    )
    return deduplicated.union(
        docs_to_restore.dropDuplicates(["text_sha256"]).select("row.*")
    )


def exact_copy_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is kept."""
    return find_exact_duplicates(read_table(spark, source))


def _chunk_documents(
    docs: DataFrame, mean_words: int, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Split each text into chunks that, joined by spaces, reproduce its normalised form.

    A boundary falls between two different words whose combined hash is divisible by ``mean_words``.
    It depends on nothing else, so a passage is split the same way wherever it appears.
    """
    words, boundaries = col("words"), col("cuts")

    def is_boundary(position: Column) -> Column:
        prev_word = get(words, position - 1)
        word = get(words, position)
        is_hash_boundary = (xxhash64(prev_word, word) % mean_words == 0) & (
            prev_word != word
        )
        return (position == 0) | is_hash_boundary

    def extract_chunk(start: Column, index: Column) -> Column:
        stop = coalesce(get(boundaries, index + 1), size(words))
        return array_join(F.slice(words, start + 1, stop - start), " ")

    return (
        select_texts(docs)
        .withColumn("words", split("text", _WHITE_SPACE))
        .withColumn("cuts", F.filter(sequence(lit(0), size(words) - 1), is_boundary))
        .withColumn("chunks", transform(boundaries, extract_chunk))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            sha2(array_join("chunks", " "), 256).alias("text_sha256"),
            "chunks",
            transform("chunks", lambda chunk: fingerprint(chunk)).alias("fingerprints"),
        )
    )


def _build_chunk_signatures(chunked: DataFrame, workspace: Workspace) -> DataFrame:
    """Build each row's signature (``recipe``): a list of ids that match only for identical chunks.

    A chunk id is a fingerprint plus a variant number, which distinguishes chunks whose fingerprints
    collide. The variant is 0 when the byte comparison finds no collision.
    """
    occurrences = chunked.select(
        "row", posexplode(arrays_zip("fingerprints", "chunks")).alias("place", "pair")
    ).selectExpr(
        "row", "place", "pair.fingerprints AS fingerprint", "pair.chunks AS chunk"
    )
    distinct_chunks = occurrences.select("fingerprint", "chunk").distinct()
    collisions, num_collisions = workspace.measured_table(
        distinct_chunks.groupBy("fingerprint").count().filter("count > 1"), count("*")
    )
    if num_collisions:
        chunked = chunked.join(
            _resolve_fingerprint_collisions(occurrences, collisions), "row", "left"
        )
    else:
        chunked = chunked.withColumn("variants", lit(None).cast("map<int, int>"))

    def build_chunk_id(fingerprint: Column, position: Column) -> Column:
        variant = coalesce(try_element_at("variants", position), lit(0))
        return struct(fingerprint.alias("fingerprint"), variant.alias("variant"))

    signature = transform("fingerprints", build_chunk_id).alias("recipe")
    return chunked.select("row", "doc_id", "text_sha256", signature)


def _resolve_fingerprint_collisions(
    occurrences: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Map chunk positions to variant numbers for each row that has a colliding fingerprint."""
    colliding_chunks = salted_left_join(
        occurrences, collisions, "fingerprint", "row"
    ).filter("count > 1")
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    chunk_variants = (
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    return (
        salted_left_join(
            colliding_chunks, chunk_variants.drop("fingerprint"), "chunk", "row"
        )
        .groupBy("row")
        .agg(
            map_from_entries(collect_list(struct("place", "variant"))).alias("variants")
        )
    )
