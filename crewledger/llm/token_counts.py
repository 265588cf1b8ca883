"""Token counts that update incrementally after edits, without re-tokenizing whole documents.

Each document has a segment tree over its pre-tokens, stored in a column alongside its text. An edit
looks up the affected leaves by character offset, re-encodes only those and updates their ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crewledger.llm.corpus import select_texts
from crewledger.llm.tasks import Columns, map_batches
from crewledger.llm.tokenizing import (
    CachingEncoder,
    encoder_for,
    broadcast_tokenizer,
    split_pre_tokens,
)

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
PRE_TOKENS_PER_LEAF = 8

_TREES_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"
_CHARS, _TOKENS = range(2)


class TokenTree:
    """Segment tree of character and token counts. Node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        """Build a tree from rows of (character count, token count), padded with empty leaves."""
        n_leaves = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * n_leaves, 2), "<i4"))
        tree._store(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, serialized: bytes) -> TokenTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(np.frombuffer(serialized, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the nodes as little-endian 32-bit integers."""
        return self._nodes.tobytes()

    @property
    def tokens(self) -> int:
        """The document's token count."""
        return self._nodes.item(1, _TOKENS)

    def locate(self, char_offset: int) -> tuple[int, int, int]:
        """Return the index, start offset and stop offset of the leaf containing ``char_offset``."""
        get_count = self._nodes.item
        n_leaves = len(self._nodes) // 2
        node, start = 1, 0
        while node < n_leaves:
            node *= 2
            if start + get_count(node, _CHARS) <= char_offset:
                start += get_count(node, _CHARS)
                node += 1
        return node - n_leaves, start, start + get_count(node, _CHARS)

    def replace(self, first: int, last: int, pre_tokens: np.ndarray) -> None:
        """Distribute pre-tokens over leaves ``first`` to ``last``, preserving earlier leaf indices.

        If those leaves would overflow, new leaves are inserted and the tree is rebuilt.
        """
        n_leaves = last - first + 1
        per_leaf = -(-len(pre_tokens) // n_leaves)
        if per_leaf <= 2 * PRE_TOKENS_PER_LEAF:
            leaves = np.zeros((n_leaves, 2), np.int32)
            new_leaves = _leaves(pre_tokens, max(per_leaf, 1))
            leaves[: len(new_leaves)] = new_leaves
            self._store(first, leaves)
        else:
            leaves = self._nodes[len(self._nodes) // 2 :]
            tail = leaves[last + 1 :]
            spliced = [leaves[:first], _leaves(pre_tokens), tail[tail[:, _CHARS] > 0]]
            self._nodes = self.over(np.concatenate(spliced))._nodes

    def _store(self, first: int, leaves: np.ndarray) -> None:
        nodes = self._nodes
        low = len(nodes) // 2 + first
        high = low + len(leaves)
        nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


def _leaves(pre_tokens: np.ndarray, per_leaf: int = PRE_TOKENS_PER_LEAF) -> np.ndarray:
    return np.add.reduceat(pre_tokens, np.arange(0, len(pre_tokens), per_leaf))


def _measure_pre_tokens(encoder: CachingEncoder, texts: pa.Array) -> list[np.ndarray]:
    """Return one array per text with the character and token count of each pre-token."""
    pre_tokens, offsets = split_pre_tokens(texts)
    counts = np.column_stack(
        [pc.utf8_length(pre_tokens).to_numpy(), encoder.count(pre_tokens)]
    )
    return [
        counts[start:stop]
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist())
    ]


@dataclass
class _EditRegion:
    """Adjacent leaves affected by edits. ``parts`` holds their new text up to ``cursor``."""

    first: int
    last: int
    cursor: int
    stop: int
    parts: list[str]


def _regions(
    text: str, tree: TokenTree, edits: list[dict] | None
) -> tuple[str, list[_EditRegion]]:
    """Return the edited text and the regions that must be re-encoded.

    A region includes the character on either side of an edit. A pre-token boundary depends only on
    the two adjacent characters, so the region's outer boundaries remain valid.
    """
    valid_edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    regions, text_parts, cursor = [], [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), len(text))
        stop = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        first, region_start, _ = tree.locate(max(start - 1, 0))
        if not regions or regions[-1].last < first:
            regions.append(_EditRegion(first, first, region_start, region_start, []))
        region = regions[-1]
        replacement = edit["replacement"] or ""
        region.last, _, region.stop = tree.locate(max(min(stop, len(text) - 1), 0))
        region.parts += text[region.cursor : start], replacement
        text_parts += text[cursor:start], replacement
        region.cursor = cursor = stop
    for region in regions:
        region.parts.append(text[region.cursor : region.stop])
    return "".join([*text_parts, text[cursor:]]), regions


def _build_batch_trees(encoder: CachingEncoder, texts: pa.Array) -> list[TokenTree]:
    return [
        TokenTree.over(_leaves(pre_tokens))
        for pre_tokens in _measure_pre_tokens(encoder, texts)
    ]


def _edit_trees(
    encoder: CachingEncoder, batch: pa.RecordBatch, trees: list[TokenTree]
) -> Columns:
    """Apply the batch's edits to the trees in place, and return the new texts and counts."""
    tokens_before = [tree.tokens for tree in trees]
    old_texts = batch["text"].to_pylist()
    edits = batch["edits"].to_pylist()
    new_texts, regions = zip(*map(_regions, old_texts, trees, edits))
    region_texts = [
        ["".join(region.parts) for region in doc_regions] for doc_regions in regions
    ]
    region_counts = _measure_pre_tokens(
        encoder, pa.array(chain.from_iterable(region_texts), pa.string())
    )
    for tree, doc_regions in zip(reversed(trees), reversed(regions)):
        for region in reversed(doc_regions):
            tree.replace(region.first, region.last, region_counts.pop())
    return {
        "doc_id": batch["doc_id"],
        "text": new_texts,
        "tokens_before": tokens_before,
        "n_tokens": [tree.tokens for tree in trees],
        "reencoded_chars": [sum(map(len, texts)) for texts in region_texts],
    }


def build_trees(
    docs_df: DataFrame, tokenizer: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens``, ``tree`` and ``passthrough_cols`` for each row.

    An empty text has no tokens. Duplicate rows are counted independently.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    texts_df = select_texts(docs_df, *passthrough_cols)

    def build_batch(batch: pa.RecordBatch) -> Columns:
        trees = _build_batch_trees(
            encoder_for(tokenizer_broadcast.value), batch["text"]
        )
        return {
            **dict(zip(batch.column_names, batch.columns)),
            **_trees_to_columns(trees),
        }

    schema = StructType(
        [
            *StructType.fromDDL(_TREES_SCHEMA),
            *(texts_df.schema[name] for name in passthrough_cols),
        ]
    )
    return map_batches(texts_df, build_batch, schema)


def apply_edits(trees_df: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's ``edits`` to its text and tree, without a shuffle.

    An edit replaces ``length`` characters from ``start``, a zero-based offset into the original
    text. Edits are clipped to the text bounds, overlapping ranges are removed once, and edits with
    the same start apply in list order. An edit with a null start is ignored; a null length removes
    nothing and a null replacement inserts nothing.

    The result can be stored and edited again. It also includes ``tokens_before`` and
    ``reencoded_chars``.
    """
    tokenizer_broadcast = broadcast_tokenizer(trees_df.sparkSession, tokenizer)

    def edit_batch(batch: pa.RecordBatch) -> Columns:
        trees = [
            TokenTree.from_bytes(serialized) for serialized in batch["tree"].to_pylist()
        ]
        edited_columns = _edit_trees(
            encoder_for(tokenizer_broadcast.value), batch, trees
        )
        return {**edited_columns, **_trees_to_columns(trees)}

    texts_df = select_texts(trees_df, "tree", col("edits").cast(EDITS_TYPE))
    return map_batches(
        texts_df,
        edit_batch,
        f"{_TREES_SCHEMA}, tokens_before long, reencoded_chars long",
    )


def _trees_to_columns(trees: list[TokenTree]) -> Columns:
    return {
        "n_tokens": [tree.tokens for tree in trees],
        "tree": [tree.to_bytes() for tree in trees],
    }


def count_with_edits(docs_df: DataFrame, tokenizer: str) -> DataFrame:
    """Return each row's ``n_tokens``, ``edited_tokens`` after ``edits``, and ``reencoded_chars``.

    Combines ``build_trees`` and ``apply_edits`` in one pass, with the same edge case handling. Each
    task needs only one tokenizer and outputs neither trees nor texts.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        encoder = encoder_for(tokenizer_broadcast.value)
        return _edit_trees(encoder, batch, _build_batch_trees(encoder, batch["text"]))

    schema = "doc_id long, tokens_before long, n_tokens long, reencoded_chars long"
    counts_df = map_batches(
        select_texts(docs_df, col("edits").cast(EDITS_TYPE)), count_batch, schema
    )
    return counts_df.toDF("doc_id", "n_tokens", "edited_tokens", "reencoded_chars")
