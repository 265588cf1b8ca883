"""Batch tokenization with caching, so each distinct word is tokenized only once.

Text is split wherever ASCII whitespace follows a non-whitespace character, and between an ASCII
letter and sentence punctuation. Byte-level and word-level BPE never merge across these boundaries,
so concatenating the ids of the resulting *pre-tokens* gives exactly the ids of the full text.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crewledger.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    lengths_to_offsets,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

MAX_DEFINITION_BYTES = 64 << 20
_CACHE_BYTES = 48 << 20
_PRE_TOKENS_PER_CALL = 512

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PROBE_TEXT = "It's  a probe:\n\n of 12 words,\tcafé   and\r\nmarks... "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer definition so executors do not need access to the file."""
    if os.path.getsize(path) > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, returning a flat array and per-text offsets into it."""
    data, offsets = flatten_bytes(texts)
    candidates = np.flatnonzero((_IS_SPACE | _IS_PUNCTUATION)[data[1:]]) + 1
    prev_bytes = data[candidates - 1]
    after_space = (
        _IS_SPACE[prev_bytes]
        | (prev_bytes >= 0x80) & _MAY_END_MULTIBYTE_SPACE[data[candidates - 2]]
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[candidates] = (
        _IS_LETTER[prev_bytes] | _IS_SPACE[data[candidates]] & ~after_space
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_column(data, starts).view(pa.large_string()), np.searchsorted(
        starts, offsets
    )


class CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded pre-tokens."""

    def __init__(self, definition: str, memo_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "  ".join(token.content for token in added_tokens)
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]))[0].tolist() != expected_ids:
            raise ValueError("this tokenizer's ids depend on context beyond a word")

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if set."""
        pre_tokens, bounds = split_pre_tokens(texts)
        cache_indices = self._memo_rows(pre_tokens)
        ids, offsets = flatten_lists(self._ids.take(cache_indices))
        offsets = offsets[bounds]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        cache_indices = self._memo_rows(pre_tokens)
        offsets = self._ids.offsets.to_numpy()
        return offsets[cache_indices + 1] - offsets[cache_indices]

    def _memo_rows(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the cache index of each pre-token, encoding and caching any misses."""
        if self._known.nbytes + self._ids.nbytes > self._memo_bytes:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string())
        distinct_indices = (
            pc.index_in(self._known, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(distinct_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[distinct_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            uncached = distinct.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_each(uncached)])
            self._known = pa.concat_arrays([self._known, uncached])
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode_each(self, pre_tokens: pa.Array) -> pa.Array:
        words = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [], []
        for start in range(0, len(words), _PRE_TOKENS_PER_CALL):
            batch = words[start : start + _PRE_TOKENS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return to_list_column(flat_ids, lengths_to_offsets(np.concatenate(lengths)))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return CachingEncoder(definition)
