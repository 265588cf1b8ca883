"""Vectorized word splitting and 64-bit hashing of words and n-grams, using flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from crewledger.llm.arrays import (
    splitmix64,
    hash_multipliers,
    lengths_to_offsets,
    to_contiguous_array,
)


def flatten_non_empty(string_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column, returning its non-empty strings and per-list offsets into them."""
    strings = string_lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    offsets = string_lists.offsets.to_numpy()
    return (
        strings.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[offsets - offsets[0]],
    )


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and per-text offsets."""
    return flatten_non_empty(pc.ascii_split_whitespace(to_contiguous_array(texts)))


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but hash the ASCII-lowercased words, once per distinct word."""
    words, offsets = split_words(pc.ascii_lower(texts))
    dict_encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[dict_encoded.indices.to_numpy()], offsets


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of ``symbols``."""
    weighted_sum = np.zeros(len(symbols), np.uint64)
    for shift, multiplier in enumerate(hash_multipliers(ngram_size)):
        shifted = symbols[shift:]
        weighted_sum[: len(shifted)] += shifted * multiplier
    return splitmix64(weighted_sum)
