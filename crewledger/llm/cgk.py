"""Find passages within a small word edit distance of given items, by CGK embedding and sampling.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence.
Each step emits the current word, then advances or stays based on a hash of the step and the word.
Two walks misaligned by an edit soon resynchronise, so a small edit distance becomes a small
Hamming distance. Windows and items that agree on a few sampled steps are candidates, and their
edit distance is then computed exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    splitmix64,
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from crewledger.llm.words import hash_ngrams, split_words

# Walks diverge permanently after too many edits, so longer items are embedded in sections.
MAX_SECTION_WORDS = 64

_SIZE_CLASS_RATIO = 1.25
_SAMPLINGS_PER_WALK, _STEPS_PER_SAMPLING = 8, 3
_MAX_WALKS = 256
_RECALL_SAMPLES = 1000
_WALK_BATCH_SIZE = 1 << 13
_FILTER_BITS = 22

# Symbol for out-of-vocabulary words. Also used as the separator between texts.
_UNKNOWN_SYMBOL = np.uint64(0)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts into lowercase alphanumeric words; return the words and per-text offsets."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    data, offsets = flatten_bytes(texts)
    return split_words(
        to_binary_column(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.large_string())
    )


def cgk_embed(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, steps: int, walks: int
) -> np.ndarray:
    """Return CGK embeddings of shape (walks, steps, windows), zero-padded past each window's end."""
    multipliers = hash_multipliers(walks * steps).reshape(walks, steps, 1)
    positions = np.tile(starts, (walks, 1))
    embeddings = np.empty((walks, steps, len(starts)), np.uint64)
    for step in range(steps):
        in_bounds = positions < stops
        current = np.multiply(symbols[positions], in_bounds, out=embeddings[:, step])
        positions += in_bounds & ((~current * multipliers[:, step]).view(np.int64) < 0)
    return embeddings


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from the pattern to any substring of the text (Myers, 1999)."""
    masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


@dataclass(frozen=True)
class _Section:
    """An item, or part of a long one. Any match has a section within its ``edits`` budget."""

    item: int
    offset: int
    symbols: np.ndarray
    edits: int


class _Passages:
    """Texts as one symbol array, with prefix counts of the words and trigrams that occur in items."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, is_item_trigram: np.ndarray
    ):
        self.symbols = np.insert(symbols, offsets[1:], _UNKNOWN_SYMBOL)
        self.offsets = offsets + np.arange(len(offsets))
        self._words = lengths_to_offsets(self.symbols != _UNKNOWN_SYMBOL)
        trigram_counts = lengths_to_offsets(
            is_item_trigram[_trigram_filter_indices(self.symbols)]
        )
        self._trigrams = np.pad(
            trigram_counts.astype(np.int32), (0, MAX_SECTION_WORDS), "edge"
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(
        self, size: int, min_words: int, min_trigrams: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and text end of each window with enough known words and trigrams."""
        num_symbols = len(self.symbols)
        trigram_span = max(size - 2, 0)
        starts = np.flatnonzero(
            self._trigrams[trigram_span:][:num_symbols] - self._trigrams[:num_symbols]
            >= min_trigrams
        )
        ends = self.offsets[self.text_at(starts) + 1] - 1
        is_candidate = (
            self._words[np.minimum(starts + size, ends)] - self._words[starts]
            >= min_words
        ) & (
            self._trigrams[np.clip(ends - 2, starts, starts + trigram_span)]
            - self._trigrams[starts]
            >= min_trigrams
        )
        return starts[is_candidate], ends[is_candidate]


def _trigram_filter_indices(symbols: np.ndarray) -> np.ndarray:
    return (hash_ngrams(symbols, 3) >> (64 - _FILTER_BITS)).view(np.int64)


class _SizeClassIndex:
    """LSH tables for sections of similar length, with enough walks to reach the target recall.

    Recall is estimated on copies of the sections with the maximum allowed number of edits.
    """

    def __init__(
        self, sections: list[_Section], is_item_trigram: np.ndarray, recall: float
    ):
        sizes = np.array([len(section.symbols) for section in sections])
        max_edits = np.array([section.edits for section in sections])
        self._items = np.array([section.item for section in sections])
        self._offsets = np.array([section.offset for section in sections])
        self._span = int(sizes.min())
        # An edit affects at most one word and three trigrams, so windows below these counts cannot match.
        self._demands = (
            int(sizes.max()),
            (sizes - max_edits).min(),
            (sizes - 2 - 3 * max_edits).min(),
        )

        def build_passages(texts: list[np.ndarray]) -> _Passages:
            offsets = lengths_to_offsets([len(text) for text in texts])
            return _Passages(np.concatenate(texts), offsets, is_item_trigram)

        rng = np.random.default_rng(self._span)
        shape = _MAX_WALKS, _SAMPLINGS_PER_WALK, _STEPS_PER_SAMPLING
        strata = (
            np.arange(_STEPS_PER_SAMPLING) + rng.random(shape)
        ) / _STEPS_PER_SAMPLING
        sampled_steps = (strata * 2 * self._span).astype(np.int64)
        sample_indices = rng.integers(len(sections), size=_RECALL_SAMPLES)
        probes = build_passages(
            [_apply_random_edits(sections[index], rng) for index in sample_indices]
        )
        originals = build_passages([section.symbols for section in sections])

        walks, self.recall = 1, 0.0
        while self.recall < recall:
            walks += 1 + walks // 3
            if walks > _MAX_WALKS:
                raise ValueError(
                    f"a recall of {recall} cannot be reached with so many edits"
                )
            self._index(originals, sampled_steps[:walks])
            text_idx, item_idx, _ = self.candidates(probes)
            self.recall = (
                len(
                    np.unique(
                        text_idx[item_idx == self._items[sample_indices[text_idx]]]
                    )
                )
                / _RECALL_SAMPLES
            )

    def candidates(self, passages: _Passages) -> np.ndarray:
        """Return hash matches as three rows: text index, item index and estimated item start."""
        starts, ends = passages.windows(*self._demands)
        pair_batches = [np.empty(0, np.int64)]
        for batch_start, keys in self._keys_of(passages.symbols, starts, ends):
            table, window = np.nonzero(
                self._is_key[(keys >> self._shift).view(np.int64)]
            )
            low = np.searchsorted(self._keys, keys[table, window])
            counts = np.searchsorted(self._keys, keys[table, window], "right") - low
            start = np.repeat(starts[batch_start + window], counts)
            pairs = np.sort(
                start * len(self._items) + self._sections[concat_ranges(low, counts)]
            )
            pair_batches.append(pairs[run_start_mask(pairs)])
        start, section_idx = np.divmod(np.concatenate(pair_batches), len(self._items))
        item_start = start - self._offsets[section_idx]
        return np.stack([passages.text_at(start), self._items[section_idx], item_start])

    def _index(self, sections: _Passages, sampled_steps: np.ndarray) -> None:
        self._sampled_steps = sampled_steps
        batches = self._keys_of(
            sections.symbols, sections.offsets[:-1], sections.offsets[1:] - 1
        )
        keys = np.concatenate([keys for _, keys in batches], axis=1).ravel()
        order = np.argsort(keys)
        self._keys, self._sections = keys[order], (order % len(self._items)).astype(
            np.int32
        )
        self._shift = 60 - len(keys).bit_length()
        self._is_key = np.zeros(1 << (64 - self._shift), bool)
        self._is_key[keys >> self._shift] = True

    def _keys_of(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window batch's start index and its hash keys, of shape (tables, windows)."""
        walks = len(self._sampled_steps)
        walk_idx = np.arange(walks)[:, None]
        batch_size = _WALK_BATCH_SIZE // walks
        stops = np.minimum(starts + self._span, ends)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            embeddings = cgk_embed(
                symbols, starts[batch], stops[batch], 2 * self._span, walks
            )
            keys = hash_multipliers(walks * _SAMPLINGS_PER_WALK).reshape(walks, -1, 1)
            for steps, multiplier in zip(
                self._sampled_steps.T, hash_multipliers(_STEPS_PER_SAMPLING)
            ):
                keys = keys + embeddings[walk_idx, steps.T] * multiplier
            yield batch_start, keys.reshape(walks * _SAMPLINGS_PER_WALK, -1)


def _apply_random_edits(section: _Section, rng: np.random.Generator) -> np.ndarray:
    """Apply random insertions, deletions and substitutions, then pad with unknown symbols."""
    words = list(section.symbols)
    positions = np.sort(rng.choice(len(words), section.edits, replace=False))[::-1]
    for position, edit_type in zip(positions, rng.integers(3, size=section.edits)):
        words[position : position + (edit_type > 0)] = [_UNKNOWN_SYMBOL] * int(
            edit_type < 2
        )
    padding = [_UNKNOWN_SYMBOL] * section.edits
    return np.array(padding + words + padding, np.uint64)


class ItemIndex:
    """Fuzzy search index that finds items in texts with at most ``edit_share`` of their words edited."""

    def __init__(self, items: pa.Array, edit_share: float, recall: float):
        words, offsets = split_normalized_words(items)
        self._vocabulary = pc.unique(words)
        self._items = np.split(self._symbols(words), offsets[1:-1])
        self._edit_share = edit_share
        self._is_item_trigram = np.zeros(1 << _FILTER_BITS, bool)
        self._is_item_trigram[_trigram_filter_indices(self._symbols(words))] = True

        sections_by_size = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            boundaries = np.linspace(
                0, len(item), -(-len(item) // MAX_SECTION_WORDS) + 1, dtype=int
            )
            for start, stop in pairwise(boundaries):
                section = _Section(
                    item_idx, start, item[start:stop], self._allowed(stop - start)
                )
                sections_by_size[
                    int(np.log(stop - start) / np.log(_SIZE_CLASS_RATIO))
                ].append(section)
        self._classes = [
            _SizeClassIndex(sections, self._is_item_trigram, recall)
            for sections in sections_by_size.values()
        ]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return matches as four rows: text index, item index, edit distance and item word count."""
        words, offsets = split_normalized_words(texts)
        passages = _Passages(self._symbols(words), offsets, self._is_item_trigram)
        min_distances: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, start, stop in self._regions(passages):
            pattern = self._items[item_idx].tolist()
            distance = substring_edit_distance(
                pattern, passages.symbols[start:stop].tolist()
            )
            if distance <= min_distances.get(
                (text_idx, item_idx), self._allowed(len(pattern))
            ):
                min_distances[text_idx, item_idx] = distance
        matches = [
            (*pair, distance, len(self._items[pair[1]]))
            for pair, distance in min_distances.items()
        ]
        return np.array(matches, np.int64).reshape(-1, 4).T

    def _regions(self, passages: _Passages) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start, stop) regions to verify, merging nearby candidates."""
        candidates = [size_class.candidates(passages) for size_class in self._classes]
        candidates = np.concatenate([np.empty((3, 0), np.int64), *candidates], axis=1)
        text_indices, item_indices, starts = candidates[:, np.lexsort(candidates[::-1])]
        is_run_start = run_start_mask(text_indices, item_indices) | (
            np.diff(starts, prepend=0) > MAX_SECTION_WORDS
        )
        for run_start, run_stop in pairwise(
            [*np.flatnonzero(is_run_start), len(is_run_start)]
        ):
            text_idx = text_indices[run_start]
            item_idx = item_indices[run_start]
            size = len(self._items[item_idx])
            margin = self._allowed(size) + min(size, MAX_SECTION_WORDS) // 2
            start = max(starts[run_start] - margin, passages.offsets[text_idx])
            stop = min(
                starts[run_stop - 1] + size + margin, passages.offsets[text_idx + 1] - 1
            )
            yield text_idx, item_idx, start, stop

    def _allowed(self, num_words: int) -> int:
        return int(round(num_words * self._edit_share, 9))

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Encode each vocabulary word as a unique hash and any other word as ``_UNKNOWN_SYMBOL``."""
        word_ids = (
            pc.index_in(words, value_set=self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        return splitmix64(np.arange(len(self._vocabulary) + 1, dtype=np.uint64))[
            word_ids
        ]
