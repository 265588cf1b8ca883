"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

A block is laid out as follows, with all integers little-endian:

    minimum      4 bytes, subtracted from every value
    width        1 byte, the bit width that covers a chosen percentile of the values
    exceptions   1 byte, the number of values that need more bits
    planes       16 bytes per bit plane, least significant first
    positions    1 byte per exception: its index in the block
    high bits    4 bytes per exception: its bits above the width

The last block is padded with its last value. Given its offset, any block decodes independently.
"""

from __future__ import annotations

import numpy as np

from crewledger.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
# An exception costs 5 bytes and an extra bit plane costs 16, so only a few exceptions pay off.
PERCENTILE = 98

_HEADER_DTYPE = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_EXCEPTION_VALUE_BYTES = 4


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and each block's start offset."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    minimum = blocks.min(axis=1)
    deltas = blocks - minimum[:, None]
    rank = max(0, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1)
    width = np.frexp(np.sort(deltas, axis=1)[:, rank])[1].astype(np.uint32)
    high_bits = deltas >> width[:, None]
    exception_blocks, positions = np.nonzero(high_bits)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, width
    headers["exceptions"] = np.bincount(exception_blocks, minlength=len(blocks))
    planes = np.zeros((len(blocks), width.max(initial=0), _BIT_PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            (deltas & (1 << bit)) != 0, axis=1, bitorder="little"
        )
    sections = [
        headers.view(np.uint8),
        planes[np.arange(planes.shape[1]) < width[:, None]].ravel(),
        positions.astype(np.uint8),
        high_bits[exception_blocks, positions].astype("<u4").view(np.uint8),
    ]

    sizes = _section_sizes(headers)
    starts = lengths_to_offsets(sizes.sum(axis=0))
    data = np.empty(starts[-1], np.uint8)
    for section, byte_indices in zip(
        sections, _section_byte_indices(starts[:-1], sizes)
    ):
        data[byte_indices] = section
    return data, starts[:-1]


def decode(data: np.ndarray, starts: np.ndarray, first: int, count: int) -> np.ndarray:
    """Decode ``count`` values from index ``first``, reading only the blocks that contain them."""
    starts = starts[first // BLOCK_SIZE : -(-(first + count) // BLOCK_SIZE)].astype(
        np.int64
    )
    headers = (
        data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    _, packed, positions, high_bits = (
        data[section]
        for section in _section_byte_indices(starts, _section_sizes(headers))
    )
    width = headers["width"]
    planes = np.zeros((len(starts), width.max(initial=0), _BIT_PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < width[:, None]] = packed.reshape(
        -1, _BIT_PLANE_BYTES
    )
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")
    exception_blocks = np.repeat(np.arange(len(starts)), headers["exceptions"])
    deltas[exception_blocks, positions] |= (
        high_bits.view("<u4") << width[exception_blocks]
    )
    return (deltas + headers["minimum"][:, None]).ravel()[first % BLOCK_SIZE :][:count]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the size in bytes of each of the four sections in every block."""
    width = headers["width"].astype(np.int64)
    exceptions = headers["exceptions"].astype(np.int64)
    header_sizes = np.full(len(headers), _HEADER_DTYPE.itemsize)
    return np.stack(
        [
            header_sizes,
            width * _BIT_PLANE_BYTES,
            exceptions,
            exceptions * _EXCEPTION_VALUE_BYTES,
        ]
    )


def _section_byte_indices(starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    section_starts = starts + sizes.cumsum(axis=0) - sizes
    return [concat_ranges(start, size) for start, size in zip(section_starts, sizes)]
