"""Golomb-Rice coding of sorted lists (Golomb coding with a power-of-two divisor).

Each delta between consecutive values is split into a unary quotient and a fixed-width remainder. An
encoded list starts with a header holding that bit width and the list length. All remainders come
next, followed by all quotients from the next byte boundary. This layout allows encoding and
decoding to be vectorized across any number of lists.
"""

import numpy as np
import pyarrow as pa

from airloom.llm.arrays import (
    ByteReader,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
)
from airloom.llm.batches import to_binary_array, to_utf8_buffers

MAX_VALUE = 2**56

_HEADER_BYTES = 5


def _segmented_cumsum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    prefix_sums = counts_to_offsets(values)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[counts_to_offsets(counts)[:-1]], counts
    )


def encode(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Encode concatenated non-empty ascending lists in about log2(mean delta) + 1.5 bits/value."""
    offsets = counts_to_offsets(counts)
    list_indices = repeat_indices(counts)
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    width = round(
        np.log2(max(1.0, np.log(2) * deltas.sum(dtype=float) / max(len(deltas), 1)))
    )
    stop_offsets = _segmented_cumsum((deltas >> width) + 1, counts) - 1
    unary_offsets = _HEADER_BYTES + (counts * width + 7) // 8
    sizes = unary_offsets + stop_offsets[offsets[1:] - 1] // 8 + 1
    starts = counts_to_offsets(sizes)[:-1]

    bits = np.zeros(8 * sizes.sum(), np.uint8)
    bits[8 * (starts + unary_offsets)[list_indices] + stop_offsets] = 1
    bit_offsets = 8 * (starts + _HEADER_BYTES)[list_indices] + width * concat_ranges(
        0, counts
    )
    for bit in range(width):
        bits[bit:][bit_offsets] = (deltas >> (width - 1 - bit)) & 1
    buffer = np.packbits(bits)
    headers = (counts << 8 | width).astype(">u8").view(np.uint8).reshape(-1, 8)
    buffer[starts[:, None] + np.arange(_HEADER_BYTES)] = headers[:, -_HEADER_BYTES:]
    return to_binary_array(sizes, buffer)


def decode(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode lists from one or more ``encode`` calls into concatenated values and list lengths."""
    buffer, offsets = to_utf8_buffers(encoded)
    reader, starts = ByteReader(buffer), offsets[:-1]
    headers = (reader.read(starts, 8) >> np.uint64(64 - 8 * _HEADER_BYTES)).view(
        np.int64
    )
    counts, widths = headers >> 8, headers & 0xFF
    list_indices = repeat_indices(counts)
    value_indices = concat_ranges(0, counts)

    width = widths[list_indices]
    bit_offsets = 8 * (starts + _HEADER_BYTES)[list_indices] + width * value_indices
    words = reader.read(bit_offsets >> 3, 8).view(np.int64)
    remainders = words >> (64 - width - (bit_offsets & 7)) & ((1 << width) - 1)
    unary_starts = starts + _HEADER_BYTES + (counts * widths + 7) // 8
    unary_sizes = offsets[1:] - unary_starts
    stop_offsets = np.flatnonzero(
        np.unpackbits(buffer[concat_ranges(unary_starts, unary_sizes)]).view(bool)
    )
    quotient_sums = (
        stop_offsets - 8 * counts_to_offsets(unary_sizes)[list_indices] - value_indices
    )
    return (quotient_sums << width) + _segmented_cumsum(remainders, counts), counts
