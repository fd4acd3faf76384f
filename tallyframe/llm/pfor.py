"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128, and the last block is padded with its final value. Block layout (little-endian):

=================  ==========================================================================
4 bytes            block minimum, subtracted from every value to produce the deltas
1 byte             ``width``: bit width that fits the chosen percentile of the deltas
1 byte             ``n``: number of exceptions (deltas that need more than ``width`` bits)
1 byte             ``patch``: bytes used for the high bits of each exception
16 * width bytes   low ``width`` bits of all 128 deltas, least significant bit first
n * (1 + patch)    each exception's position in the block, followed by its high bits
=================  ==========================================================================
"""

from __future__ import annotations

from math import ceil

import numpy as np

from tallyframe.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)


def pack(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the packed bytes and the start offset of each block."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    deltas = blocks - bases[:, None]
    widths = _bit_lengths(
        sorted_blocks[:, ceil(BLOCK_SIZE * percentile / 100) - 1] - bases
    )
    high_bits = deltas >> widths[:, None].astype(np.uint32)
    block_indices, positions = np.nonzero(high_bits)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["base"], headers["width"] = bases, widths
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch"] = (_bit_lengths(sorted_blocks[:, -1] - bases) - widths + 7) // 8
    exception_bytes = headers["exceptions"] * (headers["patch"] + np.int64(1))
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + widths * (BLOCK_SIZE // 8) + exception_bytes
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]

    data[_build_index_ranges(starts, _HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        block_mask = widths == width
        bits = np.unpackbits(
            deltas[block_mask].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        packed = np.packbits(bits, bitorder="little").reshape(
            -1, BLOCK_SIZE // 8 * width
        )
        data[
            _build_index_ranges(
                starts[block_mask] + _HEADER_DTYPE.itemsize, packed.shape[1]
            )
        ] = packed
    entries = (
        (high_bits[block_indices, positions].astype("<i8") << 8 | positions)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    _, byte_offsets, byte_mask = _compute_exception_layout(headers, starts)
    data[byte_offsets] = entries[byte_mask]
    return data.tobytes(), starts


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the 128 values of each block at the offsets in ``starts``. No other blocks are read."""
    data = np.frombuffer(data, np.uint8)
    starts = np.asarray(starts, np.int64)
    headers = data[_build_index_ranges(starts, _HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(headers["width"][headers["width"] > 0]).tolist():
        block_mask = headers["width"] == width
        packed = data[
            _build_index_ranges(
                starts[block_mask] + _HEADER_DTYPE.itemsize, BLOCK_SIZE // 8 * width
            )
        ]
        bits = np.zeros((len(packed) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        blocks[block_mask] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    block_indices, byte_offsets, byte_mask = _compute_exception_layout(headers, starts)
    entries = np.zeros(byte_mask.shape, np.uint8)
    entries[byte_mask] = data[byte_offsets]
    entries = entries.view("<i8")[:, 0]
    blocks[block_indices, entries & 0xFF] |= (
        entries >> 8 << headers["width"][block_indices]
    ).astype("<u4")
    return (blocks + headers["base"][:, None]).ravel()


def unpack_range(
    data: bytes, starts: np.ndarray, start_index: int, stop_index: int
) -> np.ndarray:
    """Decode the values in ``[start_index, stop_index)``. ``starts`` must hold the offsets of all blocks."""
    first_block = start_index // BLOCK_SIZE
    return unpack(data, starts[first_block : ceil(stop_index / BLOCK_SIZE)])[
        start_index - first_block * BLOCK_SIZE : stop_index - first_block * BLOCK_SIZE
    ]


def _compute_exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the exceptions' block indices, their byte offsets, and a mask of the stored bytes of each 8-byte entry."""
    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    entry_sizes = headers["patch"][block_indices] + np.int64(1)
    section_starts = (
        starts + _HEADER_DTYPE.itemsize + headers["width"] * np.int64(BLOCK_SIZE // 8)
    )
    entry_starts = (
        section_starts[block_indices]
        + (
            np.arange(len(block_indices))
            - lengths_to_offsets(headers["exceptions"])[block_indices]
        )
        * entry_sizes
    )
    byte_mask = np.arange(8) < entry_sizes[:, None]
    return block_indices, _build_index_ranges(entry_starts, 8)[byte_mask], byte_mask


def _build_index_ranges(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
