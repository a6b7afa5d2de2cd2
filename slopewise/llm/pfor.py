"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 256 values has its minimum subtracted and is bit-packed at the width that fits a
chosen percentile of its values. The high bits of the few larger values go into exception lists. An
index of block offsets allows random access to any range. All numbers are little-endian:

    header      number of values (u64), number of bit planes (u32), number of exceptions (u32),
                bytes per exception value (u32)
    index       per block, plus an end sentinel: minimum, first plane, first exception (u32)
    planes      per block, one 32-byte bit plane for each bit of its width, least significant first
    exceptions  their positions within the block (u8), then their bits above the bit width
"""

import math
import struct
from collections.abc import Callable

import numpy as np

BLOCK = 256
PERCENTILE = 90.0
_PLANE_BYTES = BLOCK // 8
_HEADER_FORMAT = "<QIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ENTRY_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])

ReadAt = Callable[[int, int], bytes]


def encode(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode an array of unsigned integers of up to 32 bits."""
    blocks = np.pad(values, (0, -len(values) % BLOCK), "edge").reshape(-1, BLOCK)
    minima = blocks.min(axis=1)
    offsets = blocks - minima[:, None]
    rank = max(math.ceil(BLOCK * percentile / 100) - 1, 0)
    bit_widths = np.frexp(np.sort(offsets.astype(np.uint32), axis=1)[:, rank])[
        1
    ].astype(np.uint8)

    plane_mask = np.arange(bit_widths.max(initial=0)) < bit_widths[:, None]
    planes = np.empty((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    for bit in range(plane_mask.shape[1]):
        planes[:, bit] = np.packbits(offsets & 1 << bit != 0).reshape(-1, _PLANE_BYTES)
    high_bits = (offsets >> bit_widths[:, None]).ravel()
    exception_indices = np.flatnonzero(high_bits != 0)
    exception_dtype = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")

    index = np.zeros(len(blocks) + 1, _ENTRY_DTYPE)
    index["minimum"][:-1] = minima
    index["plane"][1:] = bit_widths.cumsum()
    index["exception"] = np.searchsorted(
        exception_indices, np.arange(len(index)) * BLOCK
    )
    header = struct.pack(
        _HEADER_FORMAT,
        len(values),
        index["plane"][-1],
        len(exception_indices),
        exception_dtype.itemsize,
    )
    positions = (exception_indices % BLOCK).astype(np.uint8)
    return b"".join(
        [
            header,
            index,
            planes[plane_mask].ravel(),
            positions,
            high_bits[exception_indices].astype(exception_dtype),
        ]
    )


def decode(read_at: ReadAt, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in `[start, stop)`, reading only their blocks via `read_at(offset, size)`."""
    n_values, n_planes, n_exceptions, exception_itemsize = struct.unpack(
        _HEADER_FORMAT, read_at(0, _HEADER_BYTES)
    )
    stop = n_values if stop is None else stop
    if not 0 <= start <= stop <= n_values:
        raise IndexError(f"{start}:{stop} is not a range of {n_values} values")

    def read_section(
        offset: int, dtype: np.dtype | str, first: int, end: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        return np.frombuffer(
            read_at(offset + int(first) * itemsize, int(end - first) * itemsize), dtype
        )

    planes_offset = (
        _HEADER_BYTES + (math.ceil(n_values / BLOCK) + 1) * _ENTRY_DTYPE.itemsize
    )
    positions_offset = planes_offset + n_planes * _PLANE_BYTES
    index = read_section(
        _HEADER_BYTES, _ENTRY_DTYPE, start // BLOCK, math.ceil(stop / BLOCK) + 1
    )
    bit_widths = np.diff(index["plane"])
    packed = read_section(
        planes_offset, f"({_PLANE_BYTES},)u1", *index["plane"][[0, -1]]
    )
    positions = read_section(positions_offset, "u1", *index["exception"][[0, -1]])
    high_bits = read_section(
        positions_offset + n_exceptions,
        f"<u{exception_itemsize}",
        *index["exception"][[0, -1]],
    )

    blocks = _unpack_blocks(packed, bit_widths)
    exception_blocks = np.repeat(np.arange(len(blocks)), np.diff(index["exception"]))
    blocks[exception_blocks, positions] |= (
        high_bits.astype(np.uint32) << bit_widths[exception_blocks]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK :][: stop - start]


def _unpack_blocks(packed: np.ndarray, bit_widths: np.ndarray) -> np.ndarray:
    max_width = int(bit_widths.max(initial=0))
    planes = np.zeros((len(bit_widths), max_width, _PLANE_BYTES), np.uint8)
    planes[np.arange(max_width) < bit_widths[:, None]] = packed
    values = np.zeros(len(bit_widths) * BLOCK, np.min_scalar_type((1 << max_width) - 1))
    for bit in reversed(range(max_width)):
        values += values
        values += np.unpackbits(planes[:, bit])
    return values.astype(np.uint32).reshape(-1, BLOCK)
