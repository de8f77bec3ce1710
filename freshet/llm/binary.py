"""Encode numeric arrays as binary column values for shuffling."""

import numpy as np
import pyarrow as pa

from freshet.llm.arrays import bounds_of


def pack_fixed(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack each slice of ``values`` between ``bounds`` as one fixed-width encoded binary value.

    Without ``bounds``, the whole array is packed as a single value.
    """
    offsets = (
        np.array([0, len(values)] if bounds is None else bounds, np.int64)
        * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_varints(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Like ``pack_fixed``, but encode integers from 0 to 2^53 as LEB128 varints (7 bits a byte)."""
    offsets = bounds_of(
        np.maximum((np.frexp(values.astype(np.float64))[1] + 6) // 7, 1)
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more * np.uint8(128)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_fixed(data, None if bounds is None else offsets[bounds])


def unpack_varints(packed: bytes | np.ndarray) -> np.ndarray:
    """Decode the integers from the bytes of one or more ``pack_varints`` values."""
    data = np.frombuffer(packed, np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values
