"""Number arrays as compressed blobs, so that millions of values shuffle as a few rows."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, since the high bytes of small numbers compress to nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(blob: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned values, stored as differences."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob, np.uint64), dtype=np.uint64)


def part_edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of the 64-bit numbers begins in ascending ``keys``, and the end.

    ``parts`` is a power of two.
    """
    step = 2**64 // parts
    inner = np.searchsorted(keys, np.array([i * step for i in range(1, parts)], dtype=np.uint64))
    return np.concatenate(([0], inner, [len(keys)])).astype(np.int64)


def parts_for(values: int, each: int) -> int:
    """The smallest power of two of parts that hold about ``each`` values or fewer."""
    return 1 << max(0, -(-int(values) // each) - 1).bit_length()
