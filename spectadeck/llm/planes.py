"""Byte-plane compression of integers.

The first bytes of all values are stored together, then the second bytes, and so on. High bytes
vary little, so compressing each plane separately gives a better ratio than compressing raw values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import zstandard


def compress_planes(values: np.ndarray) -> list[bytes]:
    """Return one zstandard frame per byte plane, lowest first, omitting leading all-zero planes."""
    return [_get_compressor().compress(plane) for plane in _to_planes(values)]


def decompress_planes(planes: Sequence[bytes], dtype: type) -> np.ndarray:
    """Decompress the output of `compress_planes`. A corrupt plane fails its checksum and raises."""
    return _from_planes(np.stack(list(map(_decompress_frame, planes))), dtype)


def compress_column(values: np.ndarray) -> bytes:
    """Compress all planes as one frame, prefixed by the plane count. Cheaper for short columns."""
    planes = _to_planes(values)
    return bytes([len(planes)]) + _get_compressor().compress(planes.ravel())


def decompress_column(column: bytes, dtype: type) -> np.ndarray:
    return _from_planes(_decompress_frame(column[1:]).reshape(column[0], -1), dtype)


def _to_planes(values: np.ndarray) -> np.ndarray:
    unsigned = np.ascontiguousarray(values).view(f"<u{values.itemsize}")
    byte_width = max(1, -(-int(unsigned.max(initial=0)).bit_length() // 8))
    return unsigned.view(np.uint8).reshape(-1, values.itemsize).T[:byte_width].copy()


def _from_planes(planes: np.ndarray, dtype: type) -> np.ndarray:
    values = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view(np.dtype(dtype).newbyteorder("<")).ravel()


def _decompress_frame(frame: bytes) -> np.ndarray:
    return np.frombuffer(_get_decompressor().decompress(frame), np.uint8)


@cache
def _get_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1, write_checksum=True)


@cache
def _get_decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
