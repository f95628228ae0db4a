"""Pack numeric columns into one binary value, reducing shuffle size from about 30 bytes per n-gram to about 3."""

import struct
from collections.abc import Sequence

import numpy as np
import zstandard

# Per-column header: dtype code and element count.
_HEADER = "<cI"
_HEADER_BYTES = struct.calcsize(_HEADER)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns, which may differ in length, as byte planes: all first bytes, then all second bytes, etc."""
    planes = []
    for column in map(_downcast, columns):
        first, *rest = (
            plane.copy().tobytes()
            for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
        )
        planes += [
            struct.pack(_HEADER, column.dtype.char.encode(), len(column)) + first,
            *rest,
        ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decode the output of `pack` into columns of 64-bit integers or floats."""
    data = zstandard.decompress(payload)
    columns = []
    offset = 0
    while offset < len(data):
        type_code, length = struct.unpack_from(_HEADER, data, offset)
        dtype = np.dtype(type_code.decode())
        values = np.zeros(
            (length, dtype.itemsize if dtype.kind == "f" else 8), np.uint8
        )
        offset += _HEADER_BYTES
        for plane in range(dtype.itemsize):
            values[:, plane] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        columns.append(
            (
                values.view(dtype).astype(np.float64)
                if dtype.kind == "f"
                else values.view("<i8")
            ).ravel()
        )
    return columns


def _downcast(column: np.ndarray) -> np.ndarray:
    if column.dtype.kind == "f":
        return column.astype(np.float32)
    used_bits = np.bitwise_or.reduce(column)
    return column.astype(np.int64 if used_bits < 0 else np.min_scalar_type(used_bits))
