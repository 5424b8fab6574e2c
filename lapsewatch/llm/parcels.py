"""Serialization helpers for shuffling many small records as a few compressed arrays.

Each Spark row adds tens of bytes of shuffle overhead, which is too much for one row per token or
suffix. Instead, each task sends all of its records for a bucket as a single binary value.
"""

from collections.abc import Iterator

import numpy as np
import zstandard

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def compress(data: bytes) -> bytes:
    """Compress bytes with a fast Zstandard level."""
    return _COMPRESSOR.compress(data)


def decompress(payload: bytes) -> bytes:
    """Decompress a payload produced by ``compress``."""
    return _DECOMPRESSOR.decompress(payload)


def pack(records: np.ndarray) -> bytes:
    """Compress fixed-size records, giving each byte plane its own block and entropy statistics."""
    planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .T.copy()
    )
    stream = _COMPRESSOR.compressobj(records.nbytes)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [stream.compress(plane) + stream.flush(flush_mode) for plane in planes]
    return b"".join([*blocks, stream.flush()])


def unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode a payload produced by ``pack`` into an array of ``dtype`` records."""
    planes = np.frombuffer(decompress(payload), np.uint8).reshape(dtype.itemsize, -1)
    return planes.T.copy().view(dtype).ravel()


def bucket_slices(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a ``(bucket, slice)`` pair for each distinct bucket in a sorted array."""
    bucket_ids, starts = np.unique(buckets, return_index=True)
    stops = [*starts[1:].tolist(), len(buckets)]
    return zip(bucket_ids.tolist(), map(slice, starts.tolist(), stops))
