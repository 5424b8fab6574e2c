"""Executor-side text utilities: size-bounded batching and vectorized byte and word operations."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lapsewatch.session import add_package_to_worker_path

WHITESPACE = b" \t\n\v\f\r"

# Kernels need tens of bytes of memory per input byte, so cap the text passed to each call.
BATCH_BYTES = 1 << 20


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that takes non-null texts and returns one value each."""
    add_package_to_worker_path(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in text_slices(texts, batch_bytes)]
        )

    return arrow_udf(apply_in_batches, return_type)


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Slice the items at ``offsets`` into batches whose total size is at most ``max_size``.

    An oversized item gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop_within_limit = (
            np.searchsorted(offsets, int(offsets[start]) + max_size, "right") - 1
        )
        stop = max(int(stop_within_limit), start + 1)
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Slice texts into size-bounded batches. An oversized text stays whole in its own batch."""
    return bounded_slices(
        _get_arrow_offsets(texts.cast(pa.large_binary())), batch_bytes
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, followed by the total."""
    binary = texts.cast(pa.large_binary())
    offsets = _get_arrow_offsets(binary)
    data = memoryview(binary.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    return bytes(data), offsets - offsets[0]


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values; ``mix64(mix64(a) + b)`` hashes a pair."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the smallest hash in each window of ``width``, the first one on ties.

    Only the upper 32 bits of each hash are compared. The index is packed into the lower 32 bits, so
    a plain minimum, doubling the covered width at each step, also yields the argmin.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width += step
    return (minima & index_mask).view(np.int64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts; text ``i`` starts at word index ``bounds[i]``."""

    spellings: pa.LargeBinaryArray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = False
    ) -> "Words":
        """Split texts on ASCII ``separators``, lowercasing A-Z first if ``fold_case`` is set."""
        data, text_offsets = to_bytes_and_offsets(texts)
        if fold_case:
            data = data.lower()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        first_indices = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        last_indices = np.flatnonzero(is_word_byte & ~continues_word[1:])
        words = to_binary_array(
            data.translate(None, separators),
            sizes_to_offsets(last_indices - first_indices + 1),
        )
        return cls(words, np.searchsorted(first_indices, text_offsets))

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.spellings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        return hash_strings(vocabulary.to_numpy(zero_copy_only=False))[indices]


def _get_arrow_offsets(binary: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
