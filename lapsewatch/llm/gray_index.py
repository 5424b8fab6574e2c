"""A hierarchical index for finding 64-bit fingerprints within a small Hamming distance.

Fingerprints that are adjacent in Gray code order share many bits. Each node covers a few adjacent
fingerprints and stores their common bits as a mask and a pattern; nodes are grouped recursively in
the same way. A search traverses pairs of nodes, accumulating the Hamming distance over the bits
newly fixed at each level. A pair is pruned once this lower bound exceeds the threshold, since no
fingerprint under one node can then match any under the other.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4

# Maximum number of node pairs expanded at once, which bounds memory usage during a search.
_PAIRS_PER_BATCH = 1 << 14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class _TreeLevel(NamedTuple):
    """One tree level. The children of node ``i`` span ``children[i]:children[i + 1]``."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None


class _Pairs(NamedTuple):
    """Node pairs on one level, with a mask of the bits compared so far and their distance."""

    left: np.ndarray
    right: np.ndarray
    compared: np.ndarray
    distance: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "_Pairs":
        return _Pairs(*(column[selector] for column in self))


class GrayIndex:
    """An index of unsigned fingerprints with one tree per bucket, built and searched together."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray) -> None:
        self._order = np.lexsort((gray_rank(fingerprints), buckets))
        buckets = buckets[self._order]
        level = _TreeLevel(
            ~np.zeros_like(fingerprints), fingerprints[self._order], None
        )
        self._levels = [level]
        while (
            bucket_pos := np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
        ).any():
            group_starts = np.flatnonzero(bucket_pos % _FAN_OUT == 0)
            ones = np.bitwise_and.reduceat(level.pattern, group_starts)
            zeros = np.bitwise_and.reduceat(level.mask & ~level.pattern, group_starts)
            level = _TreeLevel(
                ones | zeros, ones, np.append(group_starts, len(buckets))
            )
            self._levels.append(level)
            buckets = buckets[group_starts]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for same-bucket fingerprints within ``max_distance``."""
        root_level = self._levels[-1]
        roots = np.arange(len(root_level.mask))
        stack = [
            (
                len(self._levels) - 1,
                _Pairs(roots, roots, root_level.mask, np.zeros_like(roots)),
            )
        ]
        while stack:
            height, pairs = stack.pop()
            if height == 0:
                pairs = pairs.take(pairs.left != pairs.right)
                yield self._order[pairs.left], self._order[pairs.right]
                continue
            if len(pairs.left) > _PAIRS_PER_BATCH:
                stack.append((height, pairs.take(slice(_PAIRS_PER_BATCH, None))))
            child_pairs = self._descend(height, pairs.take(slice(_PAIRS_PER_BATCH)))
            stack.append(
                (height - 1, child_pairs.take(child_pairs.distance <= max_distance))
            )

    def _descend(self, height: int, pairs: _Pairs) -> _Pairs:
        children, (mask, pattern, _) = (
            self._levels[height].children,
            self._levels[height - 1],
        )
        left_offset, right_offset = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        left = children[pairs.left, None] + left_offset
        right = children[pairs.right, None] + right_offset
        in_bounds = (left < children[pairs.left + 1, None]) & (
            right < children[pairs.right + 1, None]
        )
        parent_idx, offset_idx = np.nonzero(in_bounds & (left <= right))
        left = left[parent_idx, offset_idx]
        right = right[parent_idx, offset_idx]
        compared = mask[left] & mask[right]
        new_diff_bits = (
            (pattern[left] ^ pattern[right]) & compared & ~pairs.compared[parent_idx]
        )
        distance = pairs.distance[parent_idx] + np.bitwise_count(new_diff_bits)
        return _Pairs(left, right, compared, distance)
