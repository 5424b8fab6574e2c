"""Sparse suffix selection, and sorting, front coding and merging of suffix runs.

A *window* is any substring of the configured length in a document. Its *anchor* (a minimizer) is a
position near its start that depends only on the window's content, so identical windows have their
anchors at the same offset. Adjacent windows usually share an anchor, and only the suffixes at
anchors are sorted. An anchor's *entry* consists of its suffix up to the end of its last window, a
sentinel byte that never occurs in UTF-8, and the bytes from the start of its first window up to
the anchor.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from lapsewatch.llm import parcels
from lapsewatch.llm.loser_tree import merge_runs
from lapsewatch.llm.texts import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    sliding_window_argmin,
)

END_OF_SUFFIX = b"\xff"

# A location holds the row key, the anchor's byte ``position`` in that row, and the number of bytes
# the entry covers before (``behind``) and from (``ahead``) the anchor.
ROW_KEY_FIELDS = [("id", "<i8"), ("digest", "<i8")]
LOCATION_DTYPE = np.dtype(
    [*ROW_KEY_FIELDS, ("position", "<i4"), ("behind", "<i2"), ("ahead", "<i2")]
)
_HEADER_DTYPE = np.dtype([("place", LOCATION_DTYPE), ("shared", "<u2")])

_WINDOWS_PER_BATCH = 1 << 16
_COMPARISONS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class AnchorConfig:
    """Settings for ``length``-byte windows with at least ``prefix`` bytes from anchor to end."""

    length: int

    def __post_init__(self) -> None:
        if not 0 < self.length < 1 << 15:
            raise ValueError("The length of repeats must lie between 1 and 32767 bytes")

    @property
    def prefix(self) -> int:
        return min(32, (self.length + 1) // 2)

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.length - self.prefix + 1


@dataclass(frozen=True)
class Suffixes:
    """Suffix entries and their locations."""

    entries: list[bytes]
    places: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate the entries and locations of ``parts``."""
        locations = np.concatenate(
            [np.empty(0, LOCATION_DTYPE), *(part.places for part in parts)]
        )
        return cls(list(chain.from_iterable(part.entries for part in parts)), locations)

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Return the entries at ``indices``."""
        return Suffixes(
            [self.entries[i] for i in indices.tolist()], self.places[indices]
        )

    def every_window(self, length: int) -> "Suffixes":
        """Expand the entries into one entry per window, each anchored at the window's start."""
        behind = self.places["behind"].astype(np.int64)
        window_counts = behind + self.places["ahead"] - length + 1
        locations = np.repeat(self.places, window_counts)
        locations["position"] = concat_ranges(
            self.places["position"] - behind, window_counts
        )
        locations["behind"], locations["ahead"] = 0, length
        texts = (b"".join(entry.split(END_OF_SUFFIX)[::-1]) for entry in self.entries)
        windows = [
            text[start : start + length] + END_OF_SUFFIX
            for text in texts
            for start in range(len(text) - length + 1)
        ]
        return Suffixes(windows, locations)


@dataclass(frozen=True)
class Run:
    """Sorted entries and their longest common prefix (LCP) array, ``shared``."""

    suffixes: Suffixes
    shared: np.ndarray

    @classmethod
    def merged(cls, runs: Sequence["Run"]) -> "Run":
        """Merge sorted runs with a loser tree."""
        suffixes = Suffixes.joined([run.suffixes for run in runs])
        input_lcps = [length for run in runs for length in run.shared.tolist()]
        run_offsets = sizes_to_offsets([len(run.shared) for run in runs]).tolist()
        order, merged_lcps = merge_runs(suffixes.entries, input_lcps, run_offsets)
        return cls(
            suffixes.take(np.array(order, np.int64)), np.array(merged_lcps, np.int64)
        )

    @classmethod
    def decoded(cls, headers: bytes, tails: bytes) -> "Run":
        """Decode a run serialized by ``front_coded``."""
        header = parcels.unpack(headers, _HEADER_DTYPE)
        data = parcels.decompress(tails)
        lcps = header["shared"].astype(np.int64)
        tail_offsets = sizes_to_offsets(entry_sizes(header["place"]) - lcps).tolist()
        entries, entry = [], b""
        for lcp, start, stop in zip(lcps.tolist(), tail_offsets, tail_offsets[1:]):
            entry = entry[:lcp] + data[start:stop]
            entries.append(entry)
        return cls(Suffixes(entries, header["place"]), lcps)

    def front_coded(self) -> tuple[bytes, bytes]:
        """Serialize as headers (locations and LCPs) and tails (each entry's bytes past its LCP)."""
        header = np.empty(len(self.shared), _HEADER_DTYPE)
        header["place"], header["shared"] = self.suffixes.places, self.shared
        tails = [
            entry[lcp:]
            for entry, lcp in zip(self.suffixes.entries, self.shared.tolist())
        ]
        return parcels.pack(header), parcels.compress(b"".join(tails))


def extract_anchored_suffixes(
    data: bytes, offsets: np.ndarray, row_keys: np.ndarray, anchoring: AnchorConfig
) -> Iterator[Suffixes]:
    """Yield the entries of the texts at ``offsets``. Each window belongs to exactly one entry.

    A window's anchor is the candidate position whose n-gram (up to 8 bytes) has the smallest hash.
    """
    length = anchoring.length
    ngrams = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    unused_bits = np.uint64(8 * max(8 - anchoring.prefix, 0))
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        batch_end = batch_start + _WINDOWS_PER_BATCH
        range_starts = offsets[:-1].clip(min=batch_start)
        window_starts = concat_ranges(
            range_starts,
            ((offsets[1:] - length + 1).clip(max=batch_end) - range_starts).clip(min=0),
        )
        if not len(window_starts):
            continue
        hashes = mix64(
            ngrams[batch_start : batch_end + anchoring.choices - 1]
            << unused_bits
            >> unused_bits
        )
        anchors = (
            sliding_window_argmin(hashes, anchoring.choices)[
                window_starts - batch_start
            ]
            + batch_start
        )
        anchor_changes = np.flatnonzero(np.diff(anchors, prepend=-1))
        entry_starts, anchors = window_starts[anchor_changes], anchors[anchor_changes]
        entry_ends = (
            window_starts[np.append(anchor_changes[1:], len(window_starts)) - 1]
            + length
        )
        text_ids = np.searchsorted(offsets, anchors, "right") - 1
        locations = np.empty(len(anchors), LOCATION_DTYPE)
        locations["id"], locations["digest"] = (
            row_keys["id"][text_ids],
            row_keys["digest"][text_ids],
        )
        locations["position"] = anchors - offsets[text_ids]
        locations["behind"], locations["ahead"] = (
            anchors - entry_starts,
            entry_ends - anchors,
        )
        entries = [
            data[anchor:end] + END_OF_SUFFIX + data[start:anchor]
            for start, anchor, end in zip(
                entry_starts.tolist(), anchors.tolist(), entry_ends.tolist()
            )
        ]
        yield Suffixes(entries, locations)


def build_sorted_runs(
    suffixes: Suffixes, buckets: np.ndarray
) -> Iterator[tuple[int, Run]]:
    """Partition entries by bucket and yield one sorted run per bucket."""
    order = np.array(
        sorted(range(len(buckets)), key=suffixes.entries.__getitem__), np.int64
    )
    order = order[np.argsort(buckets[order], kind="stable")]
    sorted_suffixes = suffixes.take(order)
    lcps = common_prefix_lengths(sorted_suffixes.entries)
    for bucket, run_slice in parcels.bucket_slices(buckets[order]):
        lcps[run_slice.start] = 0
        yield bucket, Run(
            Suffixes(
                sorted_suffixes.entries[run_slice], sorted_suffixes.places[run_slice]
            ),
            lcps[run_slice],
        )


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the length of each string's longest common prefix with the previous string."""
    sizes = np.fromiter(map(len, strings), np.int64)
    lcps = np.zeros_like(sizes)
    width = sizes.max(initial=0) + 1
    for start in range(1, len(strings), _COMPARISONS_PER_BATCH):
        stop = start + _COMPARISONS_PER_BATCH
        byte_matrix = (
            np.array(strings[start - 1 : stop], f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )
        mismatches = byte_matrix[1:] != byte_matrix[:-1]
        mismatches[:, -1] = True
        lcps[start:stop] = mismatches.argmax(axis=1)
    return np.minimum(lcps, np.minimum(sizes, np.roll(sizes, 1)))


def entry_sizes(locations: np.ndarray) -> np.ndarray:
    """Return the byte lengths of the entries at ``locations``."""
    return (
        locations["ahead"].astype(np.int64) + len(END_OF_SUFFIX) + locations["behind"]
    )
