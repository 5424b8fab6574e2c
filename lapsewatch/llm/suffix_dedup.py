"""Exact substring deduplication using a distributed suffix sort.

Each task sorts the anchored suffixes of its documents (see ``suffix_runs``) and shuffles them as
front-coded runs to buckets, hash-partitioned by prefix. Each bucket merges its runs with a loser
tree into its partition of the suffix array, with longest common prefix (LCP) lengths, and scans it
for repeated windows. All comparisons use the actual bytes, so the result is exact.

Two measures limit skew from frequent text. Identical entries are deduplicated at every stage: their
spans are recorded as repeats (``settled``) and only one copy is forwarded. Entries with a hot
prefix, one that occurs in many different contexts, are expanded into individual windows, each
partitioned by a hash of all its bytes.

With very many buckets, runs pass through a relay stage (see ``routing``) that deduplicates again.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    desc,
    make_valid_utf8,
    octet_length,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm import parcels
from lapsewatch.llm.corpus import select_keyed_texts, sample_by_key, size_in_bytes
from lapsewatch.llm.routing import MAX_DIRECT_BUCKETS, Routing
from lapsewatch.llm.spans import collect_spans_per_row, merge_spans
from lapsewatch.llm.suffix_runs import (
    END_OF_SUFFIX,
    ROW_KEY_FIELDS,
    AnchorConfig,
    Run,
    Suffixes,
    extract_anchored_suffixes,
    entry_sizes,
    common_prefix_lengths,
    build_sorted_runs,
)
from lapsewatch.llm.texts import hash_strings, to_bytes_and_offsets, text_slices
from lapsewatch.operators.joins import MAX_BROADCAST_ROWS
from lapsewatch.session import materialize, add_package_to_worker_path

# Bytes of input text per bucket. A bucket needs roughly 15 times this much memory.
BUCKET_BYTES = 8 << 20

_ENTRIES_PER_SORT = 100_000
_ENTRIES_PER_EXPANSION = 512

# A prefix is hot if at least _HOT_PREFIX_MIN_COUNT distinct entries in the sample start with it.
_SAMPLE_SHARE = 1 / 64
_HOT_PREFIX_MIN_COUNT = 16
_MAX_HOT_PREFIXES = 1 << 18

_SPAN_DTYPE = np.dtype([*ROW_KEY_FIELDS, ("start", "<i8"), ("end", "<i8")])
_SHUFFLE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "by_window": pa.bool_(),
        "headers": pa.binary(),
        "tails": pa.binary(),
        "settled": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    bucket_bytes: int = BUCKET_BYTES,
    max_direct: int = MAX_DIRECT_BUCKETS,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross document boundaries. The result has ``doc_id``, ``n_bytes``, the removed byte
    ``spans``, the remaining ``kept_bytes``, and those bytes decoded as ``text``, with U+FFFD
    replacing any partially removed character.

    Null text is treated as empty. Each row is a separate document, so duplicate rows count as
    repeats of each other, and each gets an output row even if its id is null or duplicated. Other
    columns are ignored.
    """
    spans = find_repeated_spans(docs, AnchorConfig(min_bytes), bucket_bytes, max_direct)
    spans_per_row = materialize(collect_spans_per_row(spans))
    n_spans = spans_per_row.agg(F.sum(size("spans"))).first()[0] or 0
    spans_per_row = spans_per_row.hint(
        "broadcast" if n_spans <= MAX_BROADCAST_ROWS else "merge"
    )
    kept_bytes = arrow_udf(_remove_spans, "binary")(col("text").cast("binary"), "spans")
    return (
        select_keyed_texts(docs)
        .join(spans_per_row, "row_key", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            "spans",
            kept_bytes.alias("kept_bytes"),
        )
        .withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def find_repeated_spans(
    docs: DataFrame, anchoring: AnchorConfig, bucket_bytes: int, max_direct: int
) -> DataFrame:
    """Return the maximal spans covered by repeated windows for each ``row_key``."""
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    texts = (
        select_keyed_texts(docs)
        .where(octet_length("text") >= anchoring.length)
        .drop("doc_id")
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(shuffle_partitions, size_in_bytes(docs) // bucket_bytes)
    hot_prefixes = spark.sparkContext.broadcast(_find_hot_prefixes(texts, anchoring))
    exchange = _Exchange(anchoring, Routing(n_buckets, max_direct))
    shuffle_schema = from_arrow_schema(_SHUFFLE_SCHEMA)
    # Input order decides which duplicate is forwarded, so sort to keep task retries deterministic.
    runs = (
        texts.sortWithinPartitions("row_key.id", "row_key.digest")
        .mapInArrow(partial(exchange.send, hot_prefixes), shuffle_schema)
        .repartitionById(n_buckets, "bucket")
    )
    if not exchange.routing.is_direct:
        runs = (
            runs.sortWithinPartitions("by_window", "headers", "tails")
            .mapInArrow(exchange.relay, shuffle_schema)
            .repartitionById(n_buckets, "bucket")
        )
    merge_bucket = partial(_merge_bucket, anchoring=anchoring)
    spans = runs.mapInArrow(merge_bucket, "id long, digest long, start long, end long")
    return merge_spans(spans.withColumn("row_key", struct("id", "digest")))


def _find_hot_prefixes(texts: DataFrame, anchoring: AnchorConfig) -> np.ndarray:
    """Return the hashes of hot prefixes. They affect load balancing only, never the result."""

    def hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes, _ in _deduplicate_suffixes(_extract_suffixes(batches, anchoring)):
            prefix_hashes = _hash_prefixes(suffixes, anchoring)
            entry_hashes = hash_strings(suffixes.entries)
            yield pa.record_batch(
                {"prefix": prefix_hashes.view("i8"), "entry": entry_hashes.view("i8")}
            )

    hot_prefixes = (
        sample_by_key(texts, _SAMPLE_SHARE)
        .mapInArrow(hash_entries, "prefix long, entry long")
        .groupBy("prefix")
        .agg(count_distinct("entry").alias("size"))
        .where(col("size") >= _HOT_PREFIX_MIN_COUNT)
        .orderBy(desc("size"), "prefix")
        .limit(_MAX_HOT_PREFIXES)
    )
    return hot_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64)


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorConfig
) -> Iterator[Suffixes]:
    for batch in batches:
        row_keys = np.rec.fromarrays(batch["row_key"].flatten(), dtype=ROW_KEY_FIELDS)
        for row_slice in text_slices(batch["text"]):
            yield from extract_anchored_suffixes(
                *to_bytes_and_offsets(batch["text"][row_slice]),
                row_keys[row_slice],
                anchoring,
            )


def _hash_prefixes(suffixes: Suffixes, anchoring: AnchorConfig) -> np.ndarray:
    prefix_slice = slice(anchoring.prefix)
    return hash_strings(entry[prefix_slice] for entry in suffixes.entries)


def _deduplicate_suffixes(
    chunks: Iterable[Suffixes],
) -> Iterator[tuple[Suffixes, np.ndarray]]:
    """Yield size-bounded batches of distinct entries, each with the spans of duplicated entries."""
    chunks = iter(chunks)
    while True:
        entry_to_id: dict[bytes, int] = {}
        first_locations = []
        spans = []
        duplicate_ids = set()
        n_spans = 0
        for chunk in chunks:
            n_seen = len(entry_to_id)
            entry_ids = np.array(
                [
                    entry_to_id.setdefault(entry, len(entry_to_id))
                    for entry in chunk.entries
                ]
            )
            is_first = entry_ids > np.maximum.accumulate(
                np.append(n_seen - 1, entry_ids[:-1])
            )
            first_locations.append(chunk.places[is_first])
            duplicate_ids.update(entry_ids[~is_first].tolist())
            spans.append(_locations_to_spans(chunk.places[~is_first]))
            n_spans += len(spans[-1])
            if len(entry_to_id) + n_spans >= _ENTRIES_PER_SORT:
                break
        if not entry_to_id:
            return
        locations = np.concatenate(first_locations)
        spans.append(_locations_to_spans(locations[sorted(duplicate_ids)]))
        yield Suffixes(list(entry_to_id), locations), _merge_overlapping_spans(
            np.concatenate(spans)
        )


@dataclass(frozen=True)
class _Exchange:
    """The shuffle stages that route sorted runs to their buckets."""

    anchoring: AnchorConfig
    routing: Routing

    def send(
        self, crowded: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert a partition of texts to sorted runs. ``crowded`` holds the hot prefix hashes."""
        anchoring = self.anchoring
        partition_id = TaskContext.get().partitionId()

        def build_batch(
            suffixes: Suffixes, by_window: bool, settled: np.ndarray
        ) -> pa.RecordBatch:
            destinations = self.routing.first_stops(
                self._buckets(suffixes, by_window), partition_id
            )
            return self._runs(suffixes, destinations, by_window, settled)

        for suffixes, duplicate_spans in _deduplicate_suffixes(
            _extract_suffixes(batches, anchoring)
        ):
            is_hot = np.isin(_hash_prefixes(suffixes, anchoring), crowded.value)
            yield build_batch(
                suffixes.take(np.flatnonzero(~is_hot)), False, duplicate_spans
            )
            hot_indices, chunk_size = np.flatnonzero(is_hot), _ENTRIES_PER_EXPANSION
            chunks = (
                suffixes.take(hot_indices[start : start + chunk_size]).every_window(
                    anchoring.length
                )
                for start in range(0, len(hot_indices), chunk_size)
            )
            for windows, duplicate_window_spans in _deduplicate_suffixes(chunks):
                yield build_batch(windows, True, duplicate_window_spans)

    def relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route a bucket group's runs to their final buckets, passing ``settled`` spans through."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for by_window, group in groupby(rows, itemgetter("by_window")):
            if by_window is None:
                yield from (
                    pa.RecordBatch.from_pylist([row], _SHUFFLE_SCHEMA) for row in group
                )
                continue
            chunks = (
                Run.decoded(row["headers"], row["tails"]).suffixes for row in group
            )
            for suffixes, duplicate_spans in _deduplicate_suffixes(chunks):
                yield self._runs(
                    suffixes,
                    self._buckets(suffixes, by_window),
                    by_window,
                    duplicate_spans,
                )

    def _buckets(self, suffixes: Suffixes, by_window: bool) -> np.ndarray:
        if by_window:
            return hash_strings(suffixes.entries) % self.routing.n_buckets
        return _hash_prefixes(suffixes, self.anchoring) % self.routing.n_buckets

    def _runs(
        self,
        suffixes: Suffixes,
        destinations: np.ndarray,
        by_window: bool,
        settled: np.ndarray,
    ) -> pa.RecordBatch:
        runs = build_sorted_runs(suffixes, destinations)
        rows = [
            (destination, by_window, *run.front_coded(), None)
            for destination, run in runs
        ]
        # Spans already known to be repeats are only passed through, so any bucket will do.
        passthrough_bucket = int(settled["digest"].sum()) % self.routing.n_buckets
        rows.append((passthrough_bucket, None, None, None, parcels.pack(settled)))
        batch = pa.record_batch(list(zip(*rows)), _SHUFFLE_SCHEMA)
        return batch if len(settled) else batch[:-1]


def _merge_bucket(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorConfig
) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's runs and yield the repeated spans.

    Buffered runs are compacted periodically, so memory grows only with the distinct entries.
    """

    def iter_spans() -> Iterator[np.ndarray]:
        runs = []
        n_buffered = 0
        merge_threshold = 2 * _ENTRIES_PER_SORT
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["settled"]:
                yield parcels.unpack(row["settled"], _SPAN_DTYPE)
                continue
            runs.append(Run.decoded(row["headers"], row["tails"]))
            n_buffered += len(runs[-1].shared)
            if n_buffered > merge_threshold:
                merged, duplicate_spans = _deduplicate_run(Run.merged(runs))
                yield duplicate_spans
                runs, n_buffered = [merged], len(merged.shared)
                merge_threshold = max(merge_threshold, 2 * n_buffered)
        yield _find_repeated_windows(Run.merged(runs), anchoring)

    return (
        pa.record_batch({name: spans[name] for name in _SPAN_DTYPE.names})
        for spans in iter_spans()
    )


def _deduplicate_run(run: Run) -> tuple[Run, np.ndarray]:
    """Keep the first of each set of identical entries, and return the spans of all its members."""
    locations = run.suffixes.places
    is_duplicate = run.shared == entry_sizes(locations)
    unique_indices = np.flatnonzero(~is_duplicate)
    duplicate_spans = _locations_to_spans(
        locations[is_duplicate | np.roll(is_duplicate, -1)]
    )
    return (
        Run(run.suffixes.take(unique_indices), run.shared[unique_indices]),
        duplicate_spans,
    )


def _find_repeated_windows(run: Run, anchoring: AnchorConfig) -> np.ndarray:
    """Return the spans of all windows that occur more than once in a sorted run.

    Two windows that start ``offset`` bytes before their anchors are equal if they match for
    ``offset`` bytes backward and for the remaining bytes forward. Entries match forward if they lie
    in the same suffix array interval with a sufficient LCP; the same holds backward when sorted by
    the reversed preceding bytes. A window is therefore repeated if its (forward, backward) interval
    pair is, which avoids comparing entries pairwise.
    """
    forward_lcp = np.minimum(run.shared, run.suffixes.places["ahead"])
    shares_prefix = forward_lcp >= anchoring.prefix
    candidates = np.flatnonzero(shares_prefix | np.roll(shares_prefix, -1))
    suffixes = run.suffixes.take(candidates)
    forward_lcp = forward_lcp[candidates]
    reversed_contexts = [
        entry[: entry.index(END_OF_SUFFIX) : -1] for entry in suffixes.entries
    ]
    order = sorted(range(len(reversed_contexts)), key=reversed_contexts.__getitem__)
    backward_lcp = common_prefix_lengths([reversed_contexts[i] for i in order])
    rank = np.argsort(order)
    min_offset, max_offset = np.full((2, len(candidates)), -1)
    for offset in range(anchoring.choices):
        is_interval_start = forward_lcp < anchoring.length - offset
        is_singleton = is_interval_start & np.roll(is_interval_start, -1)
        eligible = np.flatnonzero(~is_singleton & (suffixes.places["behind"] >= offset))
        pair_keys = (
            np.cumsum(is_interval_start)[eligible] << 32
            | np.cumsum(backward_lcp < offset)[rank[eligible]]
        )
        _, pair_ids, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        repeated = eligible[counts[pair_ids] > 1]
        min_offset[repeated[min_offset[repeated] < 0]] = offset
        max_offset[repeated] = offset
    locations = suffixes.places
    locations["behind"], locations["ahead"] = max_offset, anchoring.length - min_offset
    return _locations_to_spans(locations[max_offset >= 0])


def _locations_to_spans(locations: np.ndarray) -> np.ndarray:
    """Return the merged byte spans covered by the entries at ``locations``."""
    position = locations["position"].astype(np.int64)
    spans = np.empty(len(locations), _SPAN_DTYPE)
    spans["id"], spans["digest"] = locations["id"], locations["digest"]
    spans["start"], spans["end"] = (
        position - locations["behind"],
        position + locations["ahead"],
    )
    return _merge_overlapping_spans(spans)


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each row's overlapping spans locally, before the shuffle."""
    if len(spans) < 2:
        return spans
    spans = spans[np.lexsort((spans["start"], spans["digest"], spans["id"]))]
    is_new_row = (np.diff(spans["id"]) != 0) | (np.diff(spans["digest"]) != 0)
    row_base = np.cumsum(np.append(False, is_new_row)) << 32
    running_max_end = np.maximum.accumulate(row_base + spans["end"])
    group_starts = np.flatnonzero(
        np.append(True, (row_base + spans["start"])[1:] > running_max_end[:-1])
    )
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    for texts, spans in batches:
        for row_slice in text_slices(texts):
            yield pa.array(
                map(
                    remove_from_text,
                    texts[row_slice].to_pylist(),
                    spans[row_slice].to_pylist(),
                ),
                pa.binary(),
            )
