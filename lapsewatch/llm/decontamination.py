"""Detect benchmark passages in training documents using winnowing fingerprints.

For both documents and benchmark items, the word k-gram with the smallest hash in each sliding
window becomes a fingerprint. The sizes guarantee that any shared window contains a k-gram selected
on both sides. Fingerprints carry the hashes of their surrounding words; after the join, each match
is extended in both directions to check that it covers a full window. A fixed-size bitmap filters
out almost all fingerprints of clean documents before the join. A large benchmark saturates the
bitmap and raises its false positive rate, which slows the job but does not change the results.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
    zip_with,
)

from lapsewatch.columns import require_columns
from lapsewatch.llm.corpus import select_keyed_texts, row_key, sanitize_text
from lapsewatch.llm.spans import collect_spans_per_row, merge_spans, total_length
from lapsewatch.llm.texts import (
    Words,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    make_text_udf,
    sliding_window_argmin,
)
from lapsewatch.operators.joins import Lookup, broadcast_if_small
from lapsewatch.session import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BITMAP_WORDS = 1 << 20

# Each fingerprint takes about 200 bytes, including the hashes of its surrounding words.
_MAX_BROADCAST_FINGERPRINTS = 200_000

_WINNOWED_SCHEMA = """struct<n_words: long, fingerprints: array<struct<
    window: long, hash: long, position: long, before: array<long>, onward: array<long>>>>"""


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if shared windows cover at least ``min_percent`` of its words."""

    window_words: int = 13
    min_percent: int = 5


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. A window is ``rule.window_words`` consecutive words of a benchmark
    item; a shorter item is a single window, and an item with no words has none. The result has
    ``doc_id``, ``n_words``, the word ``spans`` covered by matching windows, their total length
    ``n_hit``, the sorted ``item_ids`` and ``contaminated``.

    Null texts have no words and are not contaminated. Duplicate rows each get a result. Duplicate
    item ids are listed once; an item with a null id counts toward the overlap but is not listed.
    Other columns are ignored.
    """
    return _compute_overlap(docs, benchmark, rule).drop("row_key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, keeping all columns."""
    contaminated_keys = (
        _compute_overlap(docs, benchmark, rule)
        .filter("contaminated")
        .select("row_key")
        .distinct()
    )
    contaminated_keys = broadcast_if_small(materialize(contaminated_keys))
    return docs.join(
        contaminated_keys, row_key(docs) == contaminated_keys["row_key"], "left_anti"
    )


def winnow(
    hashes: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select k-grams of word hashes so that identical runs of ``window`` words select the same one.

    Returns the start positions and hashes of the selected k-grams. Windows do not cross the text
    boundaries in ``bounds``.
    """
    kgram_size = window // 2 + 1
    kgram_hashes = mix64(hashes)
    for shift in range(1, kgram_size):
        kgram_hashes = mix64(kgram_hashes[:-1] + hashes[shift:])
    window_starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0)
    )
    min_positions = sliding_window_argmin(kgram_hashes, window - kgram_size + 1)[
        window_starts
    ]
    positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return positions, kgram_hashes[positions]


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    benchmark_lookup = Lookup.of(
        _fingerprint_benchmark(benchmark, rule), _MAX_BROADCAST_FINGERPRINTS
    )
    fingerprinted_df = materialize(
        _fingerprint_documents(docs, benchmark_lookup.stored)
    )
    candidates_df = fingerprinted_df.selectExpr("row_key", "inline(fingerprints)")
    backward_length = _common_prefix_length("before", "item_before")
    forward_length = _common_prefix_length("onward", "item_onward")
    matches_df = materialize(
        benchmark_lookup.join(candidates_df, ["window", "hash"], "row_key")
        .withColumns(
            {
                "start": col("position") - backward_length,
                "end": col("position") + forward_length,
            }
        )
        .filter("end - start >= window")
        .select("row_key", "item_id", "start", "end")
    )
    item_ids_df = matches_df.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    overlap_df = collect_spans_per_row(merge_spans(matches_df)).join(
        item_ids_df, "row_key"
    )
    # The span and item id arrays are unbounded, so force a sort-merge join instead of a broadcast.
    joined_df = fingerprinted_df.drop("fingerprints").join(
        materialize(overlap_df).hint("merge"), "row_key", "left"
    )
    spans = coalesce("spans", array())
    n_hit = col("n_hit")
    return joined_df.select(
        "row_key",
        "doc_id",
        "n_words",
        spans.alias("spans"),
        total_length(spans).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rule.min_percent * col("n_words"))
    )


def _fingerprint_benchmark(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    require_columns(benchmark, ["item_id", "text"], "the benchmark")

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _SEPARATORS, fold_case=True)
        window_sizes = np.unique(np.clip(np.diff(words.bounds), 1, rule.window_words))
        return _fingerprint_batch(words, window_sizes.tolist())

    fingerprint_udf = make_text_udf(
        benchmark.sparkSession, fingerprint_texts, _WINNOWED_SCHEMA
    )
    return (
        benchmark.select(
            "item_id",
            fingerprint_udf(sanitize_text(benchmark["text"])).alias("winnowed"),
        )
        .selectExpr("item_id", "winnowed.n_words", "inline(winnowed.fingerprints)")
        .filter(f"window = least(n_words, {rule.window_words})")
        .selectExpr(
            "window",
            "hash",
            "item_id",
            "before AS item_before",
            "onward AS item_onward",
        )
        .distinct()
    )


def _fingerprint_documents(
    docs: DataFrame, benchmark_fingerprints: DataFrame
) -> DataFrame:
    """Return each document's word count and the fingerprints that may match the benchmark."""
    window_sizes = sorted(benchmark_fingerprints.agg(collect_set("window")).first()[0])
    bitmap_index = expr(f"shiftrightunsigned(hash, 6) % {_BITMAP_WORDS}").alias("word")
    bitmasks = (
        benchmark_fingerprints.groupBy(bitmap_index)
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return _fingerprint_batch(
            Words.of(texts, _SEPARATORS, fold_case=True),
            window_sizes,
            broadcast_bitmap.value,
        )

    fingerprint_udf = make_text_udf(
        docs.sparkSession, fingerprint_texts, _WINNOWED_SCHEMA
    )
    fingerprinted_df = select_keyed_texts(docs).withColumn(
        "winnowed", fingerprint_udf("text")
    )
    return fingerprinted_df.select("doc_id", "row_key", "winnowed.*")


def _fingerprint_batch(
    words: Words, window_sizes: Iterable[int], bitmap: np.ndarray | None = None
) -> pa.Array:
    """Fingerprint each text at every window size, including the word hashes a window can cover."""
    hashes = words.hashes()
    chunks = [np.empty((3, 0), np.int64)]
    for window in window_sizes:
        positions, kgram_hashes = winnow(hashes, words.bounds, window)
        if bitmap is not None:
            in_bitmap = (
                bitmap[(kgram_hashes >> 6) % _BITMAP_WORDS] >> (kgram_hashes & 63)
            ) & 1 == 1
            positions = positions[in_bitmap]
            kgram_hashes = kgram_hashes[in_bitmap]
        chunks.append(
            [positions, kgram_hashes.view(np.int64), np.full_like(positions, window)]
        )
    stacked = np.hstack(chunks)
    position, kgram_hash, window = stacked[:, np.argsort(stacked[0], kind="stable")]
    text_index = np.searchsorted(words.bounds, position, "right") - 1
    n_before = np.minimum((window - 1) // 2, position - words.bounds[text_index])
    n_onward = np.minimum(window, words.bounds[text_index + 1] - position)
    signed_hashes = hashes.view(np.int64)
    fingerprints = pa.record_batch(
        {
            "window": window,
            "hash": kgram_hash,
            "position": position - words.bounds[text_index],
            "before": _to_list_array(
                signed_hashes[-concat_ranges(1 - position, n_before)],
                sizes_to_offsets(n_before),
            ),
            "onward": _to_list_array(
                signed_hashes[concat_ranges(position, n_onward)],
                sizes_to_offsets(n_onward),
            ),
        }
    )
    fingerprints_per_text = _to_list_array(
        fingerprints.to_struct_array(), np.searchsorted(position, words.bounds)
    )
    n_words = np.diff(words.bounds)
    return pa.StructArray.from_arrays(
        [n_words, fingerprints_per_text], ["n_words", "fingerprints"]
    )


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _common_prefix_length(one: str, other: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(one, other, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1
