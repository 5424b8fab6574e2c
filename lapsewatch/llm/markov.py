"""Variable-order Markov models over the bytes of short strings.

Each n-gram is packed into an integer using nine bits per symbol, with the last symbol in the lowest
bits. Symbols are nonzero, so the integer also encodes the length. Shifting out the last symbol
gives the context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from lapsewatch.llm.texts import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    text_slices,
)
from lapsewatch.session import materialize, add_package_to_worker_path

MAX_ORDER = 6

_SYMBOL_BITS = 9

# Bytes map to symbols 1 to 256; symbol 257 marks the start and end of a string.
_BOUNDARY = _ALPHABET = 257


@dataclass(frozen=True)
class MarkovModel:
    """A Witten-Bell smoothed model: an n-gram's discounted probability (``shares``) plus its
    context's escape weight times the lower-order estimate. ``grams`` and ``contexts`` are sorted.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(
        cls, order: int, ngrams: np.ndarray, discounted_probs: np.ndarray
    ) -> "MarkovModel":
        """Build a model, using each context's remaining probability mass as its escape weight."""
        contexts, context_idx = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
        return cls(
            order,
            ngrams,
            discounted_probs,
            contexts,
            1 - np.bincount(context_idx, discounted_probs),
        )

    def log_likelihoods(self, strings: pa.Array) -> np.ndarray:
        """Return each string's mean natural log probability per symbol, including the end."""
        by_length, offsets = ngrams_by_length(strings, self.order)
        probability = 1 / _ALPHABET
        for ngrams in by_length:
            escape = _look_up(
                self.contexts, self.escapes, ngrams >> _SYMBOL_BITS, default=1.0
            )
            discounted_prob = _look_up(self.grams, self.shares, ngrams, default=0.0)
            probability = discounted_prob + escape * probability
        return np.add.reduceat(np.log(probability), offsets[:-1]) / np.diff(offsets)


def ngrams_by_length(
    strings: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each symbol, shortest first, and each string's symbol offset.

    ASCII letters are lowercased.
    """
    data, offsets = to_bytes_and_offsets(strings)
    sizes = np.diff(offsets)
    starts = offsets[:-1] + (order + 1) * np.arange(1, len(offsets))
    symbols = np.full(len(data) + (order + 1) * len(offsets), _BOUNDARY)
    symbols[concat_ranges(starts, sizes)] = (
        np.frombuffer(data.lower(), np.uint8).astype(np.int64) + 1
    )
    target_idx = concat_ranges(starts, sizes + 1)
    by_length = [symbols[target_idx]]
    for lag in range(1, order + 1):
        by_length.append(
            by_length[-1] | symbols[target_idx - lag] << _SYMBOL_BITS * lag
        )
    return by_length, sizes_to_offsets(sizes + 1)


def fit_markov_models(
    examples: DataFrame, order: int, max_ngrams: int
) -> dict[bool, MarkovModel]:
    """Count the n-grams in the ``string`` column and fit one model per ``label`` value.

    N-grams that account for less than ``1 / max_ngrams`` of all n-grams of their length are pruned,
    and their probability mass backs off to the shorter context. At most ``max_ngrams`` of each
    length are therefore collected to the driver, regardless of input size.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (False, True):
                strings = batch["string"].filter(pc.equal(batch["label"], label))
                for rows in text_slices(strings):
                    for occurrences in ngrams_by_length(strings[rows], order)[0]:
                        ngrams, counts = np.unique(occurrences, return_counts=True)
                        labels = np.full(len(ngrams), label)
                        yield pa.record_batch(
                            {"label": labels, "gram": ngrams, "count": counts}
                        )

    add_package_to_worker_path(examples.sparkSession)
    counts_df = materialize(
        examples.select("label", "string")
        .mapInArrow(count_ngrams, "label boolean, gram long, count long")
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
    )
    n_symbols = (
        counts_df.filter(f"gram <= {_ALPHABET}").agg(F.sum("count")).first()[0] or 0
    )
    context_window = Window.partitionBy("label", shiftright("gram", _SYMBOL_BITS))
    frequent_ngrams = (
        counts_df.withColumn(
            "share", col("count") / F.sum(col("count") + 1).over(context_window)
        )
        .filter(col("count") >= n_symbols / max_ngrams)
        .toArrow()
        .sort_by("gram")
    )
    labels, ngrams, discounted_probs = (
        frequent_ngrams[name].to_numpy() for name in ("label", "gram", "share")
    )
    return {
        label: MarkovModel.of(
            order, ngrams[labels == label], discounted_probs[labels == label]
        )
        for label in (False, True)
    }


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(queries), default)
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)
