"""Exact quantiles of many columns, without a global sort or a shuffle of their values.

Spark's exact ``percentile`` holds all distinct values of a column in one task. Here each pass
builds a bounded-size histogram with map-side combining and keeps only the buckets that contain a
target rank. Later passes refine those buckets until each contains a single value. A pass narrows a
bucket by four orders of magnitude, so even a very large table takes only a few scans.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lapsewatch.functions.expressions import double_array, without_codegen_fusion
from lapsewatch.session import add_package_to_worker_path

# Value ranges are unknown in the first pass, so it buckets values by zeroing this many low-order
# bits. This gives each bucket a relative width of at most 1.6%.
_DROPPED_BITS = 46

_BUCKET_SCHEMA = (
    "column_index long, below long, bucket double, size long, low double, high double"
)

BUCKETS_PER_RANGE = 16384


@dataclass(frozen=True)
class Quantiles:
    """The order statistics of a column around the positions ``(size - 1) * k / parts``."""

    size: int
    parts: int
    value_at_rank: dict[int, float]

    def at(self, k: int) -> float:
        """Return the ``k / parts`` quantile, interpolating linearly between adjacent values."""
        rank, remainder = divmod((self.size - 1) * k, self.parts)
        lower = self.value_at_rank[rank]
        upper = self.value_at_rank[rank + 1] if remainder else lower
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (remainder / self.parts)
        )


@dataclass(frozen=True)
class _ValueRange:
    """A range ``[low, high]`` of ``size`` column values; ``below`` counts the smaller values."""

    low: float = -np.inf
    high: float = np.inf
    below: int = 0
    size: int | None = None

    def histogram(self, values: np.ndarray, num_buckets: int) -> dict[str, np.ndarray]:
        """Build a histogram of the ``values`` within this range. NaN is always excluded."""
        sorted_values = np.sort(values[(values >= self.low) & (values <= self.high)])
        if self.size is None:
            keys = (
                sorted_values.view(np.int64) >> _DROPPED_BITS << _DROPPED_BITS
            ).view(float)
        elif self.size <= num_buckets:
            keys = sorted_values
        else:
            keys = np.floor(
                (sorted_values - self.low) / (self.high - self.low) * num_buckets
            )
        starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
        sizes = np.diff(starts, append=len(keys))
        return {
            "below": np.full(len(starts), self.below),
            "bucket": keys[starts],
            "size": sizes,
            "low": sorted_values[starts],
            "high": sorted_values[starts + sizes - 1],
        }


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    parts: int,
    points: Sequence[int],
    buckets_per_range: int = BUCKETS_PER_RANGE,
) -> dict[str, Quantiles]:
    """Compute the ``k / parts`` quantile for each ``k`` in ``points``, ignoring null and NaN.

    ``df`` is scanned several times and should be materialized. Columns with no values are omitted.
    """
    value_counts: dict[str, int] = {}
    order_stats: dict[str, dict[int, float]] = {}
    ranges = {name: [_ValueRange()] for name in columns}
    while ranges:
        scanned_cols, histogram_df = list(ranges), _build_histogram(
            df, ranges, buckets_per_range
        )
        if value_counts:
            column_size = lit([value_counts[name] for name in scanned_cols])[
                col("column_index")
            ]
        else:
            column_size = F.sum("size").over(
                Window.partitionBy("column_index", "below")
            )
        buckets_df = histogram_df.withColumn("column_size", column_size.cast("long"))
        ranges = {}
        for bucket in _find_target_buckets(buckets_df, parts, points).collect():
            name = scanned_cols[bucket.column_index]
            value_counts[name] = bucket.column_size
            if bucket.low == bucket.high:
                order_stats.setdefault(name, {}).update(
                    dict.fromkeys(bucket.ranks, bucket.low)
                )
            else:
                unresolved_range = _ValueRange(
                    bucket.low, bucket.high, bucket.below, bucket.size
                )
                ranges.setdefault(name, []).append(unresolved_range)
    return {
        name: Quantiles(value_counts[name], parts, order_stats[name])
        for name in columns
        if name in order_stats
    }


def _build_histogram(
    df: DataFrame, ranges: Mapping[str, Sequence[_ValueRange]], num_buckets: int
) -> DataFrame:
    """Bucket the values within ``ranges``. Each column has at most two ranges per quantile."""

    def bucketize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_values = batch["values"].flatten().to_numpy(zero_copy_only=False)
            column_values, indices, histograms = (
                flat_values.reshape(-1, len(ranges)).T.copy(),
                [],
                [],
            )
            for index, (values, column_ranges) in enumerate(
                zip(column_values, ranges.values())
            ):
                indices += [index] * len(column_ranges)
                histograms += [
                    value_range.histogram(values, num_buckets)
                    for value_range in column_ranges
                ]
            fields = {
                name: np.concatenate([hist[name] for hist in histograms])
                for name in histograms[0]
            }
            column_index = np.repeat(
                indices, [len(hist["size"]) for hist in histograms]
            )
            yield pa.record_batch({"column_index": column_index, **fields})

    add_package_to_worker_path(df.sparkSession)
    packed_df = df.select(without_codegen_fusion(double_array(ranges)).alias("values"))
    batch_histograms_df = packed_df.mapInArrow(bucketize_batches, _BUCKET_SCHEMA)
    return batch_histograms_df.groupBy("column_index", "below", "bucket").agg(
        F.sum("size").alias("size"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _find_target_buckets(
    histogram_df: DataFrame, parts: int, points: Sequence[int]
) -> DataFrame:
    """Return the buckets containing a target rank; ``below`` counts the column's smaller values."""
    range_window = Window.partitionBy("column_index", "below").orderBy("bucket")
    count_below = col("below") + F.sum("size").over(range_window) - col("size")
    target_ranks = ", ".join(
        f"((column_size - 1) * {k} + {rounding_offset}) div {parts}"
        for k in points
        for rounding_offset in (0, parts - 1)
    )
    ranks = expr(
        f"filter(array({target_ranks}), rank -> rank >= below AND rank < below + size)"
    )
    return (
        histogram_df.withColumn("below", count_below)
        .withColumn("ranks", ranks)
        .filter("size(ranks) > 0")
    )
