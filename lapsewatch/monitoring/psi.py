"""Population stability index (PSI) of binned data, for many features and comparisons at once."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    log,
    map_from_arrays,
    when,
)

from lapsewatch.columns import SNAPSHOT_COL
from lapsewatch.functions.expressions import nested_literal, first_match
from lapsewatch.functions.splits import TRAIN, TimeSplit

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 1e-6

# Exclusive upper bound for each status; a PSI at or above the last one is a significant shift.
PSI_STATUS_THRESHOLDS = {"stable": 0.10, "moderate_shift": 0.25}

BASELINE = "baseline"


@dataclass(frozen=True)
class Sides:
    """The baseline and comparison populations ("sides"), each a set of snapshots.

    ``of_snapshot`` maps each snapshot date to its sides; ``sizes`` maps each side to its row count.
    """

    of_snapshot: Mapping[date, Sequence[str]]
    sizes: Mapping[str, int]

    @classmethod
    def by_split(
        cls, row_counts: Mapping[date, int], split: TimeSplit, prefix: str = ""
    ) -> "Sides":
        """Compare the validation and test periods with the training period."""
        split_by_date = {day: split.of(day) for day in row_counts}
        sides_by_date = {
            day: [BASELINE if name == TRAIN else f"{prefix}{TRAIN}_vs_{name}"]
            for day, name in split_by_date.items()
        }
        return cls._sized(sides_by_date, row_counts)

    @classmethod
    def by_snapshot(
        cls,
        row_counts: Mapping[date, int],
        split: TimeSplit,
        snapshot_date: date | None = None,
    ) -> "Sides":
        """Compare each snapshot, or only ``snapshot_date``, with the whole training period.

        Each comparison is named after its snapshot date.
        """
        sides_by_date = {
            day: [str(day)] * (snapshot_date in (None, day))
            + [BASELINE] * (split.of(day) == TRAIN)
            for day in row_counts
        }
        return cls._sized(sides_by_date, row_counts)

    @classmethod
    def _sized(
        cls, sides_by_date: Mapping[date, Sequence[str]], row_counts: Mapping[date, int]
    ) -> "Sides":
        side_sizes = Counter()
        for day, side_names in sides_by_date.items():
            side_sizes.update(dict.fromkeys(side_names, row_counts[day]))
        return cls(sides_by_date, dict(side_sizes))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``side``, exploding each row into one row per side that it belongs to."""
        sides_by_date = map_from_arrays(
            nested_literal(list(self.of_snapshot), "array<date>"),
            nested_literal(list(self.of_snapshot.values()), "array<array<string>>"),
        )
        return df.withColumn("side", explode(sides_by_date[col(SNAPSHOT_COL)]))


def count_rows_per_snapshot(df: DataFrame) -> dict[date, int]:
    """Count rows per snapshot date; with one entry per date, the result is safe to collect."""
    return dict(
        df.filter(col(SNAPSHOT_COL).isNotNull()).groupBy(SNAPSHOT_COL).count().collect()
    )


def join_baseline_counts(
    counts_df: DataFrame, side_sizes: Mapping[str, int]
) -> DataFrame:
    """Pair each bin's baseline ``count`` with its count in every other ``side``.

    The remaining columns form the bin key. A bin that is non-empty on either side gets one row per
    ``comparison``, with ``expected_rows`` and ``actual_rows``.
    """
    bin_columns = [name for name in counts_df.columns if name not in ("side", "count")]
    is_baseline = col("side") == BASELINE
    all_comparisons = nested_literal(
        [side for side in side_sizes if side != BASELINE], "array<string>"
    )
    comparisons = when(is_baseline, all_comparisons).otherwise(array("side"))
    return (
        counts_df.withColumn("comparison", explode(comparisons))
        .groupBy("comparison", *bin_columns)
        .agg(
            F.sum(when(is_baseline, col("count")).otherwise(0)).alias("expected_rows"),
            F.sum(when(is_baseline, 0).otherwise(col("count"))).alias("actual_rows"),
        )
    )


def with_psi_components(
    paired_counts_df: DataFrame, side_sizes: Mapping[str, int]
) -> DataFrame:
    """Convert paired counts to shares of each side's total and add each bin's PSI contribution."""
    actual_size = nested_literal(dict(side_sizes), "map<string, bigint>")[
        col("comparison")
    ]
    shares = {
        "expected_pct": col("expected_rows") / lit(side_sizes.get(BASELINE)),
        "actual_pct": col("actual_rows") / actual_size,
    }
    shares_df = paired_counts_df.withColumns(shares).drop(
        "expected_rows", "actual_rows"
    )
    return shares_df.withColumn("psi_component", psi_component())


def psi_component() -> Column:
    """Compute a bin's PSI contribution from ``expected_pct`` and ``actual_pct``."""
    expected = greatest("expected_pct", lit(MIN_SHARE))
    actual = greatest("actual_pct", lit(MIN_SHARE))
    return (actual - expected) * log(actual / expected)


def summarise_psi(bins_df: DataFrame) -> DataFrame:
    """Sum the bin contributions into ``psi`` per comparison and feature, and add its ``status``."""
    psi_df = bins_df.groupBy("comparison", "feature").agg(
        F.sum("psi_component").alias("psi")
    )
    rules = (
        (col("psi") < threshold, status)
        for status, threshold in PSI_STATUS_THRESHOLDS.items()
    )
    return psi_df.withColumn(
        "status", first_match(rules, otherwise="significant_shift")
    )
