"""Split the timeline into periods so that overlapping windows can share partial aggregates."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, size

from lapsewatch.columns import SNAPSHOT_COL
from lapsewatch.functions.calendar import TimeWindow
from lapsewatch.functions.expressions import nested_literal

# Maximum size of the per-day lookup array. Longer ranges, e.g. due to an outlier snapshot date,
# fall back to searching the period boundaries.
MAX_LOOKUP_DAYS = 10_000


class Periods:
    """Disjoint date ranges delimited by the boundaries of every window at every snapshot.

    No window starts or ends inside a period, so rows can be pre-aggregated per period and every
    window is a union of whole periods. The lookups are literals whose size depends only on the
    calendar, which turns a range join into a projection.
    """

    def __init__(
        self, snapshots: Sequence[date], windows: Iterable[TimeWindow]
    ) -> None:
        if not snapshots:
            raise ValueError("At least one snapshot date is needed")
        self._spans = list(dict.fromkeys(windows))
        self._windows = {
            snapshot: [window.at(snapshot) for window in self._spans]
            for snapshot in snapshots
        }
        boundaries = {
            day
            for date_ranges in self._windows.values()
            for bounds in date_ranges
            for day in bounds
        }
        self._first = min(boundaries)
        self._after_last = max(boundaries)
        self._borders = sorted(boundaries - {date.min, date.max})

    def covers(self, date_col: str) -> Column:
        """Return a pushdown-friendly predicate for the overall date range of the windows."""
        predicate = col(date_col).isNotNull()
        if self._first != date.min:
            predicate &= col(date_col) >= self._first
        if self._after_last != date.max:
            predicate &= col(date_col) < self._after_last
        return predicate

    def number_of(self, date_col: str) -> Column:
        """Return the period index of a date; period 0 is everything before the first boundary."""
        origin = self._borders[0] - timedelta(days=1)
        max_offset = (self._borders[-1] - origin).days
        if max_offset > MAX_LOOKUP_DAYS:
            boundaries = nested_literal(self._borders, "array<date>")
            return size(
                F.filter(boundaries, lambda boundary: boundary <= col(date_col))
            )
        period_by_offset = [
            bisect_right(self._borders, origin + timedelta(days=offset))
            for offset in range(max_offset + 1)
        ]
        offset = expr(
            f"least(greatest(datediff({date_col}, DATE '{origin}'), 0), {max_offset})"
        )
        return nested_literal(period_by_offset, "array<int>")[offset]

    def snapshots_of(self, period_col: str) -> Column:
        """Explode a period into one row per snapshot with a window that contains it."""
        snapshots_by_period = [
            [
                {SNAPSHOT_COL: snapshot, "span_bits": bitmask}
                for snapshot, date_ranges in self._windows.items()
                if (bitmask := _window_bitmask(period_start, date_ranges))
            ]
            for period_start in [date.min, *self._borders]
        ]
        data_type = f"array<array<struct<{SNAPSHOT_COL}: date, span_bits: bigint>>>"
        return inline(nested_literal(snapshots_by_period, data_type)[col(period_col)])

    def only_within(self, window: TimeWindow) -> str:
        """Return the SQL FILTER clause that limits an aggregate of exploded rows to one window."""
        return f"FILTER (WHERE (span_bits & {1 << self._spans.index(window)}L) != 0L)"


def _window_bitmask(day: date, date_ranges: list[tuple[date, date]]) -> int:
    return sum(
        1 << index
        for index, (start, end) in enumerate(date_ranges)
        if start <= day < end
    )
