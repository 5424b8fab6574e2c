"""Snapshot calendars and time windows relative to a snapshot date."""

from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

# The first and last labelled monthly snapshots, and the first date whose labels are not yet known.
FIRST_SNAPSHOT = date(2024, 1, 1)
LAST_SNAPSHOT = date(2025, 10, 1)
SCORING_DATE = date(2026, 1, 1)


def month_start(day: date, months_later: int = 0) -> date:
    """Return the first day of the month ``months_later`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return date.max if year > date.max.year else date(year, month + 1, 1)


def quarter_start(day: date) -> date:
    """Return the first day of the calendar quarter containing ``day``."""
    return month_start(day, -((day.month - 1) % 3))


def monthly_snapshots(
    start_date: date = FIRST_SNAPSHOT, end_date: date = LAST_SNAPSHOT
) -> list[date]:
    """Return the month starts from ``start_date`` to ``end_date``, inclusive."""
    months = (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    month_starts = (month_start(start_date, offset) for offset in range(months + 1))
    return [snapshot for snapshot in month_starts if snapshot >= start_date]


def weekly_snapshots(
    start_date: date = FIRST_SNAPSHOT, end_date: date = LAST_SNAPSHOT
) -> list[date]:
    """Return the Mondays from ``start_date`` to ``end_date``, inclusive."""
    first_monday = start_date + timedelta(days=-start_date.weekday() % 7)
    return [
        first_monday + timedelta(days=offset)
        for offset in range(0, (end_date - first_monday).days + 1, 7)
    ]


def add_days(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping the result to ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    target_month = month_start(day, months)
    return target_month.replace(
        day=min(day.day, monthrange(target_month.year, target_month.month)[1])
    )


@dataclass(frozen=True)
class TimeWindow:
    """A half-open range ``[start, end)`` of offsets from a snapshot date; ``None`` is unbounded.

    ``shift`` applies an offset to a snapshot date.
    """

    start: int | None
    end: int | None
    shift: Callable[[date, int], date] = add_days

    def at(self, snapshot: date) -> tuple[date, date]:
        """Return the window's inclusive start date and exclusive end date for ``snapshot``."""
        return (
            date.min if self.start is None else self.shift(snapshot, self.start),
            date.max if self.end is None else self.shift(snapshot, self.end),
        )


# Both windows exclude the snapshot date, whose data is incomplete when features are computed.
HISTORY = TimeWindow(None, 0)
FUTURE = TimeWindow(1, None)


def last_days(days: int) -> TimeWindow:
    """Return the window of ``days`` days before the snapshot."""
    return TimeWindow(-days, 0)


def previous_days(days: int) -> TimeWindow:
    """Return the window of ``days`` days before ``last_days(days)``."""
    return TimeWindow(-2 * days, -days)


def next_days(days: int) -> TimeWindow:
    """Return the window of ``days`` days after the snapshot."""
    return TimeWindow(1, days + 1)


def last_months(months: int) -> TimeWindow:
    """Return the window of ``months`` full calendar months before the snapshot month."""
    return TimeWindow(-months, 0, month_start)


def months_from(months: int) -> TimeWindow:
    """Return the window of ``months`` calendar months starting on the snapshot date, inclusive."""
    return TimeWindow(0, months, add_months)
