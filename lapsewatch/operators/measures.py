"""Building blocks for point-in-time features: aggregate functions, time windows and row filters.

Conditions and values are Spark SQL over the event rows, whose date column is named ``day``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from lapsewatch.functions.calendar import TimeWindow

# Cents are summed as two integers: the quotient and remainder by this unit. This is as exact as a
# wide decimal and fits 9e10 maximum-size amounts per window, but costs two additions.
_CENTS_UNIT = 10**8
_WORD_BITS = 64


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate whose partial results can be merged by reapplying the same function."""

    function: Literal["sum", "min", "max", "bit_or"]
    value: str
    span: TimeWindow

    @property
    def call(self) -> str:
        return f"{self.function}({self.value})"


@dataclass(frozen=True)
class Measure:
    """A feature defined by a SQL ``formula`` over ``parts``, referenced as ``{0}``, ``{1}``, etc.

    ``when_empty`` is the default for a window with no events. If ``per`` is set, the formula may
    also use ``{values}``: the number of distinct non-null values of that expression for which the
    last partial aggregate is positive.
    """

    parts: tuple[PartialAggregate, ...]
    formula: str = "{0}"
    when_empty: Literal["0", "NULL"] = "NULL"
    per: str | None = None


def to_cents(amount: str) -> str:
    """Return SQL that converts a two-decimal amount to the integer cents used by money measures."""
    return f"bigint({amount} * 100)"


def total(value: str, window: TimeWindow, where: str | None = None) -> Measure:
    """Sum an integer expression."""
    return Measure(
        (_build_partial_aggregate("sum", value, window, where),), when_empty="0"
    )


def count(window: TimeWindow, where: str | None = None) -> Measure:
    """Count the events in the window."""
    return total("1", window, where)


def share(window: TimeWindow, where: str, among: str | None = None) -> Measure:
    """Compute the fraction of ``among`` events matching ``where``; null for a zero denominator."""
    numerator_filter = f"{among} AND {where}" if among else where
    return Measure(
        count(window, numerator_filter).parts + count(window, among).parts,
        "nvl({0}, 0) / {1}",
    )


def mean(value: str, window: TimeWindow) -> Measure:
    """Average the non-null values of an integer column."""
    return Measure(
        total(value, window).parts + _count_non_null(value, window).parts, "{0} / {1}"
    )


def min_value(value: str, window: TimeWindow, where: str | None = None) -> Measure:
    """Compute the minimum of the non-null values."""
    return Measure((_build_partial_aggregate("min", value, window, where),))


def days_since(
    window: TimeWindow, where: str | None = None, day: str = "day"
) -> Measure:
    """Count the days from the latest event in the window to the snapshot date."""
    return Measure(
        (_build_partial_aggregate("max", day, window, where),),
        "datediff(snapshot_date, {0})",
    )


def has_events(
    window: TimeWindow, where: str | None = None, weight: str = "1"
) -> Measure:
    """Build a 0/1 flag for whether the event count, or the sum of signed weights, is positive."""
    return replace(total(weight, window, where), formula="int({0} > 0)")


def distinct_count(
    column: str, window: TimeWindow, common_values: Sequence[str], weight: str = "1"
) -> Measure:
    """Count the distinct non-null values of ``column`` whose total weight is positive.

    ``common_values`` is only an optimization: each listed value gets a dedicated sum, while all
    other values are shuffled as extra rows.
    """
    sums = [
        total(weight, window, f"{column} = '{value}'") for value in common_values
    ] + [total(weight, window)]
    presence_flags = [
        f"IF({{{index}}} > 0, 1, 0)" for index in range(len(common_values))
    ]
    in_list = ", ".join(f"'{value}'" for value in common_values)
    return Measure(
        parts=tuple(measure.parts[0] for measure in sums),
        formula=" + ".join(["{values}", *presence_flags]),
        when_empty="0",
        per=f"IF({column} IN ({in_list}), NULL, {column})",
    )


def active_days(window: TimeWindow, where: str | None = None) -> Measure:
    """Count the distinct event dates in a bounded window of days.

    Each date sets one bit in a circular bitmap at least as long as the window, so dates within a
    window never collide and the distinct count needs neither a set nor an extra shuffle.
    """
    num_words = -(-(window.end - window.start) // _WORD_BITS)
    bit_index = f"pmod(unix_date(day), {num_words * _WORD_BITS})"
    bitmask = f"shiftleft(1L, {bit_index} % {_WORD_BITS})"
    parts = tuple(
        _build_partial_aggregate(
            "bit_or",
            f"IF({bit_index} div {_WORD_BITS} = {word}, {bitmask}, 0L)",
            window,
            where,
        )
        for word in range(num_words)
    )
    formula = " + ".join(f"bigint(bit_count({{{word}}}))" for word in range(num_words))
    return Measure(parts, formula, when_empty="0")


def money_sum(
    amount_cents: str, window: TimeWindow, where: str | None = None
) -> Measure:
    """Sum amounts exactly and convert the result to the nearest double."""
    parts = (
        _build_partial_aggregate(
            "sum", f"{amount_cents} div {_CENTS_UNIT}L", window, where
        ),
        _build_partial_aggregate(
            "sum", f"{amount_cents} % {_CENTS_UNIT}L", window, where
        ),
    )
    return Measure(parts, _money_from_parts("{0}", "{1}"), when_empty="0")


def money_change(
    amount_cents: str,
    window: TimeWindow,
    baseline: TimeWindow,
    where: str | None = None,
) -> Measure:
    """Subtract the exact sum over ``baseline`` from that over ``window``, as the nearest double."""
    parts = (
        money_sum(amount_cents, window, where).parts
        + money_sum(amount_cents, baseline, where).parts
    )
    formula = _money_from_parts(
        "(nvl({0}, 0) - nvl({2}, 0))", "(nvl({1}, 0) - nvl({3}, 0))"
    )
    return Measure(parts, formula, when_empty="0")


def money_mean(
    amount_cents: str, window: TimeWindow, where: str | None = None
) -> Measure:
    """Average the non-null amounts without rounding."""
    amount_sum = money_sum(amount_cents, window, where)
    parts = amount_sum.parts + _count_non_null(amount_cents, window, where).parts
    return Measure(parts, amount_sum.formula + " / {2}")


def money_max(
    amount_cents: str, window: TimeWindow, where: str | None = None
) -> Measure:
    """Compute the maximum amount."""
    return Measure(
        (_build_partial_aggregate("max", amount_cents, window, where),), "{0} / 100D"
    )


def default_to_zero(measure: Measure) -> Measure:
    """Return a copy of the measure that defaults to 0 instead of null."""
    return replace(measure, when_empty="0")


def _build_partial_aggregate(
    function: str, value: str, window: TimeWindow, where: str | None
) -> PartialAggregate:
    return PartialAggregate(
        function, f"CASE WHEN {where} THEN {value} END" if where else value, window
    )


def _count_non_null(
    value: str, window: TimeWindow, where: str | None = None
) -> Measure:
    return count(
        window, f"{where} AND {value} IS NOT NULL" if where else f"{value} IS NOT NULL"
    )


def _money_from_parts(high: str, low: str) -> str:
    return f"({high} * {_CENTS_UNIT}D + {low}) / 100D"
