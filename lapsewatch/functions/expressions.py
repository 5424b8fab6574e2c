"""Column expression helpers used throughout the library."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    expr,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nanvl,
    stack,
    try_divide,
    when,
)

from lapsewatch.columns import MISSING_LABEL

NAN = float("nan")


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, avoiding one expression per element."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Divide, returning ``default`` where the denominator is zero or either operand is null."""
    quotient = try_divide(numerator, denominator)
    return quotient if default is None else coalesce(quotient, lit(default))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def clipped_log_odds(probability_col: str, epsilon: float) -> Column:
    """Return the log odds of a probability clipped to ``[epsilon, 1 - epsilon]``."""
    clipped = least(greatest(probability_col, lit(epsilon)), lit(1 - epsilon))
    return log(clipped / (1 - clipped))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def to_label(column: str) -> Column:
    """Cast a column to string for reporting, replacing null with ``MISSING_LABEL``."""
    return coalesce(col(column).cast("string"), lit(MISSING_LABEL))


def unpivot_as_labels(
    columns: Sequence[str], null_label: str | None = MISSING_LABEL
) -> Column:
    """Unpivot ``columns`` into one (column name, string value) row each."""
    labels = (
        coalesce(col(quote_identifier(name)).cast("string"), lit(null_label))
        for name in columns
    )
    stack_args = (
        arg for name, label in zip(columns, labels) for arg in (lit(name), label)
    )
    return stack(lit(len(columns)), *stack_args)


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first rule whose condition is true."""
    (condition, value), *remaining_rules = rules
    case_expr = when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into one ``array<double>``, preserving nulls."""
    elements = ", ".join(f"double({quote_identifier(name)})" for name in columns)
    return expr(f"CAST(array({elements}) AS array<double>)")


def without_codegen_fusion(array_col: Column) -> Column:
    """Return an ``array<double>`` unchanged, but evaluated outside whole-stage codegen.

    Fusing a wide projection with a scan generates a method too large for the JVM to compile. A
    higher-order function, even over an empty array, excludes the projection from whole-stage
    codegen, so its generated code is split into small methods.
    """
    return concat(array_col, F.filter(array().cast("array<double>"), isnotnull))
