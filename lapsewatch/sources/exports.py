"""Validation of exported CSV lines against their table schemas, and parsing of the valid ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from lapsewatch.operators.duplicates import with_duplicate_of
from lapsewatch.sources.csv_records import split_fields, parse_field_sql, unquote_fields
from lapsewatch.sources.schemas import EXPORT_LINES, TableSchema

LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"
DUPLICATE_KEY = "duplicate_key"

_LINE_COLUMNS = list(EXPORT_LINES.columns)


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, an array of each line's unquoted values; null if the line cannot be split."""
    return lines_df.withColumn("fields", split_fields("line_text")).withColumn(
        "fields", unquote_fields("fields")
    )


def validate_lines(lines_df: DataFrame, tables: Sequence[TableSchema]) -> DataFrame:
    """Validate each data line of the given tables independently, in one scan or on a stream.

    Adds ``fields``, ``outcome`` and ``column_name``, the leftmost column with the reported error.
    """
    error_sql = _case_by_table_sql(
        {table.name: _first_error_sql(table) for table in tables}
    )
    is_selected_table = col("target_table").isin([table.name for table in tables])
    return (
        with_fields(lines_df.filter(is_selected_table & (col("line_no") > 1)))
        # explode() blocks predicate pushdown, so downstream filters do not rerun the validation.
        .selectExpr("*", f"explode(array({error_sql})) AS fault").selectExpr(
            *_LINE_COLUMNS,
            "fields",
            f"coalesce(fault.outcome, '{LOADED}') AS outcome",
            "fault.column_name AS column_name",
        )
    )


def reject_duplicate_keys(
    validated_df: DataFrame, tables: Sequence[TableSchema]
) -> DataFrame:
    """Keep the first valid line per key and reject the rest, pointing ``kept_line_id`` at it."""
    key_sql_by_table = {
        table.name: f"string({_typed_field_sql(table, table.key) if table.key else 'NULL'})"
        for table in tables
    }
    keyed_df = validated_df.withColumn(
        "key",
        when(col("outcome") == LOADED, expr(_case_by_table_sql(key_sql_by_table))),
    )
    flagged_df = with_duplicate_of(
        keyed_df, ["target_table", "key"], "line_id", "kept_line_id"
    )
    outcome = when(col("kept_line_id").isNull(), col("outcome")).otherwise(
        DUPLICATE_KEY
    )
    return flagged_df.withColumn("outcome", outcome).select(
        *validated_df.columns, "kept_line_id"
    )


def get_loaded_rows(validated_df: DataFrame, table: TableSchema) -> DataFrame:
    """Return the typed valid rows of one table, each with its source ``line_id``."""
    columns = [f"{_typed_field_sql(table, name)} AS {name}" for name in table.columns]
    is_loaded = (col("target_table") == table.name) & (col("outcome") == LOADED)
    return validated_df.filter(is_loaded).selectExpr(*columns, "line_id")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, each with its rejection reason."""
    return validated_df.filter(col("outcome") != LOADED).drop("fields")


def _first_error_sql(table: TableSchema) -> str:
    """Build SQL that returns the first check a line fails, or null for a valid line."""
    checks = [
        (f"fields IS NULL OR size(fields) != {len(table.columns)}", MALFORMED, "NULL")
    ]
    for name in table.columns:
        is_invalid = f"{_field_text_sql(table, name)} IS NOT NULL AND {_typed_field_sql(table, name)} IS NULL"
        checks.append((is_invalid, BAD_VALUE, f"'{name}'"))
    for name in table.required:
        checks.append(
            (f"{_field_text_sql(table, name)} IS NULL", MISSING_REQUIRED, f"'{name}'")
        )
    branches = (
        f"WHEN {condition} THEN struct('{outcome}' AS outcome, string({column}) AS column_name)"
        for condition, outcome, column in checks
    )
    return f"CASE {' '.join(branches)} END"


def _case_by_table_sql(sql_by_table: dict[str, str]) -> str:
    branches = (
        f"WHEN '{table_name}' THEN {sql}" for table_name, sql in sql_by_table.items()
    )
    return f"CASE target_table {' '.join(branches)} END"


def _field_text_sql(table: TableSchema, column: str) -> str:
    return f"get(fields, {list(table.columns).index(column)})"


def _typed_field_sql(table: TableSchema, column: str) -> str:
    return parse_field_sql(
        _field_text_sql(table, column), table.columns[column], table.text_limit(column)
    )
