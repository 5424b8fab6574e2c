"""Parsing of incoming prediction files, whose schemas vary from file to file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    col,
    count,
    expr,
    get,
    lit,
    when,
)

from lapsewatch.columns import CLIENT_COL, KEY_COLUMNS, SCORE_COL, SNAPSHOT_COL
from lapsewatch.functions.scores import PRIOR_MODEL, SCORE_PREFIX, score_column
from lapsewatch.operators.joins import lookup_join
from lapsewatch.sources import schemas
from lapsewatch.sources.csv_records import parse_field_sql
from lapsewatch.sources.exports import with_fields

_IS_PREDICTION = f"target_table = '{schemas.MODEL_SCORES.name}'"


def check_headers(lines_df: DataFrame, preferred_model: str) -> DataFrame:
    """Return one row per file with its missing key columns, score column and data line count."""
    line_counts_df = (
        _filter_data_lines(lines_df)
        .groupBy("file_name")
        .agg(count("*").alias("data_lines"))
    )
    headers_df = _parse_headers(lines_df, preferred_model).drop("names")
    return headers_df.join(line_counts_df, "file_name", "left").fillna(
        {"data_lines": 0}
    )


def read_predictions(lines_df: DataFrame, preferred_model: str) -> DataFrame:
    """Parse the lines of the usable files into typed rows, using each file's own header.

    Lines that do not match their header, or have no valid date, are dropped. Any other
    unparseable value becomes null.
    """
    column_positions_df = (
        _parse_headers(lines_df, preferred_model)
        .filter("usable")
        .selectExpr(
            "file_name",
            "score_column",
            "size(names) AS width",
            f"int(array_position(names, '{CLIENT_COL}')) - 1 AS client_at",
            f"int(array_position(names, '{SNAPSHOT_COL}')) - 1 AS date_at",
            "int(array_position(names, score_column)) - 1 AS score_at",
        )
    )
    return (
        with_fields(
            lookup_join(
                _filter_data_lines(lines_df),
                column_positions_df,
                ["file_name"],
                spread_by="line_id",
            )
        )
        .filter("size(fields) = width")
        .selectExpr(
            "line_id",
            f"{parse_field_sql('get(fields, client_at)', schemas.ID)} AS {CLIENT_COL}",
            f"{parse_field_sql('get(fields, date_at)', schemas.DATE)} AS {SNAPSHOT_COL}",
            "score_column",
            f"{parse_field_sql('get(fields, score_at)', schemas.SCORE)} AS {SCORE_COL}",
        )
        .filter(col(SNAPSHOT_COL).isNotNull())
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(f"{_IS_PREDICTION} AND line_no > 1")


def _parse_headers(lines_df: DataFrame, preferred_model: str) -> DataFrame:
    header_names = col("names")
    preferred_col = score_column(preferred_model)
    non_baseline_cols = F.filter(
        header_names,
        lambda name: name.startswith(SCORE_PREFIX)
        & (name != score_column(PRIOR_MODEL)),
    )
    selected_col = when(
        array_contains(header_names, preferred_col), preferred_col
    ).otherwise(get(non_baseline_cols, 0))
    missing_keys = array_except(lit(sorted(KEY_COLUMNS)), header_names)
    return (
        lines_df.filter(f"{_IS_PREDICTION} AND line_no = 1")
        .selectExpr("file_name", "split(coalesce(line_text, ''), ',') AS names")
        .withColumns(
            {
                "missing_columns": array_join(missing_keys, ","),
                "score_column": selected_col,
            }
        )
        .withColumn("usable", expr("missing_columns = '' AND score_column IS NOT NULL"))
    )
