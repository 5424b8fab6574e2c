"""Helpers for comparing Spark results with reference SQL, ignoring row order."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, within floating-point tolerance."""
    assert actual.schema.names == expected.schema.names
    assert _normalized_type_names(actual) == _normalized_type_names(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (left, right)
            for name, left, right in zip(actual.schema.names, actual_row, expected_row)
            if not _is_close(left, right)
        }
        assert not mismatches, f"{mismatches} in the row starting {actual_row[:3]}"


def _normalized_type_names(table: pa.Table) -> list[str]:
    """Return type names without list element nullability, which differs between the engines."""
    dtypes = table.schema.types
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in dtypes
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        if math.isnan(left) and math.isnan(right):
            return True
        return math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return left == right
