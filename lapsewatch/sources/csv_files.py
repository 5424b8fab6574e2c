"""Lossless reading and writing of well-formed CSV files.

Quotes are escaped by doubling and whitespace is preserved. An unquoted empty field is null, and a
quoted empty field is an empty string.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, nullif
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lapsewatch.functions.expressions import quote_identifier, sql_string_literal
from lapsewatch.sources import files

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads empty strings as null unless nullValue is set to some other, unused, value.
_NULL_SENTINEL = "\x00null"

READ_OPTIONS = {
    **_DIALECT,
    "nullValue": _NULL_SENTINEL,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Gzip files are not splittable, so cap each one at the number of rows a single task should read.
MAX_ROWS_PER_GZIP_FILE = 50_000

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write CSV files with headers to a new directory: one per partition, or more with ``gzip``."""
    gzip_options = (
        {**_FAST_GZIP_OPTIONS, "maxRecordsPerFile": MAX_ROWS_PER_GZIP_FILE}
        if gzip
        else {}
    )
    df.write.options(**_DIALECT, **gzip_options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    type_lookup: Callable[[str], DataType | None] = {}.get,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, looking up each column's type by name (default: string).

    A value that does not match its type fails the read. ``multiline`` allows line breaks inside
    quoted fields, but makes the files non-splittable.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There are no CSV files at {path}")
    reader = spark.read.options(**READ_OPTIONS, multiLine=multiline)
    fields = [
        StructField(name, type_lookup(name) or StringType())
        for name in reader.csv(path).columns
    ]
    return reader.schema(StructType(fields)).csv(path)


def cast_with_inference(raw_df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns written by an external tool, inferring any undeclared types.

    Columns in ``types`` are cast strictly, with ``1.0`` accepted as an integer. Any other column
    becomes a double if all its values are numeric and otherwise stays a string. Inference costs one
    scan.
    """
    columns = {
        name: nullif(col(quote_identifier(name)), lit("")) for name in raw_df.columns
    }
    undeclared = [name for name in raw_df.columns if name not in types]
    if undeclared:
        non_numeric_counts = raw_df.agg(
            *(count_if(~columns[name].rlike(_NUMBER_PATTERN)) for name in undeclared)
        ).first()
        types = {
            **types,
            **{
                name: DoubleType()
                for name, n in zip(undeclared, non_numeric_counts)
                if not n
            },
        }
    return raw_df.selectExpr(
        *(_strict_cast_sql(name, types.get(name, StringType())) for name in columns)
    )


def cast_without_inference(
    raw_df: DataFrame, types: Mapping[str, DataType]
) -> DataFrame:
    """Cast like ``cast_with_inference``, but skip the inference scan.

    Undeclared columns become doubles, with NaN for non-numeric values.
    """
    return raw_df.selectExpr(
        *(
            (
                _strict_cast_sql(name, types[name])
                if name in types
                else _cast_to_double_sql(name)
            )
            for name in raw_df.columns
        )
    )


def _cast_to_double_sql(name: str) -> str:
    column = quote_identifier(name)
    double_sql = f"IF({column} RLIKE {sql_string_literal(_NUMBER_PATTERN)}, try_cast({column} AS double), NULL)"
    return (
        f"coalesce({double_sql}, IF({column} != '', double('NaN'), NULL)) AS {column}"
    )


def _strict_cast_sql(name: str, data_type: DataType) -> str:
    column = quote_identifier(name)
    if isinstance(data_type, StringType):
        return column
    integral_sql = (
        f"IF(contains({column}, '.'), regexp_replace({column}, '[.]0*$', ''), {column})"
    )
    input_sql = integral_sql if isinstance(data_type, IntegralType) else column
    message = f"concat({sql_string_literal(f'Not a value of {name}: ')}, {column})"
    error_sql = f"IF({column} != '', raise_error({message}), NULL)"
    return f"coalesce(try_cast({input_sql} AS {data_type.simpleString()}), {error_sql}) AS {column}"
