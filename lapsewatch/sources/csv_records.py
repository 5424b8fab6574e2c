"""Strict parsing of CSV records from raw text lines.

Spark's CSV reader repairs malformed quoting, trims and widens values, and does not report which
column failed to parse. A load that must account for every line needs strict validation, so the
record format is defined here as regular expressions and evaluated with built-in functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking, so matching stays linear in the line length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_FIELD_CAPTURE_PATTERN = rf"({_FIELD_PATTERN}),"

# The accepted format for each type; the capture group is the text to cast. Digits after the 20th
# decimal place cannot affect rounding, so they are validated but not parsed.
_TYPE_PATTERNS = {
    IntegerType: r"(-?[0-9]++)",
    LongType: r"(-?[0-9]++)",
    DecimalType: r"(-?[0-9]++(?:\.[0-9]{1,20})?+)[0-9]*+",
    DoubleType: r"(-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)",
    DateType: r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})",
}


def split_fields(line_col: str) -> Column:
    """Split a record into fields, keeping quotes; return null for a null line or invalid quoting."""
    line = col(line_col)
    regex_split = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CAPTURE_PATTERN)
    )
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(line.rlike(_RECORD_PATTERN), regex_split)


def unquote_fields(fields_col: str) -> Column:
    """Unquote each field. An empty field becomes null, and a quoted empty field an empty string."""
    unescaped_sql = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    value_sql = (
        f"""IF(startswith(field, '"'), {unescaped_sql}, IF(field = '', NULL, field))"""
    )
    return expr(f"transform({fields_col}, field -> {value_sql})")


def parse_field_sql(
    field_sql: str, data_type: DataType, max_length: int | None = None
) -> str:
    """Build SQL that parses a field as ``data_type``, yielding null if the value is invalid."""
    if isinstance(data_type, StringType):
        return (
            field_sql
            if max_length is None
            else f"IF(length({field_sql}) <= {max_length}, {field_sql}, NULL)"
        )
    extracted_sql = (
        rf"regexp_extract({field_sql}, r'\A{_TYPE_PATTERNS[type(data_type)]}\z')"
    )
    return f"try_cast({extracted_sql} AS {data_type.simpleString()})"
