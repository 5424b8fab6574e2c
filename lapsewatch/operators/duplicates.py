"""Deduplication and duplicate detection for data with heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, nullif, struct

from lapsewatch.operators.joins import lookup_join


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key."""
    return _deduplicate_by_key(df, keys, lambda values: max_by(values, order_col))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key."""
    return _deduplicate_by_key(df, keys, lambda values: min_by(values, order_col))


def with_duplicate_of(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the lowest ``id_col`` for the row's key, or null for that first row.

    Rows with a null in their key never count as duplicates. Only duplicated keys are joined back.
    """
    duplicate_keys_df = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(id_col).alias(output_col), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = lookup_join(df, duplicate_keys_df, keys, spread_by=id_col, how="left")
    return joined_df.withColumn(output_col, nullif(col(output_col), col(id_col)))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Keep one row per key by aggregating, which unlike a window drops rows before the shuffle."""
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(agg_fn(values).alias("winner"))
    return deduplicated_df.select(*keys, "winner.*").select(*df.columns)
