"""Shared helpers and schema assumptions for document tables.

A document table has an integer ``doc_id`` and a ``text`` column. Ids may be null or duplicated,
null text is treated as empty, and other columns are left unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from lapsewatch.columns import require_columns

_SAMPLE_BUCKETS = 1 << 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a join key from the id and text, so results can be joined back despite duplicate ids.

    Rows with the same id and text share a key. The key is independent of row order and
    partitioning, so it is stable across task retries.
    """
    doc_id = docs["doc_id"].cast("long")
    digest = xxhash64(doc_id.isNull(), sanitize_text(docs["text"]))
    return struct(coalesce(doc_id, lit(0)).alias("id"), digest.alias("digest"))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``row_key``, the sanitized ``text`` and any ``extra_columns``."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        row_key(docs).alias("row_key"),
        sanitize_text(docs["text"]).alias("text"),
        *extra_columns,
    )


def size_in_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row so empty texts still count."""
    row_bytes = coalesce(octet_length(docs["text"].cast("string")), lit(0)) + 1
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def sample_by_key(keyed_df: DataFrame, fraction: float) -> DataFrame:
    """Sample rows by ``row_key`` hash, to plan the encoding or partitioning of the full corpus."""
    return keyed_df.filter(
        pmod(xxhash64("row_key"), lit(_SAMPLE_BUCKETS)) < fraction * _SAMPLE_BUCKETS
    )
