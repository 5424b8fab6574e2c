"""Joins that check row counts before broadcasting and otherwise salt skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lapsewatch.session import materialize

# A million rows of a few short columns make a hash table of some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of tasks across which the rows of one key can be distributed.
NUM_SALT_BUCKETS = 1024


def deterministic_salt(unique_column: str) -> Column:
    """Return a uniform, hash-based salt, so that a retried task assigns the same buckets."""
    return pmod(xxhash64(unique_column), lit(NUM_SALT_BUCKETS))


def is_broadcastable(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` is small enough to broadcast; it should be narrow and cheap to scan."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise leave it to shuffle."""
    return broadcast(df) if is_broadcastable(df, max_rows) else df


def build_key_prefilter(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Build a broadcast semi-join filter that keeps only rows whose key is in ``keys_df``.

    The filter is a no-op if there are too many keys to broadcast, so it must be followed by a
    join that does the exact filtering.
    """
    if not is_broadcastable(keys_df, max_rows):
        return lambda rows: rows
    return lambda rows: rows.join(broadcast(keys_df), keys_df.columns, "left_semi")


@dataclass(frozen=True)
class KeySet:
    """A materialized column of keys, used to filter tables that are too large to shuffle.

    A small key set is broadcast directly. A larger one is summarised in ``sieve``, a Bloom filter
    small enough to broadcast, and only rows that pass it are joined against the actual keys.
    """

    stored: DataFrame
    sieve: DataFrame | None

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeySet":
        """Count the keys and build a Bloom filter if there are too many to broadcast."""
        if is_broadcastable(keys_df, MAX_BROADCAST_ROWS):
            return cls(keys_df, None)
        (key_col,) = keys_df.columns
        word_index, bitmask = _bloom_filter_position(col(key_col))
        bloom_filter_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(bitmask).alias("sieve_bits")
        )
        return cls(keys_df, materialize(bloom_filter_df))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows without a shuffle, possibly including false positives."""
        return self._sifted(rows, "left_semi")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        if self.sieve is None:
            return self.candidates(rows)
        return self.candidates(rows).join(self.stored, self.stored.columns, "left_semi")

    def others(self, materialized_df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set."""
        key_cols = self.stored.columns
        unmatched_df = self._sifted(materialized_df, "left_anti")
        if self.sieve is None:
            return unmatched_df
        # Shuffle only the keys to find the Bloom filter's false positives, which are usually few.
        candidates_df = self.candidates(materialized_df)
        false_positives_df = materialize(
            candidates_df.select(key_cols)
            .distinct()
            .join(self.stored, key_cols, "left_anti")
        )
        return unmatched_df.unionByName(
            candidates_df.join(
                broadcast_if_small(false_positives_df), key_cols, "left_semi"
            )
        )

    def _sifted(self, rows: DataFrame, how: str) -> DataFrame:
        (key_field,) = self.stored.schema
        if self.sieve is None:
            return rows.join(broadcast(self.stored), key_field.name, how)
        word_index, bitmask = _bloom_filter_position(
            col(key_field.name).try_cast(key_field.dataType)
        )
        might_contain = (col("sieve_word") == word_index) & (
            col("sieve_bits").bitwiseAND(bitmask) == bitmask
        )
        return rows.join(
            broadcast(self.sieve), might_contain & col(key_field.name).isNotNull(), how
        )


def _bloom_filter_position(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets there."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    masks = (call_function("shiftleft", one, position) for position in bit_positions)
    return pmod(key_hash, lit(MAX_BROADCAST_ROWS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup table with few rows per key, materialized and counted once for reuse."""

    stored: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(
        cls, lookup_df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ) -> "Lookup":
        """Materialize ``lookup_df`` and check whether it is small enough to broadcast."""
        materialized_df = materialize(lookup_df)
        return cls(
            materialized_df, is_broadcastable(materialized_df, max_broadcast_rows)
        )

    def renamed(self, *columns: str) -> "Lookup":
        """Return the same lookup table with its columns renamed."""
        return Lookup(self.stored.toDF(*columns), self.fits_broadcast)

    def join(
        self, rows: DataFrame, keys: Sequence[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table to ``rows``, whose join keys may be skewed.

        A small table is broadcast. Otherwise ``rows`` is salted by the high-cardinality column
        ``spread_by``, and each lookup row is replicated only to the salts that occur with its key.
        """
        if self.fits_broadcast:
            return rows.join(broadcast(self.stored), list(keys), how)
        salted_df = rows.withColumn("salt", deterministic_salt(spread_by))
        salted_lookup_df = (
            salted_df.select(*keys, "salt").distinct().join(self.stored, list(keys))
        )
        return salted_df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a narrow lookup table used only once."""
    return Lookup.of(lookup_df, max_broadcast_rows).join(rows, keys, spread_by, how)
