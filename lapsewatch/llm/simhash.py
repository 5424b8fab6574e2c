"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated first, so any number of identical documents costs one entry. The
distinct fingerprints are assigned to size-bounded buckets such that every pair within the Hamming
distance threshold shares at least one bucket. A Gray-order index finds the pairs in each bucket,
each task reduces its pairs to a spanning forest, and connected components merges the forests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from lapsewatch.llm.components import connected_components, union_pairs
from lapsewatch.llm.corpus import select_keyed_texts, row_key
from lapsewatch.llm.gray_index import GrayIndex
from lapsewatch.llm.texts import (
    Words,
    bounded_slices,
    sizes_to_offsets,
    to_bytes_and_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    make_text_udf,
)
from lapsewatch.operators.joins import Lookup, broadcast_if_small, lookup_join
from lapsewatch.session import materialize

_SEED = 42
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
_FINGERPRINTS_PER_INDEX = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate settings. ``max_bucket`` limits task size and does not affect the result."""

    shingle_words: int = 3
    max_distance: int = 3
    max_bucket: int = 4096


def near_duplicate_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for every row.

    Texts are compared as word shingles after ASCII lowercasing. A text shorter than one shingle
    forms a single shingle. A null text, or one with no words, has fingerprint zero and is matched
    like any other. A group is a connected component of rows with close fingerprints, and
    ``component_id`` is its smallest id, or null if all its ids are null. Duplicate rows each get an
    output row, and sharing an id does not link rows. Other columns are ignored.
    """
    return _assign_groups(docs, config).select(
        "doc_id",
        "fingerprint",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    duplicates = _assign_groups(docs, config).filter("group_size > 1")
    keep_flags = duplicates.selectExpr(
        "row_key", "row_key = first.row_key AS stays"
    ).distinct()
    keyed_docs = docs.select(
        row_key(docs).alias("row_key"), struct("*").alias("document")
    )
    flagged = keyed_docs.join(
        broadcast_if_small(materialize(keep_flags)), "row_key", "left"
    )
    representatives = flagged.filter("stays").dropDuplicates(["row_key"])
    return (
        flagged.filter("stays IS NULL")
        .unionByName(representatives)
        .select("document.*")
    )


def fingerprints_of(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as the bitwise strict majority of its shingles' XXH64 hashes."""
    words = Words.of(texts, fold_case=True)
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words.spellings, empty, space)
    )
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = offsets_to_segment_ids(sizes_to_offsets(n_shingles))
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    stops = np.minimum(starts + shingle_words, words.bounds[text_ids + 1])
    byte_ranges = zip(memoryview(offsets[starts]), memoryview(offsets[stops] - 1))
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], _SEED) for start, end in byte_ranges), "<u8"
    )
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def link_fingerprints(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return ``fingerprint`` edges that yield the same connected components as all close pairs."""
    build_forests = partial(_spanning_forests, max_distance=config.max_distance)
    return _buckets(fingerprints, config).mapInArrow(
        build_forests, "member long, root long"
    )


def _assign_groups(docs: DataFrame, config: SimHash) -> DataFrame:
    """Fingerprint every row, adding ``group_size`` and the ``first`` row for multi-row groups."""
    kernel = partial(fingerprints_of, shingle_words=config.shingle_words)
    fingerprint = make_text_udf(docs.sparkSession, kernel, "long")("text")
    rows = materialize(
        select_keyed_texts(docs).withColumn("fingerprint", fingerprint).drop("text")
    )
    roots = connected_components(link_fingerprints(rows, config)).toDF(
        "fingerprint", "root"
    )
    rows = lookup_join(rows, roots, ["fingerprint"], "row_key", "left")
    rows = rows.withColumn("root", coalesce("root", "fingerprint"))
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    groups = rows.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    return lookup_join(
        rows, groups.filter("group_size > 1"), ["root"], "row_key", "left"
    )


def _buckets(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Group fingerprints into size-bounded buckets so that every close pair shares at least one.

    By the pigeonhole principle, if the bits are split into ``max_distance + 1`` parts, close
    fingerprints match exactly on at least one part. Oversized buckets are split recursively in the
    same way, using only the bits that vary within the bucket.
    """
    n_parts = config.max_distance + 1
    bucket_key = ["mask", "pattern"]
    root_bucket = (
        fingerprints.select("fingerprint").distinct().withColumn("mask", lit(0))
    )
    all_bits = lit(-1).cast("long")
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_split_bitmask(all_bits, n_parts))
        .first()[0]
    )
    pending = _replicate_to_sub_buckets(
        root_bucket.withColumn("parts", lit(initial_masks).cast("array<long>"))
    )
    finalized = pending.limit(0)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        bucket_stats = pending.groupBy(*bucket_key).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(
            f"size > {config.max_bucket} AND bit_count(varying) >= {n_parts}"
        )
        split_lookup = Lookup.of(
            oversized.select(
                *bucket_key, _split_bitmask(col("varying"), n_parts).alias("parts")
            )
        )
        if split_lookup.stored.isEmpty():
            break
        with_splits = materialize(
            split_lookup.join(pending, bucket_key, "fingerprint", "left")
        )
        finalized = finalized.unionByName(
            with_splits.filter("parts IS NULL").drop("parts")
        )
        pending = _replicate_to_sub_buckets(with_splits)
    members = collect_set("fingerprint").alias("members")
    buckets = finalized.unionByName(pending).groupBy(*bucket_key).agg(members)
    return buckets.filter("size(members) > 1").select("members")


def _split_bitmask(bitmask: Column, n_parts: int) -> Column:
    """Distribute the set bits of ``bitmask`` round-robin across ``n_parts`` masks."""
    single_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bitmask.bitwiseAND(bit) != 0)

    def build_mask(part: Column) -> Column:
        part_bits = F.filter(set_bits, lambda _, index: index % n_parts == part)
        return aggregate(
            part_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_parts - 1)), build_mask)


def _replicate_to_sub_buckets(df: DataFrame) -> DataFrame:
    """Replicate each fingerprint into one sub-bucket per mask in ``parts``."""
    exploded = df.selectExpr("fingerprint", "mask", "explode(parts) AS part")
    return exploded.selectExpr(
        "mask | part AS mask", "fingerprint & (mask | part) AS pattern", "fingerprint"
    )


def _spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            batch["members"].offsets.to_numpy(), _FINGERPRINTS_PER_INDEX
        ):
            buckets = batch["members"][row_slice]
            members = buckets.flatten().to_numpy()
            index = GrayIndex(
                members.view(np.uint64),
                offsets_to_segment_ids(buckets.offsets.to_numpy()),
            )
            nodes, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in index.close_pairs(max_distance):
                union_pairs(roots, node_ids[left], node_ids[right])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"member": nodes[is_non_root], "root": nodes[roots][is_non_root]}
            )
