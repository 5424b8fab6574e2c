"""Test SimHash groups, the Gray-order index and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.gray_index import GrayIndex, gray_rank
from lapsewatch.llm.queries import near_duplicate_report
from lapsewatch.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from lapsewatch.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    read_sample_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def clustered_fingerprints(count):
    """Generate fingerprints by random walks that flip up to four bits per step.

    Some steps only flip bits in the lowest byte, which produces dense clusters.
    """
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(set(fingerprints)) < count:
        flipped_bits = rng.sample(range(rng.choice([8, 64])), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize("distance", [0, 3, 9])
def test_index_matches_brute_force_within_each_bucket(distance):
    fingerprints = clustered_fingerprints(2000)
    index = GrayIndex(
        np.array(fingerprints, np.uint64), np.array([fp % 3 for fp in fingerprints])
    )
    actual = [
        tuple(sorted([fingerprints[left], fingerprints[right]]))
        for pairs in index.close_pairs(distance)
        for left, right in zip(*pairs)
    ]
    assert sorted(actual) == [
        (a, b) for a, b in close_pairs(fingerprints, distance) if a % 3 == b % 3
    ]


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    fingerprints = clustered_fingerprints(900)
    signed_rows = (
        np.array(fingerprints, np.uint64).view(np.int64).reshape(-1, 1).tolist()
    )
    fingerprints_df = create_small_dataframe(spark, signed_rows, "fingerprint long")
    edges_df = link_fingerprints(fingerprints_df, SimHash(max_bucket=30))
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert reference_connected_components(
        fingerprints, unsigned_edges
    ) == reference_connected_components(fingerprints, close_pairs(fingerprints))


@pytest.mark.parametrize("max_broadcast_rows", [10_000, 0], ids=["broadcast", "salted"])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, max_broadcast_rows
):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (5, 5),
        (7, 7),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), max_broadcast_rows
    )
    components = reference_connected_components(range(260), edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_sorted_tuples(components_df.collect()) == to_sorted_tuples(expected)


def test_report_matches_brute_force(spark, data_dir, tmp_path):
    rows = (
        read_sample_rows(data_dir, "documents", "doc_id", "text") + EDGE_CASE_DOCUMENTS
    )
    rows += [(5000 - step, generate_text(7, 1000 + 10 * step)) for step in range(30)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_connected_components(fingerprints, close_pairs(fingerprints))
    assert max(map(len, components.values())) > 1
    expected = []
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp]
        ]
        min_doc_id = min(set(member_ids) - {None}, default=None)
        expected.append((doc_id, f"{fp:016x}", min_doc_id, len(member_ids)))
    assert to_sorted_tuples(
        near_duplicate_report(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a = generate_text(1, 3000)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (9, text_a),
        (4, text_a + " end"),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (5, text_c),
    ]
    rows += [
        (None, "alone here"),
        (8, None),
        (7, ""),
        *((100 + n, text_b) for n in range(300)),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (4, text_a + " end"),
        (5, text_b),
        (5, text_c),
        (None, "alone here"),
        (7, ""),
    ]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
