"""Test text statistics against reference counts, and robust covariance on synthetic outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm.quality_rules import apply_quality_rules
from lapsewatch.llm.queries import quality_verdicts
from lapsewatch.llm.robust_covariance import RobustCovariance, chi_square_quantile
from lapsewatch.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    read_sample_rows,
)


def reference_quality_counts(text):
    text, word_pattern = text or "", r"[^ \t-\r]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        base_failed,
    )


def with_lang_and_source(docs_df, lang="NULL", source="NULL"):
    return docs_df.selectExpr(
        "*", f"string({lang}) AS lang", f"string({source}) AS source"
    )


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.975, 4) == pytest.approx(11.143, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


@pytest.mark.parametrize("max_broadcast_rows", [100, 0], ids=["broadcast", "salted"])
def test_covariance_is_robust_to_20_percent_clustered_outliers(
    spark, max_broadcast_rows
):
    rng = np.random.default_rng(0)
    covariances = {"rising": [[1, 0.9], [0.9, 1]], "falling": [[4, -1], [-1, 1]]}
    rows = []
    for group, covariance in covariances.items():
        inliers = rng.multivariate_normal([5, -3], covariance, 2000)
        points = np.vstack([inliers, rng.normal([3, 5], 0.2, (500, 2))])
        rows += [(group, draw, *point) for draw, point in enumerate(points.tolist())]
    points = create_small_dataframe(
        spark, rows, "group string, draw long, x double, y double"
    )
    estimator = RobustCovariance(
        {"x": 0.01, "y": 0.01}, max_broadcast_rows=max_broadcast_rows
    )
    distances_pdf = estimator.with_distance(points, estimator.fit(points)).toPandas()
    for group, group_pdf in distances_pdf.groupby("group"):
        centered = group_pdf[["x", "y"]].to_numpy() - [5, -3]
        expected_squared = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariances[group]), centered
        )
        assert np.sqrt(group_pdf.squared_distance).tolist() == pytest.approx(
            expected_squared**0.5, rel=0.1, abs=0.15
        )


def test_sample_corpus_matches_reference_without_python_udfs(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir)
    results = verdicts_df.collect()
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert to_sorted_tuples(row[:7] for row in results) == to_sorted_tuples(expected)
    assert not re.search(
        "Python|Arrow|Pandas", verdicts_df._jdf.queryExecution().toString()
    )
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    passed_rows = [row for row in results if not row.base_failed]
    assert (
        np.mean([row.kept for row in passed_rows if labels.get(row.doc_id) == 1]) > 0.97
    )
    assert (
        np.mean([row.kept for row in passed_rows if labels.get(row.doc_id) == 0]) < 0.4
    )


def test_edge_case_documents(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (1, "a b\n\n \n \na b\na b\r\n<a|b>"),
        (2, "a a a a"),
        (3, "a a a"),
    ]
    rows += [
        (4, f"{generate_text(1, 13)} {generate_text(2, 26)} {generate_text(1, 13)}"),
        (5, generate_text(3, 49)),
    ]
    results = apply_quality_rules(
        with_lang_and_source(make_documents_df(spark, rows))
    ).collect()
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in rows]
    assert to_sorted_tuples(row[:7] for row in results) == to_sorted_tuples(expected)
    assert all(
        row.kept is False and row.distance is None for row in results if row.base_failed
    )
    assert all(row.kept for row in results if row.doc_id in (-6, -7, 2**62))


def test_detects_outliers_per_source(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", " <> ")

    rows = [(n, generate_text(n, 80)) for n in range(40)] + [
        (40, generate_symbol_heavy_text(40))
    ]
    rows += [(n, generate_symbol_heavy_text(n)) for n in range(100, 140)] + [
        (140, generate_text(140, 80))
    ]
    docs_df = make_documents_df(spark, [*rows, (200, generate_symbol_heavy_text(200))])
    verdicts_df = apply_quality_rules(
        with_lang_and_source(docs_df, "'en'", "doc_id div 100")
    )
    assert sorted(row.doc_id for row in verdicts_df.collect() if not row.kept) == [
        40,
        140,
    ]


def test_empty_table(spark):
    assert (
        apply_quality_rules(
            with_lang_and_source(make_documents_df(spark, []))
        ).collect()
        == []
    )
