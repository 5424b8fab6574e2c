"""Tests for URL rule matching and the character-level Markov models used when no rule matches."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lapsewatch.llm.markov import fit_markov_models
from lapsewatch.llm.queries import URL_RULES, url_verdicts
from lapsewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    fit_platt_scaling,
)
from lapsewatch.session import create_small_dataframe
from tests.llm.corpora import to_sorted_tuples, generate_text, read_sample_rows

# Synthetic URLs, each with its expected host, path and matching rule.
URL_CASES = [
    ("http://Example.ORG/es/1?x=/de/", "example.org", "/es/1", "example.org/es/"),
    (
        "https://a.b.example.org/en/17#top",
        "a.b.example.org",
        "/en/17",
        "example.org/en/1",
    ),
    ("https://example.org/en/27", "example.org", "/en/27", "org/"),
    ("https://anexample.org/es/", "anexample.org", "/es/", "org/"),
    ("x://com/de/?u=http://example.org/", "com", "/de/", "com/de/"),
    (
        "http://example.com/fr/\n" + "a" * 50_000,
        "example.com",
        "/fr/\n" + "a" * 50_000,
        "com/fr/",
    ),
    ("http://example.com/DE/", "example.com", "/DE/", None),
    ("http://example.org?/es/", "example.org", "", None),
    ("http://É.example.org:80/", "É.example.org:80", "/", None),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def make_pages_df(spark, urls):
    urls_df = create_small_dataframe(
        spark, [[url] for url in urls], "url string"
    ).repartition(3)
    return urls_df.withColumns(
        {name: lit(1) for name in ("host", "rule", "label", "string")}
    )


def reference_witten_bell_score(training_strings, text, order):
    def extract_ngrams(string):
        padded = [None] * order + list(string.encode()) + [None]
        return [tuple(padded[i : i + order + 1]) for i in range(len(padded) - order)]

    counts = Counter(
        ngram[start:]
        for s in training_strings
        for ngram in extract_ngrams(s)
        for start in range(order + 1)
    )

    def smoothed_probability(ngram):
        backoff_prob = smoothed_probability(ngram[1:]) if len(ngram) > 1 else 1 / 257
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return backoff_prob
        return (counts[ngram] + len(successor_counts) * backoff_prob) / (
            sum(successor_counts) + len(successor_counts)
        )

    return np.mean(
        [math.log(smoothed_probability(ngram)) for ngram in extract_ngrams(text)]
    )


def test_parses_host_and_path_and_matches_longest_rule(spark):
    results = classify_urls(
        make_pages_df(spark, [url for url, *_ in URL_CASES]), URL_RULES
    ).collect()
    assert to_sorted_tuples(
        (row.url, row.host, row.path, row.rule) for row in results
    ) == to_sorted_tuples(URL_CASES)
    verdicts_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    for row in results:
        model_verdict = BLOCK if row.block_probability > 0.5 else ALLOW
        assert (
            row.verdict == verdicts_by_rule.get(row.rule, model_verdict)
            and row.label == 1
        )


def test_witten_bell_smoothing_matches_recursive_definition(spark):
    training_strings = ["abab", "abc", "abab", "", "bé"]
    texts = ["abab", "cab", "", "zé"]
    rows = [(True, string) for string in training_strings] + [(False, "other")]
    training_df = create_small_dataframe(spark, rows, "label boolean, string string")
    model = fit_markov_models(training_df, 2, 999)[True]
    expected = [
        reference_witten_bell_score(training_strings, text, 2) for text in texts
    ]
    assert model.log_likelihoods(pa.array(texts)) == pytest.approx(expected)


def test_pruning_bounds_model_size(spark):
    rows = [(True, generate_text(seed, 5)) for seed in range(200)]
    training_df = create_small_dataframe(spark, rows, "label boolean, string string")
    model = fit_markov_models(training_df, 3, 50)[True]
    assert 0 < len(model.grams) <= 4 * 50 and (model.escapes > 0).all()


def test_platt_scaling_recovers_logistic_curve_and_handles_perfect_separation():
    ratios = np.linspace(-2, 2, 41)
    blocked_counts = 1e6 / (1 + np.exp(1 - 3 * ratios))
    assert fit_platt_scaling(
        ratios, blocked_counts, 1e6 - blocked_counts
    ) == pytest.approx([-1, 3], abs=1e-3)
    _, slope = fit_platt_scaling(ratios, 1.0 * (ratios > 0), 1.0 * (ratios < 0))
    assert 0 < slope < 100


def test_unmatched_urls_are_classified_by_model(spark):
    def make_urls(domain, word, count):
        return [
            f"http://{word}{n % 9}.{domain}/{word}/{generate_text(n, 1)}"
            for n in range(count)
        ]

    rules = [UrlRule(ALLOW, "a.example", "/"), UrlRule(BLOCK, "b.example", "/")]
    unmatched_urls = {
        BLOCK: make_urls("c.example", "jackpot", 30),
        ALLOW: make_urls("c.example", "library", 30),
    }
    matched_urls = make_urls("a.example", "library", 300) + make_urls(
        "b.example", "jackpot", 100
    )
    classified_df = classify_urls(
        make_pages_df(
            spark, matched_urls + unmatched_urls[BLOCK] + unmatched_urls[ALLOW]
        ),
        rules,
    )
    actual = classified_df.where("rule IS NULL").select("url", "verdict").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (url, verdict) for verdict in unmatched_urls for url in unmatched_urls[verdict]
    )


def test_classifies_every_page_and_model_agrees_with_rules(spark, data_dir):
    verdicts_pdf = url_verdicts(spark, data_dir).toPandas()
    assert to_sorted_tuples(zip(verdicts_pdf.page_id)) == to_sorted_tuples(
        read_sample_rows(data_dir, "pages", "page_id")
    )
    matched_pdf = verdicts_pdf[verdicts_pdf.rule.notna()]
    assert (
        (matched_pdf.block_probability > 0.5) == (matched_pdf.verdict == BLOCK)
    ).mean() > 0.85


@pytest.mark.parametrize(
    "urls", [[], ["http://example.com/de/", "http://example.net/de/"]]
)
def test_model_defaults_to_allow_when_a_class_is_missing(spark, urls):
    verdicts = (
        classify_urls(make_pages_df(spark, urls), URL_RULES)
        .select("url", "verdict")
        .collect()
    )
    assert to_sorted_tuples(verdicts) == list(zip(urls, [BLOCK, ALLOW]))
