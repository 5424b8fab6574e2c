"""Test secret scanning against plain regular expressions. All credentials are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.queries import secret_report
from lapsewatch.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from lapsewatch.llm.trigram_index import (
    MATCH_ALL,
    TrigramIndex,
    build_trigram_query,
    trigrams_in,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    read_sample_rows,
)

DOCS_WITH_SECRETS = [
    (1, '\U0001f600 é ToKeN = "0123456789abcdef0123" and AKIA' + "X" * 14),
    (2, "token=secret = abcdefghijklmnop, AKIA" + "X" * 13 + " 0123456789abcde"),
    (3, "API_KEY': 'zzzzzzzzzzzz apikey:yyyyyyyyyyy to\u212aen=xxxxxxxxxxxxxx"),
    (4, "ghp_" + "Z" * 36 + " ftp://user:made-up@host.example"),
    (5, "x\n-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----\ny"),
]

REGEX_PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "é", "ab", "aBé", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds("(?i:{})".format, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,}"]),
        ),
    ),
    max_leaves=8,
)


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), trigrams_in(query)).candidates(query).tolist()


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@settings(max_examples=400)
@given(REGEX_PATTERNS, st.lists(st.text("aAbBé ", max_size=8), min_size=1, max_size=30))
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_posting_list_intersection_and_union():
    texts = ["api", "key api", "an API_KEY", "apikey", "token"]
    assert candidates("(?i)api_?key", texts) == [2, 3]
    assert candidates("api.*key|token", texts) == [1, 2, 3, 4]


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert candidates("(?:abc)?x", ["abc", "", "y"]) == [0, 1, 2]


@pytest.mark.parametrize(
    "rows", [DOCS_WITH_SECRETS + EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"]
)
def test_spans_match_full_scan(spark, rows):
    docs_df = make_documents_df(spark, rows)
    scanned_df = find_secrets(docs_df.withColumn("secrets", docs_df.doc_id))
    assert scanned_df.columns == [*docs_df.columns, "secrets"]
    actual = [
        (row.doc_id, to_sorted_tuples(row.secrets)) for row in scanned_df.collect()
    ]
    expected = [
        (
            doc_id,
            to_sorted_tuples(span for rule in RULES for span in rule.spans(text or "")),
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_report_counts_and_digests_match_reference_for_basic_kinds(
    spark, data_dir, tmp_path
):
    rows = (
        read_sample_rows(data_dir, "documents", "doc_id", "text")
        + DOCS_WITH_SECRETS
        + [(None, None)]
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = reference_secret_spans(text or "")
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    report = secret_report(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(row[:5] for row in report) == to_sorted_tuples(expected)
    assert "github:0:40,url_password:44:60" in {row.spans for row in report}


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    docs_df = make_documents_df(spark, DOCS_WITH_SECRETS + EDGE_CASE_DOCUMENTS[:5])
    redacted_df = redact_secrets(docs_df, placeholder="#")
    assert redacted_df.columns == docs_df.columns
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
    texts = {row.doc_id: row.text for row in redacted_df.collect()}
    assert texts[1] == '\U0001f600 é #" and #' and texts[5] == "x\n#\ny"
    assert all(
        texts[doc_id] == text
        for doc_id, text in [DOCS_WITH_SECRETS[1], *EDGE_CASE_DOCUMENTS[:5]]
    )


def test_custom_rules(spark):
    scanned_df = find_secrets(
        make_documents_df(spark, [(1, "pin 1234")]), [SecretRule("pin", r"pin \d+")]
    )
    assert to_sorted_tuples(scanned_df.first().secrets) == [("pin", 0, 8)]
