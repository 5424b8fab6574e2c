"""Tests for the corpus pipeline. All test data is synthetic."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lapsewatch.llm.queries import PACKING_VOCABULARY
from lapsewatch.llm.tokenizing import vocabulary_path
from lapsewatch.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

PASSAGE = generate_text(500, 30)
TEXT_WITH_SECRET = f"{generate_text(501, 200)} password = made-up-for-this-test {generate_text(502, 200)}"


def write_tables(spark, output_dir: Path, rows, labels) -> str:
    tables = {
        "documents": make_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_dataframe(
            spark, [(0, PASSAGE)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100)) for n in range(30)] + [
        (30, generate_text(30, 3000))
    ]
    low_quality_rows = [
        (n, generate_text(n, 100).upper().replace(" ", "!! ")) for n in range(100, 130)
    ]
    overlapping_rows = [
        (200, clean_rows[0][1]),
        (201, clean_rows[30][1] + " ka"),
        (202, f"{generate_text(7, 9)} {PASSAGE}"),
    ]
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 120)]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *overlapping_rows,
        (203, TEXT_WITH_SECRET),
        clean_rows[5],
        *EDGE_CASE_DOCUMENTS[:-1],
    ]
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, labels))
    tokens_by_doc = {}
    for piece in pieces_df.filter("doc_id >= 0").orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    expected = [
        *clean_rows,
        (
            203,
            TEXT_WITH_SECRET.replace("password = made-up-for-this-test", "[REDACTED]"),
        ),
    ]
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected
    }


def test_redaction_updates_n_chars(spark):
    docs_df = make_documents_df(spark, [(1, TEXT_WITH_SECRET), (2, None)]).selectExpr(
        "*", "7L AS n_chars"
    )
    redacted_df = corpus_pipeline.blank_secrets(spark, docs_df, "")
    assert redacted_df.dtypes == docs_df.dtypes
    redacted_row, null_row = redacted_df.orderBy("doc_id").collect()
    assert redacted_row.n_chars == len(redacted_row.text) < len(TEXT_WITH_SECRET)
    assert (null_row.text, null_row.n_chars) == (None, 7)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stages_preserve_schema_of_empty_table(spark, tmp_path, name):
    input_dir = write_tables(spark, tmp_path, [], [])
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, input_dir)
    assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
