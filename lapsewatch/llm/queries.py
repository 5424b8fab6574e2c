"""Jobs that run the corpus operators with production settings on a directory of tables.

Each job returns one compact row per document, page or packed piece. Long texts are replaced by
hashes so that two runs can be compared. The input tables are ``documents``, ``labels``,
``benchmark`` and ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from lapsewatch.llm.chat_formatting import format_conversations, audit_examples
from lapsewatch.llm.corpus import read_table
from lapsewatch.llm.decontamination import benchmark_overlap
from lapsewatch.llm.lm_scoring import score_documents
from lapsewatch.llm.packing import Packing, pack_documents
from lapsewatch.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from lapsewatch.llm.quality_rules import apply_quality_rules
from lapsewatch.llm.secret_scan import BASE_RULES, find_secrets
from lapsewatch.llm.simhash import near_duplicate_groups
from lapsewatch.llm.spans import total_length
from lapsewatch.llm.suffix_dedup import remove_repeats
from lapsewatch.llm.tokenizing import vocabulary_path
from lapsewatch.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING = Packing(end_id=1)

MIN_QUALITY = 0.3

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash the base rule matches."""
    scanned = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_report(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and hash the training content encoded by their token ids and masks."""
    ranks_path = vocabulary_path(CHAT_VOCABULARY, tokenizer_dir)
    return audit_examples(format_conversations(turns, ranks_path), ranks_path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate substrings of 200+ bytes, and hash the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and report each piece's position and a checksum of its token ids."""
    pieces = packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences using the production vocabulary."""
    return pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir), PACKING
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with the quality classifier, flagging those held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier, holding out one fifth of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all documents, detecting outliers per language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, which any tool can reproduce. Null ids match."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(True))
