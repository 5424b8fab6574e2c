"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Null and duplicate ids, null text and
empty tables are handled as documented by the operators in ``lapsewatch.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from lapsewatch.llm.corpus import read_table
from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.quality_classifier import drop_low_quality
from lapsewatch.llm.queries import MIN_QUALITY, packed_pieces, quality_model
from lapsewatch.llm.secret_scan import redact_secrets
from lapsewatch.llm.simhash import drop_near_duplicates
from lapsewatch.sources.outputs import stage_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark table in ``sf_dir`` by 5% or more."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return redacted_df.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents' token ids as chunks packed into sequences of up to 2048 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, staging intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)
