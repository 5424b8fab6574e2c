"""Streaming jobs that score newly published features and monitor scores for drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from lapsewatch.columns import KEY_COLUMNS, SCORE_COL, SNAPSHOT_COL
from lapsewatch.functions.scores import select_model_score
from lapsewatch.functions.splits import DEFAULT_SPLIT, TimeSplit
from lapsewatch.models.churn_model import LOGISTIC, ChurnModel
from lapsewatch.monitoring import psi
from lapsewatch.monitoring.binning import BIN_KEYS, NumericBins
from lapsewatch.plans.inputs import load_scores, get_mart_table
from lapsewatch.plans.mart import feature_mart
from lapsewatch.plans.training import fit_and_save
from lapsewatch.session import materialize
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.schemas import MODEL_SCORES
from lapsewatch.sources.tables import BankTables
from lapsewatch.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    deduplicate_stream,
)
from lapsewatch.streaming.sink import MicroBatch, UpsertTable

SCORE_TABLE = "streamed_scores"
BASELINE_TABLE = "score_baseline_bins"

_SCORE_SCHEMA = (
    "client_id bigint, snapshot_date date, activity_segment string, score double, flagged boolean,"
    " mart_version int"
)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_name: str = LOGISTIC,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Score the rows of the stored feature table with a saved model as they are published.

    The table and the model are built first if missing from ``output_dir``. Republishing a
    snapshot, through a repeated append or a refresh, replaces all its earlier scores.
    """
    outputs = OutputStore(spark, output_dir)
    mart = get_mart_table(outputs)
    if not mart.folder.exists():
        feature_mart(spark, data_dir, outputs.path)
    if not outputs.model_folder(model_name).exists():
        fit_and_save(mart.read().filter(split.is_train()), [model_name], outputs)
    model = ChurnModel.load(outputs.model_folder(model_name))
    table = _get_score_table(outputs)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        published = batch_df.withColumnRenamed("version", "mart_version")
        scored = model.score_and_flag(published.filter(mart.may_count("mart_version")))
        table.write_batch(scored.select(*table.schema.names), batch)

    StreamJob(outputs, SCORE_TABLE, pace).run(
        mart.stream(pace.files_per_batch), write_batch
    )
    return streamed_scores(outputs)


def streamed_scores(outputs: OutputStore) -> DataFrame:
    """Return the streamed scores for the rows currently committed in the feature table."""
    is_current = get_mart_table(outputs).is_current("mart_version")
    return _get_score_table(outputs).read().filter(is_current).drop("mart_version")


def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Update each month's PSI and drift status against the training baseline as scores arrive."""
    tables = BankTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    if not outputs.table_folder(BASELINE_TABLE).exists():
        _write_baseline(_select_valid_scores(load_scores(tables)), split, outputs)
    bins = NumericBins(
        outputs.table_folder(BASELINE_TABLE).latest().notes["inner_edges"]
    )
    baseline = outputs.read_table(BASELINE_TABLE)
    counts = UpsertTable(
        outputs.table_folder("score_bin_counts"), baseline.schema, _merge_bin_counts
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        by_date = batch_df.withColumn("side", col(SNAPSHOT_COL).cast("string"))
        counts.write_batch(_count_by_bin(by_date, bins), batch)
        outputs.write_table(
            "score_drift", _compute_drift(baseline.unionByName(counts.read()), bins)
        )

    job = StreamJob(outputs, "score_drift", pace)
    job.run(
        deduplicate_stream(
            _select_valid_scores(job.source(tables, MODEL_SCORES)), KEY_COLUMNS
        ),
        write_batch,
    )
    return outputs.read_table("score_drift")


def _get_score_table(outputs: OutputStore) -> UpsertTable:
    def drop_stale_scores(scores: DataFrame) -> DataFrame:
        return scores.filter(get_mart_table(outputs).may_count("mart_version"))

    schema = StructType.fromDDL(_SCORE_SCHEMA)
    return UpsertTable(outputs.table_folder(SCORE_TABLE), schema, drop_stale_scores)


def _select_valid_scores(scores: DataFrame) -> DataFrame:
    return select_model_score(scores).filter(col(SCORE_COL).isNotNull())


def _write_baseline(scores: DataFrame, split: TimeSplit, outputs: OutputStore) -> None:
    train = materialize(scores.filter(split.is_train()).select(SCORE_COL))
    if train.isEmpty():
        raise ValueError(
            f"There are no scores before {split.train_end} to compare with"
        )
    bins = NumericBins.fit(train, [SCORE_COL])
    counts = _count_by_bin(train.withColumn("side", lit(psi.BASELINE)), bins)
    outputs.write_table(BASELINE_TABLE, counts, inner_edges=bins.inner_edges)


def _count_by_bin(scores: DataFrame, bins: NumericBins) -> DataFrame:
    binned = bins.assign(scores, "side", SCORE_COL).groupBy("side", *BIN_KEYS)
    return binned.agg(count("*").alias("count"), F.sum(SCORE_COL).alias("score_sum"))


def _merge_bin_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("count", "score_sum"))
    return counts.groupBy("side", *BIN_KEYS).agg(*sums)


def _compute_drift(counts: DataFrame, bins: NumericBins) -> DataFrame:
    per_date = counts.groupBy(col("side").alias("comparison")).agg(
        F.sum("count").alias("rows"),
        (F.sum("score_sum") / F.sum("count")).alias("mean_score"),
    )
    row_counts = dict(per_date.select("comparison", "rows").collect())
    drift = psi.summarise_psi(bins.compare_counts(counts.drop("score_sum"), row_counts))
    return drift.join(per_date, "comparison").selectExpr(
        f"date(comparison) AS {SNAPSHOT_COL}", "rows", "mean_score", "psi", "status"
    )
