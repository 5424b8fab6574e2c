"""Feature screening before training, to detect redundancy and possible target leakage."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from lapsewatch.columns import TARGET_COL
from lapsewatch.features.feature_set import FeatureSet
from lapsewatch.models.inputs import to_matrix, sum_over_batches
from lapsewatch.models.numeric import fit_scalings, scale_features
from lapsewatch.monitoring.binning import NumericBins, compare_pooled, labelled
from lapsewatch.monitoring.psi import BASELINE
from lapsewatch.session import create_small_dataframe


def compute_correlations(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations on materialized data, imputing nulls as the models do.

    The correlation is null if either feature is constant. All-null features are excluded.
    """
    scalings = sorted(fit_scalings(train_df, features))
    num_features = len(scalings)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch["values"])
        return (values.T @ values).ravel()

    # Standardised values are centred, and all zero for a constant feature.
    scaled_df = train_df.select(scale_features(scalings).alias("values"))
    gram = sum_over_batches(
        scaled_df,
        scaled_df.rdd.getNumPartitions(),
        num_features * num_features,
        compute_gram_matrix,
    )
    gram = gram.reshape(num_features, num_features).tolist()
    correlation_rows = []
    for i, j in combinations(range(num_features), 2):
        norm_product = math.sqrt(gram[i][i] * gram[j][j])
        correlation = round(gram[i][j] / norm_product, 6) if norm_product else None
        correlation_rows.append((scalings[i].feature, scalings[j].feature, correlation))
    schema = "feature_a string, feature_b string, correlation double"
    return create_small_dataframe(train_df.sparkSession, correlation_rows, schema)


def compute_information_values(train_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Rank features by information value (IV) on materialized data; raise if a class is missing.

    IV is the PSI between churners and non-churners, using bins fitted on both classes combined.
    """
    labelled_df = train_df.withColumn(
        "side", when(col(TARGET_COL) == 1, "churners").otherwise(BASELINE)
    )
    class_counts = dict(labelled_df.groupBy("side").count().collect())
    if len(class_counts) < 2:
        raise ValueError(
            "Information values need both churners and stayers among the rows"
        )
    numeric_bins = NumericBins.fit(train_df, features.numeric)
    binned_df = numeric_bins.assign(labelled_df, "side")
    bin_stats_df = labelled(
        numeric_bins.compare_counts(
            binned_df.groupBy(*binned_df.columns).count(), class_counts
        )
    )
    if features.categorical:
        pooling_args = ("expected_rows + actual_rows", sum(class_counts.values()))
        bin_stats_df = bin_stats_df.unionByName(
            compare_pooled(
                labelled_df, features.categorical, class_counts, *pooling_args
            )
        )
    iv_df = bin_stats_df.groupBy("feature").agg(
        count("*").cast("int").alias("bin_count"),
        F.sum("psi_component").alias("information_value"),
    )
    feature_type = when(col("feature").isin(*features.numeric), "numeric").otherwise(
        "categorical"
    )
    # Round so that floating-point summation error does not decide the order of equivalent features.
    rank_window = Window.orderBy(F.round("information_value", 9).desc(), "feature")
    return iv_df.select(
        "feature",
        feature_type.alias("feature_type"),
        "bin_count",
        "information_value",
        row_number().over(rank_window).alias("iv_rank"),
    )
