"""Median imputation and standardisation of numeric features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, expr

from lapsewatch.functions.expressions import quote_identifier, without_codegen_fusion
from lapsewatch.operators.quantiles import exact_quantiles

SCALING_SCHEMA = (
    "feature string, filled_rows bigint, median double, mean double, scale double"
)


class Scaling(NamedTuple):
    """Per-feature parameters: impute nulls with the median, then ``(value - mean) / scale``."""

    feature: str
    filled_rows: int
    median: float
    mean: float
    scale: float


def fit_scalings(train_df: DataFrame, features: Sequence[str]) -> list[Scaling]:
    """Fit a scaling for each feature with a value in ``train_df``, which should be materialized."""
    quantiles_by_feature = exact_quantiles(train_df, features, parts=2, points=[1])
    if not quantiles_by_feature:
        return []
    imputed_sql = ", ".join(
        _filled(feature, quantiles.at(1))
        for feature, quantiles in quantiles_by_feature.items()
    )
    summarizer = Summarizer.metrics("count", "mean", "variance", "min", "max")
    summary = summarizer.summary(col("filled"))
    # Summarizer would evaluate its argument in interpreted mode; a generator keeps it in codegen.
    arrays_df = train_df.select(
        without_codegen_fusion(expr(f"array({imputed_sql})")).alias("values")
    )
    vectors_df = arrays_df.select(
        explode_outer(array(array_to_vector("values"))).alias("filled")
    )
    num_rows, means, sample_variances, mins, maxs = vectors_df.select(summary).first()[
        0
    ]
    stddevs = np.sqrt(sample_variances.toArray() * (num_rows - 1) / num_rows)
    scales = np.where(mins.toArray() == maxs.toArray(), 1.0, stddevs)
    return [
        Scaling(
            feature,
            num_rows - quantiles.size,
            quantiles.at(1),
            float(mean),
            float(scale),
        )
        for (feature, quantiles), mean, scale in zip(
            quantiles_by_feature.items(), means, scales
        )
    ]


def scale_features(scalings: Sequence[Scaling]) -> Column:
    """Return the imputed and standardised features as an array of non-null doubles."""
    scaled_sql = ", ".join(
        f"({_filled(feature, median)} - {mean!r}D) / {scale!r}D"
        for feature, _, median, mean, scale in scalings
    )
    return expr(
        f"array({scaled_sql})" if scaled_sql else "CAST(array() AS array<double>)"
    )


def _filled(feature: str, median: float) -> str:
    return f"nanvl(coalesce(double({quote_identifier(feature)}), {median!r}D), {median!r}D)"
