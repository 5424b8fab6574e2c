"""Selection of model input columns from a feature table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import NumericType

from lapsewatch.columns import KEY_COLUMNS
from lapsewatch.features import labels
from lapsewatch.functions.expressions import double_array, quote_identifier
from lapsewatch.functions.splits import SPLITS
from lapsewatch.session import create_small_dataframe

# Categorical features, in model input order.
CATEGORICAL_FEATURES = (
    "gender",
    "region",
    "city_type",
    "income_group",
    "employment_type",
    "customer_segment",
    "digital_adoption_level",
    "value_segment",
    "activity_segment",
    "complaint_segment",
    "digital_segment",
)


@dataclass(frozen=True)
class FeatureSet:
    """Model feature names grouped by type. Numeric features are ordered before categorical ones."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, mart_df: DataFrame) -> "FeatureSet":
        """Select numeric and known categorical columns, excluding keys and label-window columns."""
        excluded_cols = {*KEY_COLUMNS, *labels.COLUMNS, *CATEGORICAL_FEATURES}
        numeric_cols = (
            field.name
            for field in mart_df.schema
            if isinstance(field.dataType, NumericType)
        )
        return cls(
            numeric=tuple(name for name in numeric_cols if name not in excluded_cols),
            categorical=tuple(
                name for name in CATEGORICAL_FEATURES if name in mart_df.columns
            ),
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its 1-based position and type."""
        rows = [
            (name, position, "numeric" if name in self.numeric else "categorical")
            for position, name in enumerate(self.names, start=1)
        ]
        return create_small_dataframe(
            spark, rows, "feature string, position int, feature_type string"
        )


def null_profile(split_mart_df: DataFrame) -> DataFrame:
    """Return one row per feature with its null count in each split."""
    features = FeatureSet.of(split_mart_df)
    null_checks_sql = ", ".join(
        f"IF({quote_identifier(name)} IS NULL, {position}, 0)"
        for position, name in enumerate(features.names, start=1)
    )
    null_positions_sql = f"filter(array({null_checks_sql}), position -> position > 0)"
    null_counts_df = (
        split_mart_df.selectExpr("split", f"explode({null_positions_sql}) AS position")
        .groupBy("position")
        .agg(
            *(
                count_if(col("split") == split).alias(f"{split}_nulls")
                for split in SPLITS
            )
        )
    )
    feature_list_df = features.listing(split_mart_df.sparkSession)
    count_cols = [f"{split}_nulls" for split in SPLITS]
    return (
        feature_list_df.join(null_counts_df, "position", "left")
        .fillna(0)
        .select(*feature_list_df.columns, *count_cols)
    )


def with_feature_array(mart_df: DataFrame) -> DataFrame:
    """Replace the numeric feature columns with a single ``numeric_features`` array column.

    ``estimated_monthly_income`` is also kept as a column because the array casts it to double.
    """
    numeric_cols = FeatureSet.of(mart_df).numeric
    assembled_df = mart_df.withColumn("numeric_features", double_array(numeric_cols))
    return assembled_df.drop(
        *(name for name in numeric_cols if name != "estimated_monthly_income")
    )
