"""The fitted preprocessing that turns feature rows into model input."""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import require_columns
from lapsewatch.features.feature_set import FeatureSet
from lapsewatch.models.categories import (
    VOCABULARY_SCHEMA,
    CategoryEncoder,
    fit_vocabulary,
)
from lapsewatch.models.inputs import InputShape
from lapsewatch.models.numeric import Scaling, fit_scalings, scale_features
from lapsewatch.session import materialize, run_concurrently
from lapsewatch.sources import files


@dataclass(frozen=True)
class Preprocessor:
    """Imputation, scaling and categorical encoding parameters fitted on the training data."""

    scalings: list[Scaling]
    categories: CategoryEncoder

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Preprocessor":
        """Fit on ``train_df``, which is scanned several times and should be materialized."""
        features = FeatureSet.of(train_df)
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: fit_scalings(train_df, features.numeric),
                lambda: CategoryEncoder(
                    materialize(fit_vocabulary(train_df, features.categorical))
                ),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        scalings = [
            Scaling(**entry)
            for entry in files.read_json(spark, f"{path}/scalings.json")
        ]
        vocabulary_df = spark.read.schema(VOCABULARY_SCHEMA).parquet(
            f"{path}/vocabulary"
        )
        return cls(scalings, CategoryEncoder(vocabulary_df))

    def save(self, spark: SparkSession, path: str) -> None:
        scalings = [scaling._asdict() for scaling in self.scalings]
        files.write_json(spark, f"{path}/scalings.json", scalings)
        self.categories.vocabulary.write.parquet(f"{path}/vocabulary")

    @property
    def shape(self) -> InputShape:
        return InputShape(
            len(self.scalings), tuple(map(len, self.categories.slots.values()))
        )

    @property
    def features(self) -> list[str]:
        return [*(scaling.feature for scaling in self.scalings), *self.categories.slots]

    @property
    def input_names(self) -> list[str]:
        numeric_names = (f"num__{scaling.feature}" for scaling in self.scalings)
        return list(chain(numeric_names, *self.categories.slots.values()))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``numeric_values`` and ``slot_ids``; raise an error listing any missing features."""
        require_columns(df, self.features, "the rows to encode")
        indexed_df = self.categories.with_slot_ids(df)
        return indexed_df.withColumn("numeric_values", scale_features(self.scalings))
