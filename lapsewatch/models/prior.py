"""Baseline model that predicts the training churn rate for every client."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.models.inputs import InputShape, TrainingSet
from lapsewatch.sources import files


@dataclass(frozen=True)
class PriorScorer:
    """Assigns the same score to every row."""

    churn_rate: float

    def score(
        self, encoded_df: DataFrame, shape: InputShape, output_col: str
    ) -> DataFrame:
        return encoded_df.withColumn(output_col, lit(self.churn_rate))

    def importances(self) -> list[float]:
        return []

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/churn_rate.json", self.churn_rate)


class PriorLearner:
    """Fits a ``PriorScorer``."""

    def fit(self, training_set: TrainingSet) -> PriorScorer:
        return PriorScorer(training_set.positives / training_set.size)

    def load(self, spark: SparkSession, path: str) -> PriorScorer:
        return PriorScorer(files.read_json(spark, f"{path}/churn_rate.json"))
