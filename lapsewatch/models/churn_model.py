"""Registry of churn models, and a wrapper that pairs a fitted model with its preprocessor."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.functions.scores import PRIOR_MODEL, OPERATING_THRESHOLD, score_column
from lapsewatch.models.boosting import BoostingLearner
from lapsewatch.models.forest import ForestLearner
from lapsewatch.models.inputs import InputShape, TrainingSet, cached_training_set
from lapsewatch.models.logistic import LogisticLearner
from lapsewatch.models.preprocessing import Preprocessor
from lapsewatch.models.prior import PriorLearner
from lapsewatch.session import run_concurrently, create_small_dataframe
from lapsewatch.sources.versions import VersionedFolder


class Scorer(Protocol):
    """A fitted model that scores encoded rows."""

    def score(self, encoded: DataFrame, shape: InputShape, output: str) -> DataFrame:
        """Add the churn probability as the column ``output``."""

    def importances(self) -> list[float]:
        """Return one non-negative importance per input; empty if the model uses no inputs."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the directory ``path``."""


class Learner(Protocol):
    """A training algorithm with its hyperparameters."""

    def fit(self, train: TrainingSet) -> Scorer:
        """Fit on all rows, without class weights."""

    def load(self, spark: SparkSession, path: str) -> Scorer:
        """Load a model written by ``Scorer.save``."""


SEED = 42

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"
BOOSTED_DEEP = "boosted_deep_trees"

# The models and their hyperparameters, in tie-breaking order.
LEARNERS: dict[str, Learner] = {
    PRIOR_MODEL: PriorLearner(),
    LOGISTIC: LogisticLearner(),
    FOREST: ForestLearner(
        {
            "numTrees": 40,
            "maxDepth": 8,
            "minInstancesPerNode": 50,
            "featureSubsetStrategy": "sqrt",
            "seed": SEED,
        }
    ),
    BOOSTED: BoostingLearner(
        rounds=160,
        max_depth=4,
        learning_rate=0.05,
        row_share=0.85,
        input_share=0.85,
        seed=SEED,
    ),
    BOOSTED_DEEP: BoostingLearner(
        rounds=160, max_depth=5, learning_rate=0.05, seed=SEED
    ),
}
STANDARD_MODELS = (PRIOR_MODEL, LOGISTIC, FOREST)
BOOSTED_MODELS = (BOOSTED, BOOSTED_DEEP)


@dataclass(frozen=True)
class ChurnModel:
    """A fitted preprocessor and model for scoring feature rows."""

    name: str
    preprocessor: Preprocessor
    scorer: Scorer

    @classmethod
    def load(cls, folder: VersionedFolder) -> "ChurnModel":
        """Load the latest model version from ``folder``."""
        spark, version = folder.spark, folder.latest()
        name = version.notes["model"]
        scorer = LEARNERS[name].load(spark, version.path)
        return cls(name, Preprocessor.load(spark, version.path), scorer)

    def save(self, folder: VersionedFolder) -> None:
        """Save the model and its preprocessor as a single new version."""
        with folder.new_version(model=self.name) as path:
            self.preprocessor.save(folder.spark, path)
            self.scorer.save(folder.spark, path)

    def score(self, df: DataFrame, output: str = "score") -> DataFrame:
        """Add the churn probability of each feature row."""
        scored_df = self.scorer.score(
            self.preprocessor.encode(df), self.preprocessor.shape, output
        )
        return scored_df.drop("numeric_values", "slot_ids")

    def score_and_flag(
        self, df: DataFrame, threshold: float = OPERATING_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``flagged``, which is true for scores at or above the threshold."""
        return self.score(df).withColumn("flagged", col("score") >= threshold)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the feature importance of each encoded input."""
        rows = list(zip(self.preprocessor.input_names, self.scorer.importances()))
        return create_small_dataframe(spark, rows, "feature string, importance double")


def fit_models(train: DataFrame, names: Sequence[str]) -> list[ChurnModel]:
    """Fit models concurrently on materialized feature rows, with a shared preprocessor.

    Only the random forest samples rows by position, so only its input is repartitioned by key.
    """
    preprocessor = Preprocessor.fit(train)
    encoded = preprocessor.encode(train)
    with cached_training_set(encoded, preprocessor.shape, train) as training_set:
        if not training_set.size:
            raise ValueError("There are no training rows")
        fit_fns = (
            partial(LEARNERS[name].fit, training_set.in_place()) for name in names
        )
        scorers = run_concurrently(train.sparkSession, *fit_fns)
    return [
        ChurnModel(name, preprocessor, scorer) for name, scorer in zip(names, scorers)
    ]


def score_with_models(
    models: Sequence[ChurnModel], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and a score column per model; models must come from one ``fit_models`` call."""
    preprocessor = models[0].preprocessor
    scored_df = preprocessor.encode(df)
    for model in models:
        scored_df = model.scorer.score(
            scored_df, preprocessor.shape, score_column(model.name)
        )
    return scored_df.select(*keep_cols, *(score_column(model.name) for model in models))
