"""Random forest trained with Spark ML."""

import re
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lapsewatch.models.inputs import InputShape, TrainingSet, to_matrix
from lapsewatch.session import add_package_to_worker_path

# Spark ML exposes its trees to Python only as a debug string, with the nodes in pre-order.
_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{([01])\.0\})\)|Predict: (\S+)"
)


@dataclass(frozen=True)
class ForestScorer:
    """A fitted random forest."""

    model: RandomForestRegressionModel

    def score(self, encoded: DataFrame, shape: InputShape, output: str) -> DataFrame:
        trees = _Trees.of(self.model, shape)

        def predict_probability(
            numeric_values: pa.Array, slot_ids: pa.Array
        ) -> pa.Array:
            return pa.array(
                trees.mean_share(
                    np.hstack([to_matrix(numeric_values), to_matrix(slot_ids)])
                )
            )

        add_package_to_worker_path(encoded.sparkSession)
        probability = arrow_udf(predict_probability, "double")(
            "numeric_values", "slot_ids"
        )
        return encoded.withColumn(output, probability)

    def importances(self) -> list[float]:
        return self.model.featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(f"{path}/ensemble")


@dataclass(frozen=True)
class ForestLearner:
    """Fits a random forest whose score is the leaf churn rate averaged over the trees.

    It is fitted as a regression on the 0/1 label. Variance selects the same splits as Gini
    impurity, but Spark's classifier would merge sibling leaves with the same majority class, which
    loses most of the ranking information when churn is rare.
    """

    parameters: Mapping[str, Any]

    def fit(self, train: TrainingSet) -> ForestScorer:
        return ForestScorer(
            RandomForestRegressor(**self.parameters).fit(train.vectors_by_key())
        )

    def load(self, spark: SparkSession, path: str) -> ForestScorer:
        reader = RandomForestRegressionModel.read().session(spark)
        return ForestScorer(reader.load(f"{path}/ensemble"))


@dataclass(frozen=True)
class _Trees:
    """A forest flattened into node arrays, for batch scoring without a feature vector per row.

    A row goes to the second of a node's ``children`` if its value in ``column`` (a numeric value
    or a slot id) is between ``low`` and ``high`` inclusive. A leaf's children point to itself.
    """

    roots: list[int]
    depth: int
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, model: RandomForestRegressionModel, shape: InputShape) -> "_Trees":
        matches = _NODE_PATTERN.findall(model.toDebugString)
        if len(matches) != model.totalNumNodes:
            raise ValueError("The forest has splits of an unknown kind")
        match_iter = iter(matches)
        offsets = shape.slot_offsets
        nodes = []
        depths = set()

        def parse_subtree(depth: int) -> int:
            feature, threshold, left_value, prediction = next(match_iter)
            depths.add(depth)
            if prediction:
                nodes.append((0, 0.0, 0.0, (len(nodes), len(nodes)), float(prediction)))
                return len(nodes) - 1
            input_index = int(feature)
            left = parse_subtree(depth + 1)
            right = parse_subtree(depth + 1)
            if input_index < shape.numbers:
                nodes.append(
                    (input_index, -np.inf, float(threshold), (right, left), 0.0)
                )
            else:
                categorical_index = bisect_right(offsets, input_index) - 1
                slot = input_index - offsets[categorical_index]
                children = (right, left) if left_value == "1" else (left, right)
                nodes.append(
                    (shape.numbers + categorical_index, slot, slot, children, 0.0)
                )
            return len(nodes) - 1

        roots = [parse_subtree(0) for _ in model.treeWeights]
        return cls(roots, max(depths), *map(np.array, zip(*nodes)))

    def mean_share(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf churn rate, averaged over the trees."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        total = np.zeros(len(rows))
        for root in self.roots:
            node = root
            for _ in range(self.depth):
                values = flat_values.take(row_offsets + self.column.take(node))
                in_range = (self.low.take(node) <= values) & (
                    values <= self.high.take(node)
                )
                node = self.children.take(node + node + in_range)
            total += self.share.take(node)
        return total / len(self.roots)
