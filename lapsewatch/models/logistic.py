"""Logistic regression with an L2 penalty on all weights, including the intercept.

The objective is the summed log loss plus half the sum of squared weights. Many features are nearly
collinear, so a first-order solver would need hundreds of passes over the data, while a full Hessian
would grow quadratically with the number of categories. Each pass therefore takes a Newton step in a
subspace of bounded size. It spans the numeric features, the intercept, the one-hot slots with the
highest curvature and, for the remaining slots, a few directions built from recent gradients and
steps. Tasks emit only partial sums, and the final task solves for the step and selects the next
axes. The result of a pass is thus bounded by the subspace size, except for one new search direction
(four bytes per weight) when there are more slots than axes.

Rows are packed once into compressed blocks. The per-row cost of a pass depends only on the numeric
features and frequent slots, not on the number of rare categories.
"""

import math
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode_outer,
    lit,
    struct,
    transform,
    when,
)

from lapsewatch.functions.expressions import (
    nested_literal,
    sigmoid,
    without_codegen_fusion,
)
from lapsewatch.models.inputs import (
    InputShape,
    TrainingSet,
    to_matrix,
    sum_over_batches,
)
from lapsewatch.session import add_package_to_worker_path
from lapsewatch.sources import files

OWN_AXIS_SLOTS = 1024
SHARED_DIRECTIONS = 24
MAX_PASSES = 1000

# The fit has converged when the objective is provably within this fraction of its minimum.
TOLERANCE = 1e-12

# Slots that are set in less than this fraction of a block's rows are handled as sparse.
DENSE_SLOT_SHARE = 0.02

_BLOCK_SCHEMA = "numbers binary, slots binary, labels binary"
_CODEC = "zstd"


@dataclass(frozen=True)
class LogisticScorer:
    """A fitted logistic model, with weights ordered as numeric features, slots, intercept."""

    weights: list[float]

    def score(
        self, encoded_df: DataFrame, shape: InputShape, output_col: str
    ) -> DataFrame:
        return self.score_with_terms(encoded_df, shape, output_col).drop(
            "feature_terms"
        )

    def score_with_terms(
        self, encoded_df: DataFrame, shape: InputShape, output_col: str
    ) -> DataFrame:
        """Add the score and ``feature_terms``, each feature's log-odds term (numeric first)."""
        intercept = lit(self.weights[-1])
        log_odds = aggregate("feature_terms", intercept, lambda acc, term: acc + term)
        return self._with_terms(encoded_df, shape).withColumn(
            output_col, sigmoid(log_odds)
        )

    def _with_terms(self, encoded_df: DataFrame, shape: InputShape) -> DataFrame:
        weights = nested_literal(self.weights, "array<double>")
        offsets = nested_literal(shape.slot_offsets, "array<int>")
        terms = concat(
            transform(
                "model_inputs.numeric_values",
                lambda value, index: value * weights[index],
            ),
            transform(
                "model_inputs.slot_ids",
                lambda slot, index: when(slot < 0, 0.0).otherwise(
                    weights[offsets[index] + slot]
                ),
            ),
        )
        # Higher-order functions would run the encoding interpreted; a generator keeps it in codegen.
        inputs = explode_outer(array(struct("numeric_values", "slot_ids")))
        return (
            encoded_df.withColumn(
                "numeric_values", without_codegen_fusion(col("numeric_values"))
            )
            .withColumn("model_inputs", inputs)
            .withColumn("feature_terms", terms)
            .drop("model_inputs")
        )

    def importances(self) -> list[float]:
        return [abs(weight) for weight in self.weights[:-1]]

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/weights.json", self.weights)


class LogisticLearner:
    """Fits a ``LogisticScorer`` to the unique minimum of the objective."""

    def fit(self, training_set: TrainingSet) -> LogisticScorer:
        with _cached_blocks(training_set.rows) as blocks_df:
            return self._descend(training_set, blocks_df)

    def load(self, spark: SparkSession, path: str) -> LogisticScorer:
        return LogisticScorer(files.read_json(spark, f"{path}/weights.json"))

    def _descend(
        self, training_set: TrainingSet, blocks_df: DataFrame
    ) -> LogisticScorer:
        """Take Newton steps until convergence, halving any step that increases the objective."""
        best_weights, step, curvatures = np.zeros((3, training_set.shape.width + 1))
        best_objective = math.inf
        recent_directions = deque(maxlen=SHARED_DIRECTIONS)
        subspace = _Subspace.of(training_set.shape, curvatures, recent_directions)
        for _ in range(MAX_PASSES):
            trial_weights = best_weights + step
            objective, gap, subspace_step, axes, direction = _run_newton_pass(
                training_set, blocks_df, trial_weights, subspace
            )
            if not math.isfinite(objective):
                raise ValueError("The training rows hold values that are not finite")
            if objective > best_objective * (1 + TOLERANCE):
                step = step / 2
            elif gap <= TOLERANCE * objective:
                return LogisticScorer(trial_weights.tolist())
            else:
                best_weights = trial_weights
                best_objective = objective
                step = subspace.per_weight(subspace_step)
                if len(direction):
                    recent_directions += [direction, step]
            subspace = _Subspace.along(training_set.shape, axes, recent_directions)
        raise ArithmeticError(
            f"The logistic fit did not converge in {MAX_PASSES} passes"
        )


@dataclass(frozen=True)
class _Subspace:
    """A search subspace: coordinate axes for some weights, orthonormal directions for the rest."""

    axes: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(
        cls, shape: InputShape, curvatures: np.ndarray, recent_directions: deque
    ) -> "_Subspace":
        return cls.along(
            shape,
            _select_subspace_axes(shape, curvatures, OWN_AXIS_SLOTS),
            recent_directions,
        )

    @classmethod
    def along(
        cls, shape: InputShape, axes: np.ndarray, recent_directions: deque
    ) -> "_Subspace":
        vectors = np.reshape(
            recent_directions, (len(recent_directions), shape.width + 1)
        ).T
        vectors[axes] = 0
        norms = np.linalg.norm(vectors, axis=0)
        basis, singular_values, _ = np.linalg.svd(
            vectors[:, norms > 0] / norms[norms > 0], False
        )
        return cls(axes, basis[:, singular_values > 1e-6])

    def newton_step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Solve for the Newton step; both the step and ``hessian`` use subspace coordinates."""
        projected_gradient = np.concatenate(
            [gradient[self.axes], gradient @ self.directions]
        )
        return -np.linalg.solve(hessian, projected_gradient)

    def per_weight(self, subspace_step: np.ndarray) -> np.ndarray:
        """Map a step from subspace coordinates to the full weight space."""
        axis_step, direction_step = np.split(subspace_step, [len(self.axes)])
        step = self.directions @ direction_step
        step[self.axes] = axis_step
        return step


def _select_subspace_axes(
    shape: InputShape, curvatures: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return weight indices for numeric features, the intercept and the top slots by curvature."""
    curvature_order = np.argsort(-curvatures[shape.numbers : -1], kind="stable")
    slot_indices = shape.numbers + curvature_order[:num_slots]
    return np.concatenate([np.arange(shape.numbers), [shape.width], slot_indices])


@dataclass(frozen=True)
class _Block:
    """A few thousand rows in columnar layout. ``slots`` holds indices into the weight vector.

    Unseen categories use the index just past the last weight.
    """

    numbers: np.ndarray
    slots: np.ndarray
    labels: np.ndarray

    @staticmethod
    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        def compress_column(column: str, dtype: type) -> list[bytes]:
            columnar = np.ascontiguousarray(to_matrix(batch[column]).T, dtype)
            return [pa.compress(columnar.tobytes(), _CODEC, asbytes=True)]

        numeric_bytes = compress_column("numeric_values", float)
        slot_bytes = compress_column("slot_ids", np.int32)
        label_bytes = batch["label"].to_numpy().astype(np.int8).tobytes()
        return pa.record_batch(
            {"numbers": numeric_bytes, "slots": slot_bytes, "labels": [label_bytes]}
        )

    @classmethod
    def each_of(cls, batch: pa.RecordBatch, shape: InputShape) -> Iterator["_Block"]:
        def decompress_matrix(
            payload: pa.BinaryScalar, dtype: type, num_features: int, rows: int
        ) -> np.ndarray:
            buffer = pa.decompress(
                payload.as_buffer(),
                num_features * rows * np.dtype(dtype).itemsize,
                _CODEC,
            )
            return np.frombuffer(buffer, dtype).reshape(num_features, rows)

        offsets = np.array(shape.slot_offsets, int)[:, None]
        for numeric_bytes, slot_bytes, label_bytes in zip(*batch.columns):
            labels = np.frombuffer(label_bytes.as_buffer(), np.int8)
            slot_ids = decompress_matrix(
                slot_bytes, np.int32, len(offsets), len(labels)
            )
            weight_indices = np.where(slot_ids < 0, shape.width + 1, offsets + slot_ids)
            yield cls(
                decompress_matrix(numeric_bytes, float, shape.numbers, len(labels)),
                weight_indices,
                labels,
            )

    def slot_sums(self, values: np.ndarray, num_weights: int) -> np.ndarray:
        """For each weight, sum ``values`` over the rows in which its slot is set."""
        sums = (np.bincount(slots, values, num_weights + 1) for slots in self.slots)
        return sum(sums, np.zeros(num_weights + 1))[:num_weights]

    def hessian(self, variances: np.ndarray, subspace: _Subspace) -> np.ndarray:
        """Compute the Hessian of the log loss in subspace coordinates."""
        (num_weights, num_directions), num_axes = subspace.directions.shape, len(
            subspace.axes
        )
        num_numeric = len(self.numbers)
        rank = num_axes + num_directions
        stddevs = np.sqrt(variances)
        weight_to_axis = np.full(num_weights + 1, -1, np.int32)
        weight_to_axis[subspace.axes] = np.arange(num_axes)
        slot_axes = weight_to_axis[self.slots]
        axis_counts = [np.bincount(feature_axes + 1)[1:] for feature_axes in slot_axes]
        frequent_slots = [
            (feature_axes, axis)
            for feature_axes, counts in zip(slot_axes, axis_counts)
            for axis in np.flatnonzero(
                counts >= DENSE_SLOT_SHARE * len(stddevs)
            ).tolist()
        ]

        dense_axes = [
            *range(num_numeric + 1),
            *(axis for _, axis in frequent_slots),
            *range(num_axes, rank),
        ]
        dense = np.empty((len(dense_axes), len(stddevs)))
        np.multiply(self.numbers, stddevs, out=dense[:num_numeric])
        dense[num_numeric] = stddevs
        for dense_row, (feature_axes, axis) in zip(
            dense[num_numeric + 1 :], frequent_slots
        ):
            np.multiply(feature_axes == axis, stddevs, out=dense_row)
        if num_directions:
            directions = np.vstack([subspace.directions, np.zeros(num_directions)])
            dense[-num_directions:] = (
                sum(directions[slots] for slots in self.slots).T * stddevs
            )
        hessian = np.zeros((rank, rank))
        hessian[np.ix_(dense_axes, dense_axes)] = dense @ dense.T

        is_rare = ((weight_to_axis >= 0) & ~np.isin(weight_to_axis, dense_axes))[
            self.slots
        ]
        order = np.argsort(slot_axes[is_rare], kind="stable")
        entry_axes = slot_axes[is_rare][order]
        entry_rows = np.nonzero(is_rare)[1][order]
        rare_axes, starts = np.unique(entry_axes, return_index=True)
        cross_terms = np.add.reduceat(
            dense[:, entry_rows] * stddevs[entry_rows], starts, axis=1
        )
        hessian[np.ix_(dense_axes, rare_axes)] = cross_terms
        hessian[np.ix_(rare_axes, dense_axes)] = cross_terms.T
        for feature_axes, both_rare in zip(
            slot_axes[:, entry_rows], is_rare[:, entry_rows]
        ):
            np.add.at(
                hessian,
                (entry_axes[both_rare], feature_axes[both_rare]),
                variances[entry_rows[both_rare]],
            )
        return hessian


@contextmanager
def _cached_blocks(rows: DataFrame) -> Iterator[DataFrame]:
    add_package_to_worker_path(rows.sparkSession)
    inputs_df = rows.select("numeric_values", "slot_ids", "label")
    blocks_df = inputs_df.mapInArrow(
        lambda batches: map(_Block.packed, batches), _BLOCK_SCHEMA
    ).persist()
    try:
        yield blocks_df
    finally:
        blocks_df.unpersist()


def _run_newton_pass(
    training_set: TrainingSet,
    blocks_df: DataFrame,
    weights: np.ndarray,
    subspace: _Subspace,
) -> tuple[float, float, np.ndarray, np.ndarray, np.ndarray]:
    """Evaluate the objective and solve for the Newton step in one pass over the data.

    Return the objective, an upper bound on the optimality gap, the step in subspace coordinates,
    the axes for the next pass and a new search direction (empty if every weight has an axis).
    """
    shape = training_set.shape
    num_weights = len(weights)
    num_numeric = training_set.shape.numbers
    num_axes = len(subspace.axes)
    padded_weights = np.append(weights, 0.0)
    rank = num_axes + subspace.directions.shape[1]
    direction_size = num_weights if num_axes < num_weights else 0
    # The direction only guides the search, so single precision does not affect the optimum.
    result_dtype = np.dtype(
        f"f8, f8, ({rank},)f8, ({num_axes},)i4, ({direction_size},)f4", align=True
    )

    def compute_block_sums(block: _Block) -> np.ndarray:
        margins = (
            weights[:num_numeric] @ block.numbers
            + weights[-1]
            + padded_weights[block.slots].sum(axis=0)
        )
        softplus = np.logaddexp(0.0, margins)
        probabilities = np.exp(margins - softplus)
        residuals = probabilities - block.labels
        variances = probabilities * (1.0 - probabilities)
        gradient = block.slot_sums(residuals, num_weights)
        curvatures = block.slot_sums(variances, num_weights)
        gradient[:num_numeric], gradient[-1] = (
            block.numbers @ residuals,
            residuals.sum(),
        )
        loss = softplus.sum() - block.labels @ margins
        hessian = block.hessian(variances, subspace)
        return np.concatenate(
            [[loss], gradient, curvatures, hessian[np.tri(rank, dtype=bool)]]
        )

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        return sum(map(compute_block_sums, _Block.each_of(batch, shape)))

    def solve_step(sums: np.ndarray) -> np.ndarray:
        (loss,), loss_gradient, curvatures, packed_hessian = np.split(
            sums, split_indices
        )
        objective = loss + weights @ weights / 2
        gradient = loss_gradient + weights
        if not math.isfinite(objective):
            return np.array([(objective, 0, 0, 0, 0)], result_dtype)
        lower = np.zeros((rank, rank))
        lower[np.tri(rank, dtype=bool)] = packed_hessian
        step = subspace.newton_step(
            gradient, lower + np.tril(lower, -1).T + np.eye(rank)
        )
        axes = _select_subspace_axes(shape, curvatures + 1, num_axes - num_numeric - 1)
        # The L2 penalty makes the objective strongly convex, so the gradient norm bounds the gap.
        gap = gradient @ gradient / 2
        direction = gradient / (curvatures + 1)
        return np.array(
            [(objective, gap, step, axes, direction[:direction_size])], result_dtype
        )

    # The Hessian is symmetric, so only its lower triangle is shuffled.
    split_indices = [1, 1 + num_weights, 1 + 2 * num_weights]
    length = 1 + 2 * num_weights + math.comb(rank + 1, 2)
    return (
        sum_over_batches(
            blocks_df, training_set.tasks, length, compute_batch_sums, solve_step
        )
        .view(result_dtype)
        .item()
    )
