"""Histogram-based gradient-boosted trees with log loss.

The model starts at the prior log odds, and each tree adds its leaf values scaled by the learning
rate. Rows are binned once and stored in blocks with their running log odds. Tasks aggregate
gradients by node and bin and return only these histograms.

Growing trees sequentially would take a full pass over the data for every level of every tree.
Instead, training is pipelined: up to ``max_depth`` trees grow at once, each one level behind the
previous one, and a single pass adds a level to all of them. A tree's upper splits therefore use
slightly stale gradients, while its deepest splits and its leaves are fitted to the residuals of all
preceding trees. Rows that reach the same node in every growing tree are aggregated together, so a
pass counts each of their bins only once.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from lapsewatch.functions.expressions import sigmoid
from lapsewatch.models.inputs import (
    InputShape,
    TrainingSet,
    to_matrix,
    sum_over_batches,
)
from lapsewatch.session import materialize, add_package_to_worker_path
from lapsewatch.sources import files

BINS_PER_NUMERIC_FEATURE = 64

# Maximum sample size for the bin edge quantiles; the trees are still fitted on all rows.
BIN_EDGE_SAMPLE_ROWS = 20_000

# Number of completed trees between updates of the stored log odds.
TREES_PER_CHECKPOINT = 32

# Arrow batches concatenated per block, so that a block has far more rows than histogram cells.
BATCHES_PER_BLOCK = 6

_BLOCK_SCHEMA = (
    "numbers binary, slots binary, labels binary, draws binary, log_odds binary"
)


@dataclass
class Tree:
    """A complete binary tree in level order; ``tried`` lists the inputs it may split on.

    A split is a binned column's index and the inclusive range of bins that go right. A node with
    no useful split has an empty range and sends all rows left.
    """

    tried: list[int]
    splits: list[tuple[int, int, int]] = field(default_factory=list)
    leaves: list[float] = field(default_factory=list)

    @property
    def depth(self) -> int:
        return len(self.splits).bit_length()

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's node index on the deepest level, numbered from the left."""
        node = np.zeros(len(bins), np.min_scalar_type(len(self.splits)))
        for level in range(self.depth):
            goes_right = np.zeros(len(bins), bool)
            level_start = 2**level - 1
            for index, (column, low, high) in enumerate(
                self.splits[level_start : 2 * level_start + 1]
            ):
                if low <= high:
                    column_bins = bins[:, column]
                    goes_right |= (
                        (node == index) & (low <= column_bins) & (column_bins <= high)
                    )
            node = node + node + goes_right
        return node.astype(np.intp)


@dataclass(frozen=True)
class BoostedScorer:
    """A fitted tree ensemble with its numeric bin ``edges`` and the total gain per input."""

    edges: list[list[float]]
    prior_log_odds: float
    learning_rate: float
    trees: list[Tree]
    gains: list[float]

    def score(self, encoded: DataFrame, shape: InputShape, output: str) -> DataFrame:
        def predict_log_odds(numbers: pa.Array, slot_ids: pa.Array) -> pa.Array:
            bins = _bin_features(numbers, slot_ids, self.edges, shape)
            return pa.array(
                self.prior_log_odds
                + _predict_log_odds_delta(self.trees, bins, self.learning_rate)
            )

        add_package_to_worker_path(encoded.sparkSession)
        log_odds = arrow_udf(predict_log_odds, "double")("numeric_values", "slot_ids")
        return encoded.withColumn(output, sigmoid(log_odds))

    def importances(self) -> list[float]:
        return (np.array(self.gains) / (sum(self.gains) or 1)).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/trees.json", asdict(self))


@dataclass(frozen=True)
class BoostingLearner:
    """Fits a ``BoostedScorer``, subsampling the rows and inputs once per round.

    Leaf values are Newton steps with the L2 ``penalty``. Each leaf needs a Hessian sum of at least
    ``min_leaf_weight``.
    """

    rounds: int
    max_depth: int
    learning_rate: float
    seed: int
    row_share: float = 1.0
    input_share: float = 1.0
    penalty: float = 1.0
    min_leaf_weight: float = 1.0

    def fit(self, train: TrainingSet) -> BoostedScorer:
        edges = _compute_bin_edges(train)
        grid = _Grid(train.shape, edges)
        # Use a pseudocount of 0.5 for a missing class to keep the log odds finite.
        prior = math.log(
            max(train.positives, 0.5) / max(train.size - train.positives, 0.5)
        )
        blocks_df = _materialize_blocks(train, edges, prior)
        n_checkpointed = 0
        rng = np.random.default_rng(self.seed)
        n_inputs = train.shape.width
        n_sampled_inputs = max(round(self.input_share * n_inputs), 1)
        trees = [
            Tree(rng.permutation(n_inputs)[:n_sampled_inputs].tolist())
            for _ in range(self.rounds)
        ]
        row_seeds = rng.integers(2**63, size=self.rounds, dtype=np.uint64)
        gains = np.zeros(n_inputs)
        for step in range(self.rounds + self.max_depth - 1):
            active = slice(max(step - self.max_depth + 1, 0), step + 1)
            if active.start - n_checkpointed == TREES_PER_CHECKPOINT:
                blocks_df = self._advanced(
                    blocks_df, grid, trees[n_checkpointed : active.start]
                )
                n_checkpointed = active.start
            finished = trees[n_checkpointed : active.start]
            seeded_trees = list(zip(trees[active], row_seeds[active]))
            histograms = self._histograms(
                blocks_df, train.tasks, grid, finished, seeded_trees
            )
            for tree, histogram in zip(trees[active], histograms):
                gains += self._deepen(tree, histogram, grid)
        return BoostedScorer(edges, prior, self.learning_rate, trees, gains.tolist())

    def load(self, spark: SparkSession, path: str) -> BoostedScorer:
        saved = files.read_json(spark, f"{path}/trees.json")
        return BoostedScorer(
            **saved | {"trees": [Tree(**tree) for tree in saved["trees"]]}
        )

    def _histograms(
        self,
        blocks_df: DataFrame,
        tasks: int,
        grid: "_Grid",
        finished: Sequence[Tree],
        seeded_trees: Sequence[tuple[Tree, np.uint64]],
    ) -> list[np.ndarray]:
        """Sum the gradients and Hessians by node and bin for each growing tree."""
        node_counts = [2**tree.depth for tree, _ in seeded_trees]
        sizes = [n_nodes * grid.size for n_nodes in node_counts]

        def aggregate_block(block: "_Block") -> np.ndarray:
            log_odds = block.log_odds + _predict_log_odds_delta(
                finished, block.bins, self.learning_rate
            )
            probs = np.exp(-np.logaddexp(0, -log_odds))
            group, memberships = _group_by_node_combination(
                [self._nodes(block, *pair) for pair in seeded_trees], node_counts
            )
            values = (probs - block.labels, probs * (1 - probs))
            group_histograms = grid.histograms(block.bins, group, values)
            return np.concatenate(
                [(membership @ group_histograms).ravel() for membership in memberships]
            )

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(map(aggregate_block, _Block.each_of(batch, grid.bin_type)))

        sums = sum_over_batches(blocks_df, tasks, 2 * sum(sizes), aggregate_batch)
        tree_histograms = np.split(sums, 2 * np.cumsum(sizes)[:-1])
        return [histogram.reshape(2, -1, grid.size) for histogram in tree_histograms]

    def _nodes(self, block: "_Block", tree: Tree, row_seed: np.uint64) -> np.ndarray:
        """Return each row's node on the deepest level, or -1 if it is not in the tree's sample."""
        is_sampled = _hash_to_uniform(block.draws, row_seed) < self.row_share
        return np.where(is_sampled, tree.route(block.bins), -1)

    def _deepen(self, tree: Tree, histogram: np.ndarray, grid: "_Grid") -> np.ndarray:
        """Add a level using the best split of each leaf, and return the gain per input."""
        left, right = grid.both_sides(histogram)
        gain = self._worth(left) + self._worth(right) - self._worth(left + right)
        meets_min_weight = np.minimum(left[1], right[1]) >= self.min_leaf_weight
        gain[~(meets_min_weight & np.isin(grid.inputs, tree.tried))] = 0
        tree.leaves, input_gains = [], np.zeros(grid.width)
        # Compare in float32 so that summation error does not break ties between duplicate inputs.
        for node, best_bin in enumerate(
            gain.astype(np.float32).argmax(axis=1).tolist()
        ):
            child_sums = [left[:, node, best_bin], right[:, node, best_bin]]
            if gain[node, best_bin] > 1e-9:
                tree.splits.append(grid.split_at(best_bin))
                input_gains[grid.inputs[best_bin]] += gain[node, best_bin]
            else:
                tree.splits.append((0, 1, 0))
                child_sums = [sum(child_sums)] * 2
            tree.leaves += [
                float(-gradient / (hessian + self.penalty))
                for gradient, hessian in child_sums
            ]
        return input_gains

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self.penalty)

    def _advanced(
        self, blocks_df: DataFrame, grid: "_Grid", trees: Sequence[Tree]
    ) -> DataFrame:
        def update_log_odds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                log_odds = [
                    (
                        block.log_odds
                        + _predict_log_odds_delta(trees, block.bins, self.learning_rate)
                    ).tobytes()
                    for block in _Block.each_of(batch, grid.bin_type)
                ]
                yield batch.drop_columns("log_odds").append_column(
                    "log_odds", pa.array(log_odds)
                )

        return materialize(blocks_df.mapInArrow(update_log_odds, _BLOCK_SCHEMA))


class _Grid:
    """Flattened layout of the bins of all columns, where each bin is one candidate split.

    A numeric feature is split at a bin's upper edge. A categorical feature has one bin for unseen
    values and one per slot, and is split one-vs-rest, just as the slot's one-hot column would be.
    """

    def __init__(self, shape: InputShape, edges: Sequence[Sequence[float]]) -> None:
        sizes = [count + 1 for count in (*map(len, edges), *shape.slot_counts)]
        self.width = shape.width
        self.size = sum(sizes)
        self._sizes = sizes
        self.starts = np.cumsum([0, *sizes[:-1]])
        self.bin_type = _bin_dtype(shape)
        self._column = np.repeat(np.arange(len(sizes)), sizes)
        self._bin = np.arange(self.size) - self.starts[self._column]
        self._is_number = self._column < shape.numbers
        self.inputs = np.where(self._is_number, self._column, -1)
        self.inputs[~self._is_number & (self._bin > 0)] = np.arange(
            shape.numbers, shape.width
        )

    def histograms(
        self, bins: np.ndarray, group: np.ndarray, values: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Sum both arrays in ``values`` by row group and bin."""
        # Pack both values into a complex number to accumulate them in one pass per column.
        packed = values[0] + 1j * values[1]
        n_groups = int(group.max()) + 1
        sums = np.zeros((self.size, n_groups), complex)
        cell_ids = np.empty_like(group)
        for column, start, size in zip(bins.T, self.starts, self._sizes):
            np.multiply(column, n_groups, out=cell_ids, dtype=cell_ids.dtype)
            cell_ids += group
            np.add.at(sums[start : start + size].reshape(-1), cell_ids, packed)
        return np.stack([sums.real.T, sums.imag.T])

    def both_sides(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right child sums for each candidate split."""
        cumsum = histogram.cumsum(axis=-1)
        column_cumsum = cumsum - (cumsum - histogram)[..., self.starts[self._column]]
        total = np.add.reduceat(histogram, self.starts, axis=-1)[..., self._column]
        right = np.where(self._is_number, total - column_cumsum, histogram)
        return total - right, right

    def split_at(self, flat_bin: int) -> tuple[int, int, int]:
        """Convert a flattened bin index to a ``(column, low, high)`` split."""
        column = int(self._column[flat_bin])
        bin_id = int(self._bin[flat_bin])
        return (
            (column, bin_id + 1, BINS_PER_NUMERIC_FEATURE)
            if self._is_number[flat_bin]
            else (column, bin_id, bin_id)
        )


@dataclass(frozen=True)
class _Block:
    """Tens of thousands of binned rows, with the bins stored in column-major order."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def each_of(cls, batch: pa.RecordBatch, kind: np.dtype) -> Iterator["_Block"]:
        for row in zip(*batch.columns):
            buffers = (cell.as_buffer() for cell in row)
            dtypes = (np.uint8, kind, np.int8, np.uint64, float)
            numeric_bins, slot_bins, *row_arrays = map(np.frombuffer, buffers, dtypes)
            yield cls(
                np.concatenate([numeric_bins, slot_bins])
                .reshape(-1, len(row_arrays[0]))
                .T,
                *row_arrays,
            )


def _compute_bin_edges(train: TrainingSet) -> list[list[float]]:
    # Find the cutoff hash first, so that tasks return numeric values only for the sampled rows.
    hashes_df = train.rows.select("draw").orderBy("draw").limit(BIN_EDGE_SAMPLE_ROWS)
    sampled_df = train.rows.filter(
        col("draw") <= hashes_df.agg(F.max("draw")).first()[0]
    )
    sample = (
        sampled_df.orderBy("draw")
        .limit(BIN_EDGE_SAMPLE_ROWS)
        .select("numeric_values")
        .toArrow()
    )
    quantiles = np.arange(1, BINS_PER_NUMERIC_FEATURE) / BINS_PER_NUMERIC_FEATURE
    columns = to_matrix(sample["numeric_values"].combine_chunks()).T
    return [
        np.unique(np.quantile(values, quantiles, method="lower")).tolist()
        for values in columns
    ]


def _bin_dtype(shape: InputShape) -> np.dtype:
    return np.min_scalar_type(max((BINS_PER_NUMERIC_FEATURE, *shape.slot_counts)))


def _bin_features(
    numbers: pa.Array,
    slot_ids: pa.Array,
    edges: Sequence[Sequence[float]],
    shape: InputShape,
) -> np.ndarray:
    bins_by_column = np.empty(
        (shape.numbers + len(shape.slot_counts), len(numbers)), _bin_dtype(shape)
    )
    for bins, column_edges, values in zip(bins_by_column, edges, to_matrix(numbers).T):
        bins[:] = np.searchsorted(column_edges, values)
    bins_by_column[shape.numbers :] = to_matrix(slot_ids).T + 1
    return bins_by_column.T


def _materialize_blocks(
    train: TrainingSet, edges: Sequence[Sequence[float]], prior: float
) -> DataFrame:
    shape = train.shape

    def to_arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        bins_by_column = _bin_features(
            batch["numeric_values"], batch["slot_ids"], edges, shape
        ).T
        return {
            "numbers": bins_by_column[: shape.numbers].astype(np.uint8),
            "slots": bins_by_column[shape.numbers :],
            "labels": batch["label"].to_numpy().astype(np.int8),
            "draws": batch["draw"].to_numpy(),
            "log_odds": np.full(len(batch), prior),
        }

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = map(to_arrays, batches)
        while parts := list(islice(arrays, BATCHES_PER_BLOCK)):
            concatenated = {
                name: np.hstack([part[name] for part in parts]) for name in parts[0]
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in concatenated.items()}
            )

    add_package_to_worker_path(train.rows.sparkSession)
    return materialize(train.rows.mapInArrow(to_blocks, _BLOCK_SCHEMA))


def _group_by_node_combination(
    nodes_by_tree: Sequence[np.ndarray], node_counts: Sequence[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group rows by the nodes they reach; return group ids and a node-by-group mask per tree."""
    group = np.zeros(len(nodes_by_tree[0]), np.intp)
    for node_ids, n_nodes in zip(nodes_by_tree, node_counts):
        codes = group * (n_nodes + 1) + node_ids + 1
        group = (np.cumsum(np.bincount(codes) > 0) - 1)[codes]
    representatives = np.empty(group.max() + 1, np.intp)
    representatives[group] = np.arange(len(group))
    masks = (
        np.arange(n_nodes)[:, None] == node_ids[representatives]
        for node_ids, n_nodes in zip(nodes_by_tree, node_counts)
    )
    return group, [mask.astype(float) for mask in masks]


def _predict_log_odds_delta(
    trees: Sequence[Tree], bins: np.ndarray, learning_rate: float
) -> np.ndarray:
    leaf_values = (np.array(tree.leaves)[tree.route(bins)] for tree in trees)
    return learning_rate * sum(leaf_values, np.zeros(len(bins)))


def _hash_to_uniform(draws: np.ndarray, seed: np.uint64) -> np.ndarray:
    """Map each row hash to a seed-dependent value in [0, 1) using multiply-shift hashing."""
    return (draws * (2 * seed + 1) >> 40) / 2**24
