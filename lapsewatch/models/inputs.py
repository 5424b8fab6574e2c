"""Model inputs: feature layout, cached training sets and distributed vector aggregation."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from lapsewatch.columns import KEY_COLUMNS, TARGET_COL
from lapsewatch.session import add_package_to_worker_path

# Fitting takes many passes, so partitions must amortise task overhead yet still fit in memory.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 250_000
PREFERRED_NUM_PARTITIONS = 8

# Maximum number of partial sums that a single task merges.
MERGE_FAN_IN = 64


@dataclass(frozen=True)
class InputShape:
    """Feature vector layout: numeric features, then each categorical feature's one-hot slots."""

    numbers: int
    slot_counts: tuple[int, ...] = ()

    @property
    def width(self) -> int:
        return self.numbers + sum(self.slot_counts)

    @property
    def slot_offsets(self) -> list[int]:
        """The index of each categorical feature's first slot in the feature vector."""
        return list(accumulate(self.slot_counts, initial=self.numbers))[:-1]

    def with_vector(self, encoded: DataFrame) -> DataFrame:
        """Add ``features``, the inputs as a Spark ML vector with sparse one-hot encoding."""
        input_exprs = [
            array_to_vector(col("numeric_values")).alias(
                "numbers_vector", metadata={"ml_attr": {"num_attrs": self.numbers}}
            )
        ]
        slot_cols = [f"slot_{index}" for index in range(len(self.slot_counts))]
        for index, count in enumerate(self.slot_counts):
            # Unseen categories map to the last index, which the encoder turns into all zeros.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
            slot_id = pmod(col("slot_ids")[index], lit(count + 1))
            input_exprs.append(slot_id.alias(slot_cols[index], metadata=metadata))
        df = encoded.select("*", *input_exprs)
        one_hot_cols = [f"{name}_vector" for name in slot_cols]
        if slot_cols:
            df = (
                OneHotEncoder(inputCols=slot_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        vector_cols = (
            ["numbers_vector", *one_hot_cols] if self.numbers else one_hot_cols
        )
        df = VectorAssembler(inputCols=vector_cols, outputCol="features").transform(df)
        return df.drop("numbers_vector", *slot_cols, *one_hot_cols)


@dataclass(frozen=True)
class TrainingSet:
    """Training data derived from ``encoded``, held as ``rows`` in at most ``tasks`` partitions.

    ``rows`` has ``numeric_values``, ``slot_ids``, a 0/1 ``label`` and ``draw``, a hash of the key.
    """

    rows: DataFrame
    shape: InputShape
    size: int
    positives: int
    tasks: int
    encoded: DataFrame

    def in_place(self) -> "TrainingSet":
        """Return a copy that reads directly from ``encoded``, without shuffling or caching."""
        return replace(
            self,
            rows=_with_row_hash(_select_training_columns(self.encoded)).coalesce(
                self.tasks
            ),
        )

    def vectors_by_key(self) -> DataFrame:
        """Return ``label`` and ``features`` for Spark ML, deterministically partitioned by key.

        Vectors are assembled once, before the shuffle, and later scans reuse the shuffle files.
        This leaves the cache free for the learner's own copy of the data.
        """
        vectors_df = self.shape.with_vector(
            _select_training_columns(self.encoded)
        ).select(*KEY_COLUMNS, "label", "features")
        return _repartition_by_key(vectors_df, self.tasks).drop(*KEY_COLUMNS)


@contextmanager
def cached_training_set(
    encoded: DataFrame, shape: InputShape, unencoded: DataFrame | None = None
) -> Iterator[TrainingSet]:
    """Cache ``encoded``, which should be read from storage, while models are fitted.

    Partitioning and order depend only on the row count and keys, so a given seed samples the same
    rows on any cluster, even if a partition is recomputed after executor loss.

    If given, ``unencoded`` (the same rows before encoding) is counted instead, which avoids
    broadcasting the category vocabulary.
    """
    df_to_count = encoded if unencoded is None else unencoded
    num_rows, num_positives = df_to_count.selectExpr(
        "count(*)", f"coalesce(sum({TARGET_COL}), 0)"
    ).first()
    preferred_partitions = min(PREFERRED_NUM_PARTITIONS, num_rows // MIN_ROWS_PER_TASK)
    num_partitions = max(
        math.ceil(num_rows / MAX_ROWS_PER_TASK), preferred_partitions, 1
    )
    cached_df = _with_row_hash(
        _repartition_by_key(_select_training_columns(encoded), num_partitions)
    ).persist()
    try:
        yield TrainingSet(
            cached_df, shape, num_rows, num_positives, num_partitions, encoded
        )
    finally:
        cached_df.unpersist()


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """View an Arrow array of equal-length lists as a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def sum_over_batches(
    rows: DataFrame,
    tasks: int,
    length: int,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    finalize_fn: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Sum ``batch_fn`` over all Arrow batches in one pass; each task emits one ``length`` vector.

    Executors tree-aggregate the partial sums in a fixed order, so the driver collects one vector
    however many tasks ran. If given, ``finalize_fn`` is applied to the total in the last task and
    its result is returned instead.
    """
    add_package_to_worker_path(rows.sparkSession)

    def sum_to_batch(vectors: Iterator[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"sums": [sum(vectors, np.zeros(length)).tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield sum_to_batch(map(batch_fn, batches))

    def deserialize_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(value.as_buffer())
            for batch in batches
            for value in batch["sums"]
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield sum_to_batch(deserialize_sums(batches))

    def finalize_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(deserialize_sums(batches), np.zeros(length))
        yield pa.record_batch({"sums": [finalize_fn(total).tobytes()]})

    partial_sums = rows.mapInArrow(sum_partition, "sums binary")
    while tasks > 1:
        tasks = math.ceil(tasks / MERGE_FAN_IN)
        indexed_df = partial_sums.withColumn("task", spark_partition_id())
        repartitioned_df = indexed_df.repartitionById(tasks, col("task") % tasks)
        partial_sums = repartitioned_df.sortWithinPartitions("task").mapInArrow(
            merge_sums, "sums binary"
        )
    if finalize_fn:
        (result,) = (
            partial_sums.coalesce(1).mapInArrow(finalize_sums, "sums binary").collect()
        )
        return np.frombuffer(result.sums)
    return sum(
        (np.frombuffer(row.sums) for row in partial_sums.collect()), np.zeros(length)
    )


def _select_training_columns(encoded: DataFrame) -> DataFrame:
    return encoded.selectExpr(
        *KEY_COLUMNS, "numeric_values", "slot_ids", f"{TARGET_COL} AS label"
    )


def _repartition_by_key(rows: DataFrame, tasks: int) -> DataFrame:
    return rows.repartition(tasks, *KEY_COLUMNS).sortWithinPartitions(*KEY_COLUMNS)


def _with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("draw", xxhash64(*KEY_COLUMNS)).drop(*KEY_COLUMNS)
