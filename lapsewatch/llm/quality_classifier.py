"""Text quality classifier based on learned subword embeddings.

Each text is represented by the mean embedding of its hashed words, word bigrams and character
n-grams. A softmax layer maps that mean to probabilities for the classes bad and good. Training runs
stochastic gradient descent (SGD) on a fixed number of shards in parallel and averages their weights
after each epoch. The model has a fixed size and depends only on the examples and the training
config, not on the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from lapsewatch.columns import require_columns
from lapsewatch.llm.corpus import select_keyed_texts, sanitize_text
from lapsewatch.llm.subwords import SubwordFeatures
from lapsewatch.llm.texts import make_text_udf, text_slices
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.session import materialize, add_package_to_worker_path


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Up to ``max_examples`` labelled documents are sampled by id hash and used without truncation.
    On small datasets, each shard repeats its examples to run about ``min_steps`` steps per epoch.
    """

    max_examples: int = 20_000
    slots: int = 1 << 18
    dimensions: int = 8
    shards: int = 4
    epochs: int = 4
    min_steps: int = 1000
    learning_rate: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """One embedding per feature hash slot, plus softmax weights for the classes bad and good."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is good. Null is scored as an empty string."""
        # Mean pooling commutes with the output layer, so broadcast only one log-odds per slot.
        log_odds_bc = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            log_odds = SubwordFeatures.of(texts, len(log_odds_bc.value)).means(
                log_odds_bc.value
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)), pa.float64())

        return make_text_udf(spark, predict_proba, "double")(sanitize_text(text))

    def learn(
        self, slots: np.ndarray, weights: np.ndarray, label: float, lr: float
    ) -> None:
        """Apply one in-place SGD step on the cross-entropy loss of a single example.

        The embedding update is normalized so that the mean embedding moves by the same amount
        regardless of text length.
        """
        vectors = self.embeddings.take(slots, axis=0)
        hidden = weights @ vectors
        logits = self.output @ hidden
        probabilities = np.exp(logits - np.logaddexp(*logits))
        error = np.float32(lr) * (probabilities - np.float32([1 - label, label]))
        self.embeddings[slots] = vectors - np.outer(
            weights / (weights @ weights), error @ self.output
        )
        self.output[:] -= np.outer(error, hidden)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on the texts in ``docs`` using ``labels`` (``doc_id``, ``quality``).

    Labels other than 0 or 1, and labels with no matching document, are ignored. Duplicate ids are
    merged into one example with the mean label and the first text in sort order. If there are no
    examples, the model scores every text 0.5.
    """
    examples = materialize(_sample_examples(docs, labels, config))
    n_repeats = -(-config.min_steps * config.shards // max(examples.count(), 1))
    rng = np.random.default_rng(config.seed)
    direction = rng.choice([-1, 1], config.dimensions) / np.sqrt(config.dimensions)
    model = QualityModel(
        np.zeros((config.slots, config.dimensions), np.float32),
        np.float32([-direction, direction]),
    )
    for epoch in range(config.epochs):
        lr = config.learning_rate * (1 - epoch / config.epochs)
        model = _train_epoch(model, examples, lr, n_repeats)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed only from each row's full ``text``.

    An existing ``score`` column is overwritten; all other columns are preserved.
    """
    return docs.withColumn("score", model.score(docs.sparkSession, docs["text"]))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, docs["text"]) >= min_score)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts into one partition per shard, in a deterministic random order."""
    require_columns(labels, ["doc_id", "quality"], "the labels")
    texts = select_keyed_texts(docs)
    id_hash = xxhash64("doc_id", lit(config.seed))
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "double(quality) AS good")
        .filter("good IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("good").alias("good"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash, "doc_id")
        .limit(config.max_examples)
    )
    return (
        texts.join(broadcast_if_small(materialize(sampled_labels)), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("text").alias("text"))
        .repartitionById(config.shards, pmod(id_hash, lit(config.shards)).cast("int"))
        .sortWithinPartitions(id_hash, "doc_id")
    )


def _train_epoch(
    model: QualityModel, examples: DataFrame, lr: float, n_repeats: int
) -> QualityModel:
    """Run one epoch of SGD on each shard, starting from ``model``, and average the weights."""
    spark = examples.sparkSession
    add_package_to_worker_path(spark)
    weights_bc = spark.sparkContext.broadcast(
        np.vstack([model.output, model.embeddings])
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_examples = weights_bc.value.copy(), 0
        local_model = QualityModel(weights[2:], weights[:2])
        for batch in batches:
            n_examples += len(batch)
            for (slots, slot_weights), label in _iter_training_examples(
                batch, len(local_model.embeddings), n_repeats
            ):
                local_model.learn(slots, slot_weights, label, lr)
        if n_examples:
            yield pa.record_batch(
                {"seen": [n_examples], "weights": [weights.tobytes()]}
            )

    shard_weights = examples.mapInArrow(train_shard, "seen long, weights binary")
    averaged = (
        shard_weights.repartition(1)
        .mapInArrow(_average_weights, "weights binary")
        .toArrow()["weights"]
    )
    weights_bc.destroy()
    if not len(averaged):
        return model
    weights = np.frombuffer(averaged[0].as_buffer(), np.float32).reshape(
        -1, model.output.shape[1]
    )
    return QualityModel(weights[2:], weights[:2])


def _average_weights(ends: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the shards' end-of-epoch weights, weighted by each shard's example count."""
    total, n_examples = 0, 0
    for batch in ends:
        for shard_size, weights in zip(batch["seen"].to_pylist(), batch["weights"]):
            total = total + shard_size * np.frombuffer(
                weights.as_buffer(), np.float32
            ).astype(float)
            n_examples += shard_size
    if n_examples:
        yield pa.record_batch(
            {"weights": [(total / n_examples).astype(np.float32).tobytes()]}
        )


def _iter_training_examples(
    batch: pa.RecordBatch, n_slots: int, n_repeats: int
) -> Iterator[tuple[tuple, float]]:
    """Yield each example's bag of features and label, making ``n_repeats`` passes over a batch."""
    for _ in range(n_repeats):
        for row_slice in text_slices(batch["text"]):
            features = SubwordFeatures.of(batch["text"][row_slice], n_slots)
            yield from zip(features.bags(), batch["good"][row_slice].to_pylist())
