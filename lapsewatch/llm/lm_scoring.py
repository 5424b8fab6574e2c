"""Score documents with a hierarchical Pitman-Yor bigram model trained on the corpus itself.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the words
that follow it. Each table adds one customer to a parent restaurant shared by all contexts, whose
base distribution is uniform over the vocabulary plus one unknown word. A *cell* is a bigram: one
word (``dish``) in one context.

The model has an entry for every word and cell, so it is never collected to the driver. *Shards* of
documents send pre-aggregated counts to *cell buckets*, so a frequent bigram costs one record per
sender. *Word buckets* hold the per-word totals. Each Gibbs sweep resamples the table counts of the
cells given the word totals, then those of the parent given the cells. As is usual in parallel
samplers, the parent probabilities are held fixed while the cells are resampled. Finally, each
cell's probability is averaged over the sweeps after burn-in and sent back to the shards.

When there are many buckets, cell and word records pass through relays (see ``routing``) that
combine records with the same key from multiple senders. Responses take the reverse route.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from lapsewatch.llm.corpus import select_keyed_texts, sample_by_key, size_in_bytes
from lapsewatch.llm.mail import (
    Inbox,
    Message,
    shuffle_messages,
    make_message,
    process_messages,
    sum_messages_at,
)
from lapsewatch.llm.parcels import pack, bucket_slices, unpack
from lapsewatch.llm.routing import MAX_DIRECT_BUCKETS, Routing
from lapsewatch.llm.seating import PitmanYor
from lapsewatch.llm.texts import (
    BATCH_BYTES,
    Words,
    sizes_to_offsets,
    hash_strings,
    mix64,
    offsets_to_segment_ids,
)
from lapsewatch.session import add_package_to_worker_path

# Words that are frequent in a sample get small IDs, which compress well; the rest use their hash.
_SAMPLE_BYTES = 64 << 20
_MAX_FREQUENT_WORDS = 1 << 19
_HASHED_ID_FLAG = np.uint64(1 << 63)

# The end-of-document token, which also serves as the context of a document's first word.
_BOUNDARY_ID = np.uint64(0)

# The word of rank r accounts for at most 1 / r of all tokens, so words ranked beyond this multiple
# of the bucket count cause little skew.
_FREQUENT_WORDS_PER_BUCKET = 4

# Each task processes this many cell buckets sequentially, plus one word bucket.
_BUCKETS_PER_TASK = 4
_MIN_TASKS = 6

_DOCUMENTS_PER_SHARD = 1 << 16
_TOTALS_ADDRESS = -1

_TOKEN_DTYPE = np.dtype([("document", "<u2"), ("opens_cell", "?")])
_CELL_DTYPE = np.dtype([("dish", "<u8"), ("context", "<u8"), ("count", "<i8")])
_WORD_COUNTS_DTYPE = np.dtype(
    [("word", "<u8"), ("count", "<i8"), ("serving", "<i8"), ("hosted", "<i8")]
)
_SAMPLER_WEIGHTS_DTYPE = np.dtype([("appetite", "<f4"), ("weight", "<f4")])
_STATE_DTYPE = np.dtype([("count", "<i8"), ("hosted", "<i8"), ("weight", "<f4")])
_PREDICTION_DTYPE = np.dtype([("count", "<i8"), ("log10", "<f4")])
_TABLE_COUNT_DTYPE = np.dtype("<i8")

_RESULT_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


@dataclass(frozen=True)
class LanguageModel:
    """Model and sampler settings. Each shard or bucket covers about ``bucket_bytes`` of text.

    Scores depend only on these settings and the documents, not on partitioning or the cluster.
    ``max_direct`` only controls how records are routed to buckets and does not affect scores.
    """

    contexts: PitmanYor = PitmanYor(discount=0.85, strength=30.0)
    parent: PitmanYor = PitmanYor(discount=0.7, strength=30.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 42
    bucket_bytes: int = 8 << 20
    max_direct: int = MAX_DIRECT_BUCKETS


def score_documents(
    docs: DataFrame, held_out: Column, model: LanguageModel = LanguageModel()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Each text is tokenized into words (ASCII-lowercased and identified by 64-bit hashes) plus an end
    token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    the corpus-wide ``train_tokens``, the log10 probability ``score``, its ``perplexity``, and a
    baseline ``base_score`` from a unigram model with add-one smoothing.

    A null or empty text has only the end token. Every row is counted and scored, including
    duplicates and rows with a null ID. A null ``held_out`` is treated as true. With no training
    data, every token maps to the unknown word and has probability one. Other columns are ignored.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    texts = select_keyed_texts(docs, coalesce(held_out, lit(True)).alias("held_out"))
    corpus_bytes = size_in_bytes(docs)
    job = _ScoringJob(
        model,
        n_tasks=max(
            corpus_bytes // model.bucket_bytes // _BUCKETS_PER_TASK, _MIN_TASKS
        ),
    )
    frequent_words_bc = spark.sparkContext.broadcast(
        _find_frequent_words(texts, _SAMPLE_BYTES / max(corpus_bytes, 1))
    )
    # Sort deterministically so that a retried task produces the same shards.
    sorted_df = texts.sortWithinPartitions("doc_id", "row_key", "held_out").select(
        "doc_id", "held_out", col("text").cast("binary")
    )
    send_cells = partial(
        job.send_cells, frequent_words_bc, sorted_df.rdd.getNumPartitions()
    )
    shards = shuffle_messages(
        sorted_df.rdd.mapPartitionsWithIndex(send_cells), job.n_tasks
    )
    scores_df = spark.createDataFrame(
        job.run(shards), _RESULT_SCHEMA, verifySchema=False
    )
    return scores_df.withColumn("perplexity", expr("power(10, -score / n_tokens)"))


class _Totals(NamedTuple):
    """Training token count, vocabulary size, and the parent's customer and table counts."""

    tokens: int = 0
    words: int = 0
    customers: int = 0
    tables: int = 0


class _Sweep(NamedTuple):
    cells: RDD
    words: RDD
    pulls: RDD
    totals: _Totals


class _MergedRecords(NamedTuple):
    """Maps input record ``i``, across all senders, to the merged record at ``numbers[i]``."""

    senders: list
    bounds: np.ndarray
    numbers: np.ndarray

    def answer(self, values: np.ndarray) -> Iterator[tuple]:
        """Pair each sender with the packed values for its records, in their original order."""
        indices_by_sender = np.split(self.numbers, self.bounds[1:-1])
        return zip(
            self.senders, (pack(values[indices]) for indices in indices_by_sender)
        )


class _Cells(NamedTuple):
    """The cells of one bucket. ``dish`` and ``context`` are indices into ``words``."""

    words: np.ndarray
    dish: np.ndarray
    context: np.ndarray
    count: np.ndarray

    def tally(self, tables: np.ndarray) -> np.ndarray:
        """Sum each word's tokens and its tables as dish (``serving``) and context (``hosted``)."""
        word_counts = np.empty(len(self.words), _WORD_COUNTS_DTYPE)
        word_counts["word"] = self.words
        word_counts["count"] = np.bincount(self.dish, self.count, len(word_counts))
        word_counts["serving"] = np.bincount(self.dish, tables, len(word_counts))
        word_counts["hosted"] = np.bincount(self.context, tables, len(word_counts))
        return word_counts


@dataclass(frozen=True)
class _ShuffleRoute:
    """Routes cell or word records to their buckets, and responses back to the senders.

    ``pool`` is the combiner: it aggregates a relay's records by key and assigns each a bucket.
    """

    routing: Routing
    n_tasks: int
    pool: Callable[[list[tuple]], tuple[np.ndarray, np.ndarray, _MergedRecords]]

    def send(
        self, kind: str, sender: int, records: np.ndarray, buckets: np.ndarray
    ) -> Iterator[Message]:
        """Send records, which must be sorted by bucket. Responses arrive in the same order."""
        for first_hop, rows in bucket_slices(self.routing.first_stops(buckets, sender)):
            yield make_message(first_hop, kind, sender, pack(records[rows]))

    def forward(self, kind: str, requests: RDD) -> RDD:
        """Forward records of the given kind from their first hop to their buckets."""
        if self.routing.is_direct:
            return requests

        def relay_requests(relay: int, inbox: Inbox) -> Iterator[Message]:
            records, buckets, _ = self._by_bucket(inbox[kind])
            for bucket, rows in bucket_slices(buckets):
                yield make_message(bucket, kind, relay, pack(records[rows]))

        return shuffle_messages(
            process_messages(relay_requests, [kind], [requests]), self.n_tasks
        )

    def back(
        self,
        kind: str,
        requests: RDD,
        response_kind: str,
        responses: RDD,
        dtype: np.dtype,
    ) -> RDD:
        """Route the buckets' ``responses`` back to the senders of ``requests``."""
        if self.routing.is_direct:
            return responses

        def relay_responses(relay: int, inbox: Inbox) -> Iterator[Message]:
            records, _, mapping = self._by_bucket(inbox[kind])
            values = _unpack_messages(inbox[response_kind], dtype)[2].reshape(
                len(records), -1
            )
            for sender, response in mapping.answer(values):
                yield make_message(sender, response_kind, relay, response)

        return shuffle_messages(
            process_messages(
                relay_responses, [kind, response_kind], [requests, responses]
            ),
            self.n_tasks,
        )

    def _by_bucket(
        self, messages: list[tuple]
    ) -> tuple[np.ndarray, np.ndarray, _MergedRecords]:
        records, buckets, mapping = self.pool(messages)
        order = np.argsort(buckets, kind="stable")
        sorted_mapping = mapping._replace(numbers=np.argsort(order)[mapping.numbers])
        return records[order], buckets[order], sorted_mapping


@dataclass(frozen=True)
class _ScoringJob:
    """The steps of the scoring job, defined in execution order."""

    model: LanguageModel
    n_tasks: int

    @property
    def n_buckets(self) -> int:
        return self.n_tasks * _BUCKETS_PER_TASK

    @property
    def to_cells(self) -> _ShuffleRoute:
        routing = Routing(self.n_buckets, self.model.max_direct)
        return _ShuffleRoute(routing, self.n_tasks, self._pooled_cells)

    @property
    def to_words(self) -> _ShuffleRoute:
        routing = Routing(self.n_tasks, self.model.max_direct)
        return _ShuffleRoute(routing, self.n_tasks, self._pooled_words)

    def run(self, shards: RDD) -> RDD:
        """Run the Gibbs sampler on the shards' counts and return one row per document."""

        def run_step(step: Callable, kinds: list[str], *rdds: RDD) -> RDD:
            return shuffle_messages(process_messages(step, kinds, rdds), self.n_tasks)

        cells = self.to_cells.forward("cells", shards)
        cell_counts = cell_samples = run_step(self.count_cells, ["cells"], cells)
        word_counts = self.to_words.forward("census", cell_counts)
        totals, sweeps = _Totals(), []
        for sweep in range(1 + self.model.burn_in + self.model.samples):
            if sweep:
                step = partial(self.seat_cells, sweep, totals)
                cell_samples = run_step(
                    step, ["repeated", "pulls"], cell_counts, sweeps[-1].pulls
                )
            kind, step = f"tallies {sweep}", partial(self.seat_parent, sweep, totals)
            word_samples = run_step(
                step,
                ["census", kind],
                *{word_counts, self.to_words.forward(kind, cell_samples)},
            )
            totals = _Totals(*sum_messages_at(_TOTALS_ADDRESS, word_samples))
            sampler_weights = self.to_words.back(
                kind, cell_samples, "pulls", word_samples, _SAMPLER_WEIGHTS_DTYPE
            )
            sweeps.append(_Sweep(cell_samples, word_samples, sampler_weights, totals))

        cell_rdds, word_rdds, _, all_totals = zip(*sweeps[-self.model.samples :])
        word_states = run_step(
            self.describe_words, ["census", "state"], word_counts, *word_rdds
        )
        word_states = self.to_words.back(
            "census", cell_counts, "states", word_states, _STATE_DTYPE
        )
        step = partial(self.predict, all_totals)
        predictions = run_step(
            step, ["cells", "states", "seating"], cells, word_states, *cell_rdds
        )
        predictions = self.to_cells.back(
            "cells", shards, "predictions", predictions, _PREDICTION_DTYPE
        )
        return process_messages(
            partial(_sum_predictions, totals),
            ["shard", "predictions"],
            [shards, predictions],
        )

    def send_cells(
        self,
        frequent_words_bc: Broadcast,
        n_partitions: int,
        partition_id: int,
        rows: Iterable,
    ) -> Iterator[Message]:
        """Split a partition into shards and send their cells. Shard IDs double as addresses."""
        frequent_words = pd.Index(frequent_words_bc.value)
        for shard_idx, documents in enumerate(
            _split_into_shards(rows, self.model.bucket_bytes)
        ):
            yield from self.send_shard(
                shard_idx * n_partitions + partition_id, documents, frequent_words
            )

    def send_shard(
        self, shard_id: int, documents: list, frequent_words: pd.Index
    ) -> Iterator[Message]:
        """Send a shard's distinct cells to their buckets and save the cell-to-document mapping."""
        doc_ids, held_out, texts = zip(*documents)
        words, tokens, offsets = _tokenize(
            pa.array(texts, pa.large_binary()), frequent_words
        )
        contexts = np.roll(tokens, 1)
        cell_keys = tokens * len(words) + contexts
        buckets = self._cell_buckets(words, tokens, contexts)
        order = np.argsort(cell_keys)
        order = order[np.argsort(buckets[order], kind="stable")]
        token_records = np.empty(len(order), _TOKEN_DTYPE)
        token_records["document"] = offsets_to_segment_ids(offsets)[order]
        token_records["opens_cell"] = np.diff(cell_keys[order], prepend=-1) != 0
        cell_starts = np.flatnonzero(token_records["opens_cell"])
        dish, context = np.divmod(cell_keys[order[cell_starts]], len(words))
        counts = np.add.reduceat(
            ~np.array(held_out)[token_records["document"]], cell_starts, dtype=np.int64
        )
        cells = _build_cell_records(words[dish], words[context], counts)
        yield make_message(
            shard_id, "shard", shard_id, (doc_ids, held_out, pack(token_records))
        )
        yield from self.to_cells.send(
            "cells", shard_id, cells, buckets[order[cell_starts]]
        )

    def count_cells(self, bucket: int, inbox: Inbox) -> Iterator[Message]:
        """Emit word counts once and initialize the chain. Singleton cells always have one table."""
        cells, _ = self._merged_cells(inbox["cells"])
        yield from self._to_word_buckets(
            "census", bucket, cells.tally(cells.count == 1)
        )
        dish, context, count = (column[cells.count > 1] for column in cells[1:])
        if len(count):
            repeated_cells = pack(
                _build_cell_records(cells.words[dish], cells.words[context], count)
            )
            yield make_message(bucket, "repeated", bucket, repeated_cells)
            cells, _ = self._merged_cells([(bucket, repeated_cells)])
            tables = np.round(cells.count**self.model.contexts.discount)
            yield from self._to_word_buckets("tallies 0", bucket, cells.tally(tables))

    def seat_parent(
        self, sweep: int, prev_totals: _Totals, bucket: int, inbox: Inbox
    ) -> Iterator[Message]:
        """Resample the parent's table counts and send per-word sampler weights to cell buckets."""
        words, _ = _merge_word_counts(inbox["census"])
        senders, offsets, partial_counts = _unpack_messages(
            inbox[f"tallies {sweep}"], _WORD_COUNTS_DTYPE
        )
        mapping = _MergedRecords(
            senders,
            offsets,
            pd.Index(words["word"]).get_indexer(partial_counts["word"]),
        )
        for column in ("serving", "hosted"):
            np.add.at(words[column], mapping.numbers, partial_counts[column])
        parent = self.model.parent
        rng = self._random(sweep, 1, bucket)
        # The parent is shared, so every bucket draws its auxiliary variable with the same seed.
        parent_aux = (
            parent.draw_appetite(prev_totals.tables, self._random(sweep, 0, 0))
            if sweep
            else 0
        )
        rates = np.full(len(words), parent_aux / (prev_totals.words + 1))
        tables = parent.draw_tables(words["serving"], rates, rng)
        state = np.empty(len(words), _STATE_DTYPE)
        sampler_weights = np.empty(len(words), _SAMPLER_WEIGHTS_DTYPE)
        state["count"], state["hosted"] = words["count"], words["hosted"]
        state["weight"] = sampler_weights["weight"] = (
            words["serving"] - parent.discount * tables
        )
        sampler_weights["appetite"] = self.model.contexts.draw_appetite(
            words["hosted"], rng
        )
        columns = (words["count"], words["count"] > 0, words["serving"], tables)
        yield make_message(_TOTALS_ADDRESS, "totals", bucket, np.sum(columns, axis=1))
        yield make_message(bucket, "state", sweep, pack(state))
        for sender, response in mapping.answer(sampler_weights):
            yield make_message(sender, "pulls", bucket, response)

    def seat_cells(
        self, sweep: int, prev_totals: _Totals, bucket: int, inbox: Inbox
    ) -> Iterator[Message]:
        """Resample the table counts of cells that occur more than once."""
        cells, mapping = self._merged_cells(inbox["repeated"])
        *_, sampler_weights = _unpack_messages(inbox["pulls"], _SAMPLER_WEIGHTS_DTYPE)
        rates = (
            sampler_weights["appetite"][cells.context]
            * self._in_parent(sampler_weights, prev_totals)[cells.dish]
        )
        tables = self.model.contexts.draw_tables(
            cells.count, rates, self._random(sweep, 2, bucket)
        )
        yield make_message(bucket, "seating", sweep, pack(tables[mapping.numbers]))
        yield from self._to_word_buckets(
            f"tallies {sweep}", bucket, cells.tally(tables)
        )

    def describe_words(self, bucket: int, inbox: Inbox) -> Iterator[Message]:
        """Send every cell bucket the sampled states of its words."""
        _, mapping = _merge_word_counts(inbox["census"])
        states = np.column_stack(
            [unpack(state, _STATE_DTYPE) for _, state in inbox["state"]]
        )
        for sender, response in mapping.answer(states):
            yield make_message(sender, "states", bucket, response)

    def predict(
        self, totals: Iterable[_Totals], bucket: int, inbox: Inbox
    ) -> Iterator[Message]:
        """Average each cell's predictive probability over the samples and send it to the shards."""
        cells, mapping = self._merged_cells(inbox["cells"])
        states = (
            _unpack_messages(inbox["states"], _STATE_DTYPE)[2]
            .reshape(len(cells.words), -1)
            .T
        )
        context_prior = self.model.contexts
        weights = np.zeros(len(cells.count))
        tables = np.minimum(cells.count, 1)
        for sample_idx, (state, sample_totals) in enumerate(zip(states, totals)):
            if inbox["seating"]:
                tables[cells.count > 1] = unpack(
                    inbox["seating"][sample_idx][1], _TABLE_COUNT_DTYPE
                )
            backoff_weight = context_prior.new_table_weight(state["hosted"])[
                cells.context
            ]
            weights += cells.count - context_prior.discount * tables
            weights += (
                backoff_weight * self._in_parent(state, sample_totals)[cells.dish]
            )
        # Each token is the context of exactly one other, so context counts equal token counts.
        counts = states[0]["count"]
        predictions = np.empty(len(weights), _PREDICTION_DTYPE)
        predictions["count"] = counts[cells.dish]
        predictions["log10"] = np.log10(
            weights / len(states) / (context_prior.strength + counts)[cells.context]
        )
        for shard_id, response in mapping.answer(predictions):
            yield make_message(shard_id, "predictions", bucket, response)

    def _in_parent(self, words: np.ndarray, totals: _Totals) -> np.ndarray:
        """Return each word's predictive probability under the parent distribution."""
        parent = self.model.parent
        backoff_weight = parent.new_table_weight(totals.tables) / (totals.words + 1)
        return (words["weight"].astype(float) + backoff_weight) / (
            parent.strength + totals.customers
        )

    def _merged_cells(self, messages: list[tuple]) -> tuple[_Cells, _MergedRecords]:
        """Sum counts by cell. Words are sorted by word bucket to match the order of responses."""
        senders, offsets, records = _unpack_messages(messages, _CELL_DTYPE)
        codes, words = pd.factorize(
            np.concatenate([records["dish"], records["context"]])
        )
        order = np.lexsort((words, self._word_buckets(words)))
        dish, context = np.argsort(order)[codes].reshape(2, -1)
        cell_keys, cell_idx = np.unique(
            dish * len(words) + context, return_inverse=True
        )
        counts = np.bincount(cell_idx, records["count"]).astype(np.int64)
        cells = _Cells(words[order], *np.divmod(cell_keys, len(words)), counts)
        return cells, _MergedRecords(senders, offsets, cell_idx)

    def _pooled_cells(
        self, messages: list[tuple]
    ) -> tuple[np.ndarray, np.ndarray, _MergedRecords]:
        (words, dish, context, count), mapping = self._merged_cells(messages)
        sorted_words, word_idx = np.unique(words, return_inverse=True)
        buckets = self._cell_buckets(sorted_words, word_idx[dish], word_idx[context])
        return _build_cell_records(words[dish], words[context], count), buckets, mapping

    def _pooled_words(
        self, messages: list[tuple]
    ) -> tuple[np.ndarray, np.ndarray, _MergedRecords]:
        words, mapping = _merge_word_counts(messages)
        return words, self._word_buckets(words["word"]), mapping

    def _cell_buckets(
        self, words: np.ndarray, dish: np.ndarray, context: np.ndarray
    ) -> np.ndarray:
        """Assign cells to buckets, co-locating those of a rare word to limit words per bucket.

        Cells are hashed by their rarer word, or by both if even that one would cause skew.
        """
        dish_hash, context_hash = (
            mix64(words + salt) % self.n_buckets for salt in range(2)
        )
        rarer_word = np.maximum(dish, context)
        buckets = dish_hash.astype(np.min_scalar_type(self.n_buckets))[rarer_word]
        is_frequent = (
            np.minimum(words, _MAX_FREQUENT_WORDS)
            < _FREQUENT_WORDS_PER_BUCKET * self.n_buckets
        )
        hot_cells = np.flatnonzero(is_frequent[rarer_word])
        buckets[hot_cells] = (
            dish_hash[dish[hot_cells]] + context_hash[context[hot_cells]]
        ) % self.n_buckets
        return buckets

    def _word_buckets(self, words: np.ndarray) -> np.ndarray:
        return mix64(mix64(words)) % self.n_tasks

    def _to_word_buckets(
        self, kind: str, sender: int, word_counts: np.ndarray
    ) -> Iterator[Message]:
        return self.to_words.send(
            kind, sender, word_counts, self._word_buckets(word_counts["word"])
        )

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, *stream_key])


def _sum_predictions(totals: _Totals, _: int, inbox: Inbox) -> Iterator[tuple]:
    """Sum a shard's token-level predictions by document."""
    [(_, (doc_ids, held_out, packed_tokens))] = inbox["shard"]
    tokens, (*_, cells) = unpack(packed_tokens, _TOKEN_DTYPE), _unpack_messages(
        inbox["predictions"], _PREDICTION_DTYPE
    )
    cell_idx = np.cumsum(tokens["opens_cell"]) - 1
    doc_idx = tokens["document"].astype(np.int64)
    unigram_log_probs = np.log10(
        (cells["count"] + 1) / (totals.tokens + totals.words + 1)
    )
    n_known, base_score, score = (
        np.bincount(doc_idx, values[cell_idx])
        for values in (cells["count"] > 0, unigram_log_probs, cells["log10"])
    )
    counts = [
        np.bincount(doc_idx),
        n_known.astype(int),
        np.full(len(score), totals.tokens),
    ]
    return zip(
        doc_ids, held_out, *(column.tolist() for column in (*counts, base_score, score))
    )


def _find_frequent_words(texts: DataFrame, fraction: float) -> np.ndarray:
    """Return the hashes of the top words in a bounded sample, by descending frequency."""

    def count_words(rows: Iterable) -> Iterator[pd.Series]:
        for shard in _split_into_shards(rows, BATCH_BYTES):
            words = Words.of(pa.array([text for (text,) in shard]), fold_case=True)
            yield pd.Series(words.hashes()).value_counts(sort=False).sort_index()

    partial_counts = (
        sample_by_key(texts, fraction).select("text").rdd.mapPartitions(count_words)
    )
    add_counts = partial(pd.Series.add, fill_value=0)
    counts = partial_counts.treeAggregate(
        pd.Series(index=np.empty(0, np.uint64), dtype=int), add_counts, add_counts, 3
    )
    return counts.index.to_numpy()[
        np.lexsort((counts.index, -counts))[:_MAX_FREQUENT_WORDS]
    ]


def _split_into_shards(rows: Iterable, max_bytes: int) -> Iterator[list]:
    shard, shard_bytes = [], 0
    for row in rows:
        shard.append(row)
        shard_bytes += len(row[-1])
        if shard_bytes >= max_bytes or len(shard) == _DOCUMENTS_PER_SHARD:
            yield shard
            shard, shard_bytes = [], 0
    if shard:
        yield shard


def _tokenize(
    texts: pa.Array, frequent_words: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted word IDs, the tokens as indices into them, and each text's offset."""
    tokenized = Words.of(texts, fold_case=True)
    vocabulary, tokens = tokenized.distinct()
    hashes = hash_strings(vocabulary.to_numpy(zero_copy_only=False))
    ranks = (frequent_words.get_indexer(hashes) + 1).astype(np.uint64)
    word_ids = np.append(
        np.where(ranks > 0, ranks, hashes | _HASHED_ID_FLAG), _BOUNDARY_ID
    )
    words, word_idx = np.unique(word_ids, return_inverse=True)
    tokens_with_eos = np.insert(word_idx[tokens], tokenized.bounds[1:], word_idx[-1])
    return words, tokens_with_eos, tokenized.bounds + np.arange(len(tokenized.bounds))


def _build_cell_records(
    dish: np.ndarray, context: np.ndarray, count: np.ndarray
) -> np.ndarray:
    cells = np.empty(len(count), _CELL_DTYPE)
    cells["dish"], cells["context"], cells["count"] = dish, context, count
    return cells


def _unpack_messages(
    messages: list[tuple], dtype: np.dtype
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the senders, the offset of each sender's records, and the concatenated records."""
    parts = [unpack(payload, dtype) for _, payload in messages]
    records = np.frombuffer(b"".join(parts), dtype)
    return (
        [sender for sender, _ in messages],
        sizes_to_offsets([len(part) for part in parts]),
        records,
    )


def _merge_word_counts(messages: list[tuple]) -> tuple[np.ndarray, _MergedRecords]:
    """Sum the partial counts from the cell buckets by word, sorted by word ID."""
    senders, offsets, records = _unpack_messages(messages, _WORD_COUNTS_DTYPE)
    codes, unique_words = pd.factorize(records["word"], sort=True)
    words = np.empty(len(unique_words), _WORD_COUNTS_DTYPE)
    words["word"] = unique_words
    for column in ("count", "serving", "hosted"):
        words[column] = np.bincount(codes, records[column])
    return words, _MergedRecords(senders, offsets, codes)
