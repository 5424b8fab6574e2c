"""Message passing for exchanging arrays between the buckets of an iterative job.

Messages are RDD records of ``(address, (kind, sender, payload))``, partitioned by address once.
Later steps can read earlier messages alongside new ones without reshuffling them, which is not
possible with DataFrames. Messages are sorted by sender, so a step that is a pure function of its
input gives the same result when Spark recomputes it after an executor is lost.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark import RDD

Message = tuple[int, tuple[str, Any, Any]]

# Maps each message kind to its (sender, payload) pairs.
Inbox = dict[str, list[tuple[Any, Any]]]


def make_message(address: int, kind: str, sender: Any, payload: Any) -> Message:
    """Build a message keyed by its destination address."""
    return address, (kind, sender, payload)


def shuffle_messages(messages: RDD, n_partitions: int) -> RDD:
    """Partition messages by destination address."""
    return messages.partitionBy(n_partitions, abs)


def sum_messages_at(address: int, rdd: RDD) -> list[int]:
    """Sum the arrays sent to ``address``, reading only its partition. Return ``[]`` if none."""

    def sum_partition(messages: Iterable[Message]) -> list[int]:
        arrays = [
            payload for destination, (*_, payload) in messages if destination == address
        ]
        return sum(arrays).tolist() if arrays else []

    return rdd.context.runJob(rdd, sum_partition, [rdd.partitioner(address)])


def process_messages(
    step: Callable[[int, Inbox], Iterable], kinds: Sequence[str], rdds: Sequence[RDD]
) -> RDD:
    """Call ``step`` for each address with messages of ``kinds`` in the co-partitioned ``rdds``."""

    def process_partition(messages: Iterable[Message]) -> Iterable:
        inboxes: dict[int, Inbox] = {}
        for address, (kind, sender, payload) in messages:
            if kind in kinds:
                inbox = inboxes.setdefault(address, {name: [] for name in kinds})
                inbox[kind].append((sender, payload))
        for address in sorted(inboxes):
            inbox = inboxes.pop(address)
            yield from step(
                address, {kind: sorted(entries) for kind, entries in inbox.items()}
            )

    return reduce(RDD.union, rdds).mapPartitions(process_partition)
