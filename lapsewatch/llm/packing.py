"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each task streams its documents through a fixed number of open bins. A document goes into the bin
with the tightest fit; if none has room, the fullest is emitted and a new one is opened. Only the
bins still open at the end of a task are shuffled and merged with those from other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm.corpus import select_keyed_texts
from lapsewatch.llm.texts import text_slices
from lapsewatch.llm.tokenizing import text_encoder
from lapsewatch.session import add_package_to_worker_path
from lapsewatch.sources.outputs import stage_as_parquet

_TOKENIZE_BATCH_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 256

# Number of tasks whose leftover bins are merged together.
_TASKS_PER_MERGE = 8

# Sequence IDs hold the partition ID above a 32-bit counter; merged sequences also set a high bit.
_COUNTER_BITS = 32
_MERGED_ID_BASE = 1 << 60

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Packing:
    """Sequence packing settings.

    A document is split if it is longer than ``capacity``, or to fill a bin that would otherwise be
    emitted with more than ``max_padding`` padding tokens.
    """

    end_id: int
    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_windows) < 1:
            raise ValueError("Packing needs at least one window with room for a token")


class Piece(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass
class SequenceBin:
    """A sequence being packed, with its remaining capacity in ``room``."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head = piece.ids[: self.room].copy()
        remainder = piece.ids[self.room :]
        self.pieces.append(piece._replace(ids=head))
        self.room -= len(head)
        return piece._replace(start=piece.start + len(head), ids=remainder)


class BestFitPacker:
    """A best-fit packer that keeps one task's open bins sorted, fullest first."""

    def __init__(self, packing: Packing) -> None:
        self.packing = packing
        self.open: list[SequenceBin] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[SequenceBin]:
        """Pack pieces in input order, yielding each bin as it is closed."""
        for piece in pieces:
            while len(piece.ids):
                seq_bin = self._window_for(len(piece.ids))
                if seq_bin is None:
                    yield self.open.pop(0)
                    continue
                piece = seq_bin.take(piece)
                if seq_bin.room:
                    insort(self.open, seq_bin, key=attrgetter("room"))
                else:
                    yield seq_bin

    def _window_for(self, n_tokens: int) -> SequenceBin | None:
        """Pop or create the next bin to fill, or return None if the fullest must be closed first."""
        best_idx = bisect_left(self.open, n_tokens, key=attrgetter("room"))
        if best_idx < len(self.open):
            return self.open.pop(best_idx)
        if (
            n_tokens >= self.packing.capacity
            or len(self.open) < self.packing.open_windows
        ):
            return SequenceBin(self.packing.capacity)
        return (
            self.open.pop(0) if self.open[0].room > self.packing.max_padding else None
        )


def pack_documents(docs: DataFrame, tokenizer_path: str, packing: Packing) -> DataFrame:
    """Tokenize and pack documents, appending ``packing.end_id`` to each. Return one row per piece.

    Each row has the document's ``doc_id`` and ``doc_tokens``, the piece's ``start`` and ``length``
    in that document, its token ``ids`` as little-endian uint32, and its ``sequence_id`` and
    ``offset``. Every token belongs to exactly one piece, and the pieces of a sequence are
    contiguous. Sequence IDs are unique but not consecutive.

    A null or empty text produces only the end token. Every row is treated as a document, even if
    its ID is null or duplicated. Other columns are ignored.
    """
    add_package_to_worker_path(docs.sparkSession)
    schema = from_arrow_schema(_PIECES_SCHEMA)
    pack_fn = partial(_pack_partition, tokenizer_path=tokenizer_path, packing=packing)
    pieces_df = stage_as_parquet(
        select_keyed_texts(docs).select("doc_id", "text").mapInArrow(pack_fn, schema),
        "leftover",
    )
    merge_group = expr(
        f"shiftright(sequence_id, {_COUNTER_BITS}) div {_TASKS_PER_MERGE}"
    )
    merged_df = (
        pieces_df.where("leftover")
        .repartition(merge_group)
        .sortWithinPartitions(desc("length"), "sequence_id", "offset")
        .mapInArrow(partial(_merge_leftovers, packing=packing), schema)
    )
    return pieces_df.where("NOT leftover").unionByName(merged_df).drop("leftover")


def build_padded_sequences(
    pieces_df: DataFrame, packing: Packing, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` and piece ``lengths``.

    Sequences are padded to ``packing.capacity`` unless their length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("used")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    target_bytes = expr(f"int(4 * IF(bit_count(used) = 1, used, {packing.capacity}))")
    padded_ids = call_function(
        "rpad", ids, target_bytes, lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), expr("pieces.length AS lengths")
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, packing: Packing
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[Piece]:
        for batch in batches:
            for rows in text_slices(batch["text"], _TOKENIZE_BATCH_BYTES):
                ids, offsets = text_encoder(tokenizer_path).encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, offsets[1:], packing.end_id)
                ids_per_doc = np.split(
                    ids_with_eos, offsets[1:] + np.arange(1, len(offsets))
                )
                for doc_id, token_ids in zip(
                    batch["doc_id"][rows].to_pylist(), ids_per_doc
                ):
                    yield Piece(doc_id, len(token_ids), 0, token_ids)

    packer = BestFitPacker(packing)
    sequence_ids = _generate_sequence_ids(0)
    yield from _to_record_batches(
        packer.pack(tokenize_documents()), sequence_ids, leftover=False
    )
    yield from _to_record_batches(packer.open, sequence_ids, leftover=True)


def _merge_leftovers(
    batches: Iterator[pa.RecordBatch], packing: Packing
) -> Iterator[pa.RecordBatch]:
    """Repack leftover pieces, longest first, then compact the remainder using a single open bin."""
    pieces = (
        Piece(
            row["doc_id"],
            row["doc_tokens"],
            row["start"],
            np.frombuffer(row["ids"], "<u4"),
        )
        for batch in batches
        for row in batch.to_pylist()
    )

    def repack() -> Iterator[SequenceBin]:
        packer = BestFitPacker(packing)
        single_bin_packer = BestFitPacker(replace(packing, open_windows=1))
        yield from packer.pack(pieces)
        yield from single_bin_packer.pack(
            piece for seq_bin in packer.open for piece in seq_bin.pieces
        )
        yield from single_bin_packer.open

    return _to_record_batches(
        repack(), _generate_sequence_ids(_MERGED_ID_BASE), leftover=False
    )


def _generate_sequence_ids(base: int) -> Iterator[int]:
    return count(base + (TaskContext.get().partitionId() << _COUNTER_BITS))


def _to_record_batches(
    bins: Iterable[SequenceBin], sequence_ids: Iterator[int], leftover: bool
) -> Iterator[pa.RecordBatch]:
    bins_with_ids = zip(bins, sequence_ids)
    while chunk := list(islice(bins_with_ids, _SEQUENCES_PER_BATCH)):
        rows = []
        for seq_bin, sequence_id in chunk:
            offset = 0
            for *metadata, ids in seq_bin.pieces:
                rows.append(
                    (*metadata, len(ids), ids.tobytes(), sequence_id, offset, leftover)
                )
                offset += len(ids)
        yield pa.record_batch(list(zip(*rows)), _PIECES_SCHEMA)
