"""Encode conversations as token ids with a loss mask, and decode them for auditing."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.columns import require_columns
from lapsewatch.llm.chat_template import ChatTemplate, chat_template
from lapsewatch.llm.corpus import sanitize_text
from lapsewatch.operators.joins import lookup_join
from lapsewatch.session import add_package_to_worker_path

_ROWS_PER_BATCH = 128

# Section assigned to turns with a null turn number, so they sort last.
_LAST_SECTION = 2**63 - 1

_PART_KEY_SCHEMA = "conv_id long, section long, part int"
_TOKENS_SCHEMA = "input_ids array<int>, loss_mask array<boolean>"
_AUDIT_SCHEMA = """struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string,
    formatted_chars: long>"""


@dataclass(frozen=True)
class PartLimits:
    """Limits for splitting an oversized conversation so no single task or row holds all of it.

    A conversation with more than ``max_turns`` turns is split into sections of ``max_turns``
    consecutive turn numbers, which are shuffled independently. A new part also starts before any
    turn that would take the current part over ``max_tokens``.
    """

    max_turns: int = 512
    max_tokens: int = 1 << 17


def format_conversations(
    turns: DataFrame, ranks_path: str, limits: PartLimits = PartLimits()
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    A conversation within ``limits`` produces one row with ``is_whole`` set. An oversized one
    produces several, ordered by ``section`` and ``part``. Each row has ``input_ids`` starting with
    ``<s>``, a ``loss_mask`` covering the assistant's text and end markers, and the decoded ids as
    ``formatted`` text.

    A null text or role is treated as empty, and rows with a null id form one conversation. Null
    turn numbers sort last. Rows with duplicate turn numbers are all kept, ordered by role and text.
    Other columns are ignored.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "the conversations")

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        template = chat_template(ranks_path)
        for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
            encoded_turns = (
                template.turn_ids(role, text) for *_, role, text in section_rows
            )
            for part, (id_list, is_last) in enumerate(
                _encode_parts(template, encoded_turns, limits.max_tokens)
            ):
                ids = np.array(id_list, np.int32)
                is_whole = section is None and is_last and not part
                example_fields = ids, template.loss_mask(ids), template.render(id_list)
                yield conv_id, section, part, is_whole, *example_fields

    sorted_df = (
        _assign_sections(turns, limits.max_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "text")
    )
    return _map_rows(
        sorted_df,
        format_partition,
        f"{_PART_KEY_SCHEMA}, is_whole boolean, {_TOKENS_SCHEMA}, formatted string",
    )


def audit_examples(examples: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the ids and masks of formatted conversations into one audit row per ``conv_id``.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for all ``n_turns`` turns.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text selected by the loss mask. Unsplit
    conversations are audited before the shuffle. Partial digests cannot be merged, so the parts of
    a split conversation are shuffled to one task and streamed through it in order.
    """

    def audit_whole_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *part_key, is_whole, ids, mask, n_chars in rows:
            if is_whole:
                yield *part_key, _audit_conversation(
                    chat_template(ranks_path), [(ids, mask, n_chars)]
                ), [], [], 0
            else:
                yield *part_key, None, ids, mask, n_chars

    def audit_split_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, existing_audit), conv_rows in groupby(rows, itemgetter(0, 1)):
            parts = (row[2:] for row in conv_rows)
            yield conv_id, (
                (*existing_audit.values(),)
                if existing_audit
                else _audit_conversation(chat_template(ranks_path), parts)
            )

    sort_columns = ["conv_id", "section", "part"]
    projected_df = examples.select(
        *sort_columns, "is_whole", "input_ids", "loss_mask", length("formatted")
    )
    partial_audit_df = _map_rows(
        projected_df,
        audit_whole_conversations,
        f"{_PART_KEY_SCHEMA}, audit {_AUDIT_SCHEMA}, {_TOKENS_SCHEMA}, chars int",
    )
    sorted_df = (
        partial_audit_df.repartition("conv_id")
        .sortWithinPartitions(*sort_columns)
        .drop("section", "part")
    )
    audit_df = _map_rows(
        sorted_df, audit_split_conversations, f"conv_id long, audit {_AUDIT_SCHEMA}"
    )
    return audit_df.select("conv_id", "audit.*")


def _assign_sections(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``section`` column, which is null for conversations of at most ``max_turns`` turns."""
    normalized_df = turns.select(
        struct(turns["conv_id"].cast("long").alias("conv_id")).alias("conversation"),
        turns["turn"].cast("long").alias("turn"),
        sanitize_text(turns["role"]).alias("role"),
        sanitize_text(turns["text"]).alias("text"),
    )
    oversized_df = (
        normalized_df.groupBy("conversation").count().where(col("count") > max_turns)
    )
    section_sql = f"IF(count IS NULL, NULL, coalesce(turn div {max_turns}, {_LAST_SECTION})) AS section"
    joined_df = lookup_join(
        normalized_df, oversized_df, ["conversation"], "turn", "left"
    )
    return joined_df.selectExpr(
        "conversation.conv_id", section_sql, "turn", "role", "text"
    )


def _encode_parts(
    template: ChatTemplate, encoded_turns: Iterable[list[int]], max_tokens: int
) -> Iterator[tuple[list[int], bool]]:
    """Pack encoded turns into parts, yielding ``(token ids, is_last)`` for each."""
    ids = [template.reserved["<s>"]]
    for turn_ids in encoded_turns:
        if len(ids) > 1 and len(ids) + len(turn_ids) > max_tokens:
            yield ids, False
            ids = ids[:1]
        ids += turn_ids
    yield ids, True


def _audit_conversation(
    template: ChatTemplate, parts: Iterable[tuple[np.ndarray, np.ndarray, int]]
) -> tuple:
    """Compute a conversation's audit fields from each part's ids, mask and formatted length."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for ids, mask, n_chars in parts:
        for role, text in template.turns(ids):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.content(ids[mask])
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += n_chars
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, passing array columns as NumPy arrays."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def convert_column(column: pa.Array) -> Iterable:
        is_list = pa.types.is_list(column.type)
        return column.to_numpy(zero_copy_only=False) if is_list else column.to_pylist()

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = transform(
            row for batch in batches for row in zip(*map(convert_column, batch.columns))
        )
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), arrow_schema)

    return df.mapInArrow(transform_batches, schema_ddl)
