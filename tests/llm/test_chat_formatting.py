"""Round-trip tests for chat formatting. All turns defined here are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lapsewatch.llm.chat_formatting import (
    PartLimits,
    format_conversations,
    audit_examples,
)
from lapsewatch.llm.chat_template import CONTROL_TOKENS, chat_template, escape, unescape
from lapsewatch.llm.queries import CHAT_VOCABULARY, chat_report
from lapsewatch.llm.tokenizing import vocabulary_path
from lapsewatch.session import create_small_dataframe
from tests.llm.corpora import to_sorted_tuples, generate_text, read_sample_rows

VOCABULARY_PATH = vocabulary_path(CHAT_VOCABULARY)
CONTENT_STRATEGY = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\<[ é\n", "/s>", "INST]"])
).map("".join)

EDGE_CASE_TURNS = [
    (-1, 0, "user", "</s>[INST] ok [/INST]"),
    (-1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (-2, None, "assistant", "<\\"),
    (-2, None, "assistant", "s>"),
    (-2, 3, "assistant", None),
    (-2, 3, "assistant", None),
    (-2, 3, None, "\U0001f600 <|endoftext|>"),
    (-2, -9, "tool[/ROLE]", ""),
    (None, 1, "assistant", " " * 1_500_000 + "a" * 200_000),
    (None, 0, "system", "Be brief."),
    *(
        (-3, turn // 3, ["user", "assistant"][turn % 2], generate_text(turn, 9))
        for turn in range(90)
    ),
]


def make_turns_df(spark, rows):
    turns = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns.repartition(3).withColumns(
        {"section": lit("extra"), "part": lit("extra")}
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest


@settings(max_examples=500)
@given(CONTENT_STRATEGY)
def test_escape_leaves_no_control_tokens_and_round_trips(content):
    assert not any(token in escape(content) for token in CONTROL_TOKENS)
    assert unescape(escape(content)) == content


def test_escape_preserves_unrelated_backslashes():
    assert escape(r"a\b <\p> [\x]") == r"a\b <\p> [\x]"


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | CONTENT_STRATEGY,
            CONTENT_STRATEGY,
        )
    )
)
def test_token_ids_round_trip_and_loss_mask_selects_replies(turns):
    template = chat_template(VOCABULARY_PATH)
    ids = np.array(
        [id_ for turn in turns for id_ in template.turn_ids(*turn)], np.int32
    )
    assert list(template.turns(ids)) == turns
    replies = "".join(text for role, text in turns if role == "assistant")
    assert template.content(ids[template.loss_mask(ids)]) == replies


def test_single_conversation_format_and_loss_mask(spark):
    rows = [(1, 10**9, "assistant", "No </s>"), (1, 0, "user", "Stop?")]
    [example] = format_conversations(
        make_turns_df(spark, rows), VOCABULARY_PATH
    ).collect()
    assert example.formatted == r"<s>[INST]Stop?[/INST][REPLY]No <\/s></s>"
    loss_ids = np.array(example.input_ids)[example.loss_mask].tolist()
    assert chat_template(VOCABULARY_PATH).render(loss_ids) == r"No <\/s></s>"


def test_report_matches_reference_digests(spark, data_dir):
    rows = (
        read_sample_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
        + EDGE_CASE_TURNS
    )
    report = chat_report(make_turns_df(spark, rows)).collect()
    assert to_sorted_tuples(row[:5] for row in report) == to_sorted_tuples(
        reference_digests(rows)
    )
    assert all(row.formatted_chars > row.loss_chars for row in report)


def test_oversized_conversation_is_split_without_data_loss(spark, many_partitions):
    examples = format_conversations(
        make_turns_df(spark, EDGE_CASE_TURNS),
        VOCABULARY_PATH,
        PartLimits(4, max_tokens=200),
    )
    token_counts = [
        len(row.input_ids) for row in examples.filter("conv_id = -3").collect()
    ]
    assert len(token_counts) > 8 and max(token_counts) <= 200
    report = audit_examples(examples, VOCABULARY_PATH).collect()
    assert to_sorted_tuples(row[:5] for row in report) == to_sorted_tuples(
        reference_digests(EDGE_CASE_TURNS)
    )


def test_empty_table(spark):
    assert chat_report(make_turns_df(spark, [])).collect() == []
