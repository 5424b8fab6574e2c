"""A token-level chat template for encoding and decoding conversations.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[/ROLE]42[/TURN]

Each control token has one reserved id after the end of the vocabulary. Each turn's content is
encoded separately as ordinary text, so it never produces a reserved id and no token spans two turns.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[SYS]",
    "[/SYS]",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[/ROLE]",
    "[/TURN]",
)

# Opening and closing markers per role. Any other role is written between [ROLE] and [/ROLE].
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long runs without a word boundary slow down the tokenizer or overflow its stack.
_LONG_RUN_PATTERN = re.compile(r"(\S{1024}|\s{1024})")


def _compile_escape_pattern(suffix: str) -> re.Pattern:
    """Compile a regex matching a control token's first character followed by ``suffix``.

    Any number of backslashes may separate that character from the rest of the token.
    """
    lookarounds = (
        rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
        for token in CONTROL_TOKENS
    )
    first_chars = re.escape("".join(sorted({token[0] for token in CONTROL_TOKENS})))
    return re.compile(
        f"([{first_chars}])(?:{'|'.join(lookarounds)}){re.escape(suffix)}"
    )


_TO_ESCAPE = _compile_escape_pattern("")
_TO_UNESCAPE = _compile_escape_pattern("\\")


def escape(content: str) -> str:
    r"""Escape control tokens: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``.

    All other text, including backslashes, is unchanged.
    """
    return _TO_ESCAPE.sub(r"\1\\", content)


def unescape(content: str) -> str:
    """Undo ``escape``."""
    return _TO_UNESCAPE.sub(r"\1", content)


class ChatTemplate:
    """A chat template over a byte-level BPE vocabulary loaded from a tiktoken ranks file."""

    def __init__(self, ranks_path: str) -> None:
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._first_reserved = max(ranks.values()) + 1
        self.reserved = {
            token: self._first_reserved + offset
            for offset, token in enumerate(CONTROL_TOKENS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )

    def turn_ids(self, role: str, text: str) -> list[int]:
        """Encode one turn, wrapped in the opening and closing markers for its role."""
        if role in ROLE_MARKERS:
            opening, closing = (
                [self.reserved[marker]] for marker in ROLE_MARKERS[role]
            )
        else:
            opening = [
                self.reserved["[ROLE]"],
                *self._content_ids(role),
                self.reserved["[/ROLE]"],
            ]
            closing = [self.reserved["[/TURN]"]]
        return opening + self._content_ids(text) + closing

    def loss_mask(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask selecting assistant replies and their end markers.

        A token is selected if more replies were opened than closed before it.
        """
        depth_deltas = (ids == self.reserved["[REPLY]"]).astype(np.int8) - (
            ids == self.reserved["</s>"]
        )
        return np.cumsum(depth_deltas) - depth_deltas > 0

    def render(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, keeping control tokens and escapes."""
        return self._encoding.decode(ids, errors="strict")

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode the token ids of complete turns into ``(role, text)`` pairs."""
        role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
        for control_token, content in self._segments(ids):
            if control_token == "[ROLE]":
                role_by_marker["[/ROLE]"] = content
            elif control_token in role_by_marker:
                yield role_by_marker[control_token], content

    def content(self, ids: np.ndarray) -> str:
        """Decode token ids to unescaped text, omitting control tokens."""
        return "".join(content for _, content in self._segments(ids))

    def _content_ids(self, content: str) -> list[int]:
        segments = _LONG_RUN_PATTERN.split(escape(content))
        return [
            id_
            for segment in segments
            for id_ in self._encoding.encode_ordinary(segment)
        ]

    def _segments(self, ids: np.ndarray) -> Iterator[tuple[str | None, str]]:
        """Split on reserved ids, yielding ``(preceding control token, unescaped text)`` pairs."""
        control_positions = np.flatnonzero(ids >= self._first_reserved).tolist()
        for control_pos, end in pairwise([-1, *control_positions, len(ids)]):
            control_token = (
                CONTROL_TOKENS[ids[control_pos] - self._first_reserved]
                if control_pos >= 0
                else None
            )
            yield control_token, unescape(
                self.render(ids[control_pos + 1 : end].tolist())
            )


@lru_cache(maxsize=2)
def chat_template(ranks_path: str) -> ChatTemplate:
    """Return the template for ``ranks_path``, cached per Python worker for reuse across tasks."""
    return ChatTemplate(ranks_path)
