"""Trigram inverted index for prefiltering the texts in a regular-expression search.

A pattern implies a Boolean query: ``api_?key`` requires ``api`` and ``key``, and either ``pik`` and
``ike`` or ``pi_``, ``i_k`` and ``_ke``. Queries and the index use UTF-8 bytes with A-Z lowercased,
so one index serves both case-sensitive and case-insensitive patterns. A query may return false
positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

import numpy as np
import pyarrow as pa

from lapsewatch.llm.texts import to_bytes_and_offsets

# Larger character classes and variant sets are not selective enough to justify their postings.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_LITERAL_VARIANTS = 32


@dataclass(frozen=True)
class AllOf:
    """AND query: matches texts that satisfy every subquery."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches texts that satisfy at least one subquery."""

    parts: frozenset["Query"]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Analysis result for a subpattern: the set of all strings it can match, or a query as a fallback.
_MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _to_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


class TrigramIndex:
    """Inverted index over one shard, mapping each of ``trigrams`` to a sorted list of text indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        data, offsets = to_bytes_and_offsets(texts)
        codes = (
            np.ndarray(len(data), "<u4", data.lower() + bytes(4), strides=1) & 0xFFFFFF
        )
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[_encode_trigram(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        self._size = len(texts)
        self._postings = np.unique(
            codes[positions].astype(np.int64) * self._size + text_ids
        )

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``."""
        if query == MATCH_ALL:
            return np.arange(self._size)
        if isinstance(query, bytes):
            base = _encode_trigram(query) * self._size
            start, stop = np.searchsorted(self._postings, [base, base + self._size])
            return self._postings[start:stop] - base
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        return reduce(
            np.intersect1d if isinstance(query, AllOf) else np.union1d, posting_lists
        )


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "little")


def _all_of(subqueries: Iterable[Query]) -> Query:
    return AllOf(frozenset(subqueries) - {MATCH_ALL})


def _any_of(subqueries: Iterable[Query]) -> Query:
    alternatives = frozenset(subqueries)
    return MATCH_ALL if MATCH_ALL in alternatives else AnyOf(alternatives)


def _to_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Sequence[tuple]) -> _MatchInfo:
    """Expand adjacent nodes into literal variants up to the limit, and AND the resulting segments."""
    segments: list[_MatchInfo] = []
    variants = {b""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if not isinstance(match_info, set):
            segments += [variants, match_info]
            variants = {b""}
        elif len(variants) * len(match_info) > _MAX_LITERAL_VARIANTS:
            segments.append(variants)
            variants = match_info
        else:
            variants = {prefix + suffix for prefix in variants for suffix in match_info}
    return _all_of(map(_to_query, [*segments, variants])) if segments else variants


def _analyze_node(opcode: int, argument) -> _MatchInfo:
    match opcode, argument:
        case syntax.LITERAL, code_point:
            return {chr(code_point).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, point) for point in range(low, high + 1)]
            )
        case syntax.IN, members if len(members) <= _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, added_flags, _, body) if (
            not added_flags & re.UNICODE
        ):
            return _analyze_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body) if (
            max_count <= 3
        ):
            return _analyze_alternation(
                [
                    _analyze_sequence(list(body) * n)
                    for n in range(min_count, max_count + 1)
                ]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, _, body):
            return _to_query(_analyze_sequence(list(body) * min(min_count, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL


def _analyze_alternation(alternatives: Sequence[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_to_query, alternatives))
