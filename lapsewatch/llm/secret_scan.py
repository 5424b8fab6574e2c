"""Secret detection and redaction using regular expressions with a trigram index prefilter.

The index is partitioned by document: each task indexes a shard of its texts, intersects the posting
lists for each rule and runs the rule's regex only on the candidates. As a result, a rule is nearly
free when its trigrams are absent, no text is shuffled, and a trigram common to all documents does
not become a hot key. Rules with no required trigrams run on every text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from lapsewatch.llm.corpus import sanitize_text
from lapsewatch.llm.texts import make_text_udf
from lapsewatch.llm.trigram_index import TrigramIndex, build_trigram_query, trigrams_in

SHARD_BYTES = 4 << 20

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """Rule that detects one kind of secret as the leftmost non-overlapping matches of ``pattern``.

    A match is dropped if capture group ``group`` is shorter than ``min_length``. Character classes
    and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield ``(kind, start, end)`` for each secret in ``text``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield self.kind, *match.span()


# Generic, provider-independent secret patterns.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented token and key formats.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{6,128}@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,16}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{40,})*)",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)`` spans, sorted by start and then rule order.

    Offsets are in code points. Rows are scanned independently, so duplicate rows and ids are
    preserved. Null and empty texts have no secrets. An existing ``secrets`` column is overwritten;
    all other columns are preserved.
    """
    scanner = _Scanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in scanner.scan(texts)], _SPANS_ARROW_TYPE)

    scan_udf = make_text_udf(docs.sparkSession, scan_batch, _SPANS_SCHEMA, SHARD_BYTES)
    return docs.withColumn("secrets", scan_udf(sanitize_text(docs["text"])))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping secrets.

    All rows and columns are preserved, and null texts remain null.
    """
    scanner = _Scanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        segments = (
            _iter_non_secret_segments(text, spans)
            for text, spans in scanner.scan(texts)
        )
        return pa.array(map(placeholder.join, segments), pa.string())

    redact_udf = make_text_udf(docs.sparkSession, redact_batch, "string", SHARD_BYTES)
    text = docs["text"]
    return docs.withColumn(
        "text", when(text.isNotNull(), redact_udf(sanitize_text(text)))
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
        self._trigrams = set().union(*map(trigrams_in, self._queries.values()))

    def scan(self, shard: pa.Array) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
        """Return each text in the shard paired with its secret spans, sorted by start offset."""
        index = TrigramIndex(shard, self._trigrams)
        texts = shard.to_pylist()
        spans_by_text = [[] for _ in texts]
        for rule, query in self._queries.items():
            for candidate in index.candidates(query).tolist():
                spans_by_text[candidate] += rule.spans(texts[candidate])
        return zip(
            texts, (sorted(spans, key=lambda span: span[1]) for spans in spans_by_text)
        )


def _iter_non_secret_segments(
    text: str, spans: Sequence[tuple[str, int, int]]
) -> Iterator[str]:
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
