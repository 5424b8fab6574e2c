"""Quality filter that rejects documents that are statistical outliers in their language and source.

Two fixed rules are applied first. Each passing document is represented as a vector of transformed
text statistics and compared with a robust mean and covariance estimate for its group. Everything
runs in Spark SQL, with no Python UDFs.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from lapsewatch.columns import require_columns
from lapsewatch.llm.corpus import sanitize_text
from lapsewatch.llm.robust_covariance import RobustCovariance, chi_square_quantile
from lapsewatch.operators.joins import lookup_join
from lapsewatch.session import materialize

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps each statistic to a roughly normalizing SQL transform and a minimum spread (noise floor).
# Document length is excluded because a long document is no worse than a short one. Repetition
# ratios use a smoothed denominator so that one repeated line does not reject a short document.
_STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbol_share": ("asin(sqrt(n_symbols / word_chars))", 0.03),
    "dup_line_share": ("asin(sqrt(n_dup_lines / (n_lines + 5)))", 0.12),
    "repeat_share": ("asin(sqrt(n_repeat_words / (n_words + 50)))", 0.08),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and the outlier test.

    ``false_alarms`` is the test's false positive rate on a normally distributed group. Within a
    language, sources with fewer than ``min_group`` passing documents are pooled into one group.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-5
    min_group: int = 20
    estimator: RobustCovariance = field(
        default_factory=lambda: RobustCovariance(
            {name: spread for name, (_, spread) in _STATISTICS.items()}
        )
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the following counts over each full text:

    - ``n_words``: words split on ASCII whitespace; ``word_chars``: their total code points;
    - ``n_symbols``: occurrences of the characters ``# * $ % & | < >``;
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """
    require_columns(docs, ["doc_id", "text", "lang", "source"], "the documents")
    text = sanitize_text(docs["text"])
    tokenized = docs.select("doc_id", "lang", "source", text.alias("text")).withColumns(
        {
            "words": regexp_extract_all("text", lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", "lang", "source", *columns)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept`` and the Mahalanobis ``distance``.

    Documents that are too short, too repetitive, null or empty fail the fixed rules and get a null
    distance. A null language or source is treated as a regular group value, and the only document
    in a group is kept. Duplicate rows are all counted and get the same result. Other input columns
    are ignored.
    """
    base_failed = expr(
        f"n_words < {max(rules.min_words, 1)}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    doc_stats = materialize(
        compute_text_statistics(docs).select(
            "doc_id",
            *COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            *(
                when(~base_failed, expr(sql)).alias(name)
                for name, (sql, _) in _STATISTICS.items()
            ),
            _group_key("lang", "source").alias("own_group"),
            _group_key("lang").alias("language"),
        )
    ).withColumn("draw", xxhash64("doc_id", *COUNT_COLUMNS))
    group_sizes = doc_stats.filter("NOT base_failed").groupBy("own_group").count()
    large_groups = group_sizes.filter(col("count") >= rules.min_group)
    points = lookup_join(
        doc_stats, large_groups, ["own_group"], "draw", "left"
    ).withColumn("group", expr("IF(count IS NULL, language, own_group)"))
    estimates = rules.estimator.fit(points.filter("NOT base_failed"))
    threshold = chi_square_quantile(
        1 - rules.false_alarms, len(rules.estimator.min_spreads)
    )
    return rules.estimator.with_distance(points, estimates).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (col("squared_distance") <= threshold)).alias("kept"),
        sqrt("squared_distance").alias("distance"),
    )


def _group_key(*columns: str) -> Column:
    """Hash columns into a fixed-size key that distinguishes null from any string."""
    return xxhash64(*columns, *map(isnull, columns))


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting to make duplicates adjacent.

    The last two trigrams are incomplete and padded with nulls, so they never match another one.
    """
    size = F.size(words)
    shifted = [
        F.slice(words, 1 + shift, size).alias(f"word_{shift}") for shift in range(3)
    ]
    trigrams = arrays_zip(
        *shifted, sequence(lit(1), greatest(size, lit(1))).alias("place")
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            before = get(sorted_trigrams, index - 1)
            after = get(sorted_trigrams, index + 1)
            return _trigrams_equal(trigram, before) | _trigrams_equal(trigram, after)

        starts = F.filter(sorted_trigrams, is_repeated)["place"]
        positions = transform(starts, lambda start: array(start, start + 1, start + 2))
        return F.size(array_distinct(flatten(positions)))

    # Pass the sorted array as a lambda argument so it is evaluated once rather than per element.
    return transform(array(sort_array(trigrams)), count_covered_words)[0]


def _trigrams_equal(left: Column, right: Column) -> Column:
    first, second, third = (
        left[f"word_{shift}"] == right[f"word_{shift}"] for shift in range(3)
    )
    return first & second & third
