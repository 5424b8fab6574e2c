"""Rule-based URL classification, with a fallback model trained on the rule-labeled URLs.

One character-level Markov model is fitted to the allowed URLs and one to the blocked URLs. Their
per-symbol log-likelihood ratio is converted to a probability by Platt scaling, which is calibrated
on a holdout set of rule-labeled URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from lapsewatch.columns import require_columns
from lapsewatch.llm.corpus import sanitize_text
from lapsewatch.llm.markov import fit_markov_models
from lapsewatch.llm.texts import make_text_udf

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bin width of the log-likelihood ratio histogram used for calibration. A per-symbol ratio is at
# most a few hundred, so the histogram stays small.
_RATIO_STEP = 1 / 1024


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModelConfig:
    """Markov model settings. One in ``folds`` rule-labeled URLs is held out for calibration."""

    order: int = 4
    max_grams: int = 200_000
    folds: int = 5
    block_above: float = 0.5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: UrlModelConfig = UrlModelConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to every row.

    The host follows the first ``://`` of ``url``, with A-Z lowercased, and the path ends at ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule sets
    the verdict, with ties broken by list order. If no rule matches, ``rule`` is null and the
    verdict is based on the probability, which falls back to 0.5 (allowed by default) unless the
    training data contains both allowed and blocked URLs.

    Duplicate rows are retained and each counts toward the fit. Existing columns are preserved
    unless they share a name with an output column.
    """
    require_columns(pages, ["url"], "the pages")
    url = sanitize_text(col("url"))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    parsed_df = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    matched_rule = _longest_matching_rule(rules)
    labeled_df = parsed_df.withColumns(
        {"rule": matched_rule["name"], "verdict": matched_rule["verdict"]}
    )
    examples_df = labeled_df.filter("rule IS NOT NULL").select(
        url.alias("string"), (col("verdict") == BLOCK).alias("label")
    )
    model_verdict = when(
        col("block_probability") > config.block_above, BLOCK
    ).otherwise(ALLOW)
    scored_df = labeled_df.withColumn(
        "block_probability", _block_probability(examples_df, url, config)
    )
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))


def fit_platt_scaling(
    ratios: np.ndarray, blocked_counts: np.ndarray, allowed_counts: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope of the log odds from the class counts at each ratio.

    The targets are smoothed away from 0 and 1, so the fit is finite even for separable classes.
    """
    design_matrix = np.column_stack([np.ones_like(ratios), ratios])
    counts = blocked_counts + allowed_counts
    targets = blocked_counts * (blocked_counts.sum() + 1) / (
        blocked_counts.sum() + 2
    ) + allowed_counts / (allowed_counts.sum() + 2)
    ridge = 1e-6

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        penalty = ridge / 2 * weights @ weights
        return counts @ np.logaddexp(0, log_odds) - targets @ log_odds + penalty

    weights = np.zeros(2)
    while True:
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (counts * probs - targets) + ridge * weights
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(next_weights) >= loss(weights) * (1 - 1e-12):
            return weights
        weights = next_weights


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _block_probability(
    examples_df: DataFrame, url: Column, config: UrlModelConfig
) -> Column:
    spark = examples_df.sparkSession
    is_holdout = pmod(xxhash64("string"), lit(config.folds)) == 0
    models = fit_markov_models(
        examples_df.filter(~is_holdout), config.order, config.max_grams
    )
    if not all(len(model.grams) for model in models.values()):
        return lit(0.5)
    broadcast_models = spark.sparkContext.broadcast(models)

    def compute_log_likelihood_ratios(urls: pa.Array) -> pa.Array:
        blocked, allowed = (
            broadcast_models.value[label].log_likelihoods(urls)
            for label in (True, False)
        )
        return pa.array(blocked - allowed)

    ratio_udf = make_text_udf(spark, compute_log_likelihood_ratios, "double")
    histogram = (
        examples_df.filter(is_holdout)
        .select(
            (F.round(ratio_udf("string") / _RATIO_STEP) * _RATIO_STEP).alias("ratio"),
            "label",
        )
        .groupBy("ratio")
        .agg(count_if("label"), count_if(~col("label")))
        .toArrow()
        .sort_by("ratio")
    )
    intercept, slope = fit_platt_scaling(
        *(column.to_numpy() for column in histogram.columns)
    ).tolist()
    return 1 / (1 + exp(-intercept - slope * ratio_udf(url)))
