"""Rule-based URL filtering, with a fallback classifier for URLs that match no rule.

URLs allowed or blocked by the rules train the two models in :mod:`markov_ratio`. Some of them are
held out to calibrate the length-normalised ratio into a probability (Platt scaling). Rows are
processed with built-in functions only.
"""

from collections.abc import Sequence
from math import tanh

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.frames import join_hot_keys, unpack_rows, pack_row
from registry_lake.llm.markov_ratio import compute_log_ratios
from registry_lake.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    longest_matching_rule,
    url_host,
    url_path,
)
from registry_lake.sources.scratch import materialize

# One in this many rule-labelled URLs is held out from training for calibration.
CALIBRATION_EVERY = 5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the URL is
    blocked when its probability exceeds ``block_threshold``. The models use the full host and path
    and count each distinct combination once; results are joined back to every input row.

    A null URL, or one without ``://``, is classified with an empty host and path. If the training
    set has no allowed URLs or no blocked URLs, every probability is zero.
    """
    host, path = F.col("host"), F.col("path")
    parsed = pages.select(
        pack_row(), url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed = parsed.withColumns(
        {
            "rule": longest_matching_rule(host, path, rules),
            "string": F.concat(host, path),
            # Use a digest as the join key so that a long URL is not copied once per character.
            "key": F.unhex(F.sha2(F.concat(host, path), 256)),
        }
    )

    is_blocked = F.col("rule.verdict") == BLOCK
    is_held_out = F.pmod(F.xxhash64("key"), F.lit(CALIBRATION_EVERY)) == 0
    distinct_urls = materialize(
        parsed.select(
            "key",
            "string",
            F.when(~is_held_out, is_blocked).alias("label"),
            F.when(is_held_out, is_blocked).alias("outcome"),
        )
        .groupBy("key", "string", "label", "outcome")
        .agg(F.count("*").alias("n_rows"))
    )
    scored = materialize(
        distinct_urls.drop("string").join(
            compute_log_ratios(distinct_urls, order), "key"
        )
    )
    predictions = scored.select(
        "key",
        "n_rows",
        "log_ratio",
        _calibrated_probability(scored).alias("probability"),
    )

    model_verdict = F.when(F.col("probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return unpack_rows(
        join_hot_keys(parsed, predictions, "key"),
        [
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            F.coalesce("rule.verdict", model_verdict).alias("verdict"),
            "log_ratio",
            F.col("probability").alias("block_probability"),
        ],
    )


def _calibrated_probability(scored: DataFrame) -> Column:
    """Return a column expression that maps ``log_ratio`` to a calibrated block probability."""
    # Per-character log ratios are a few dozen at most, which bounds the number of histogram bins.
    ratio_bin = F.when(F.col("outcome").isNotNull(), F.round("log_ratio", 3)).alias(
        "ratio"
    )
    bins = scored.groupBy("label", "outcome", ratio_bin).count().collect()
    if not {True, False} <= {row.label for row in bins}:
        return F.lit(0.0)
    held_out = sorted(
        (x.ratio, x.outcome, x["count"]) for x in bins if x.outcome is not None
    )
    slope, intercept = fit_sigmoid(held_out)
    return 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))


def fit_sigmoid(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to ``(score, outcome, count)`` by Newton's method.

    If either class is missing or the fitted slope is not positive, scores are treated as log odds.
    """
    n_true = sum(count for _, outcome, count in bins if outcome)
    n_false = sum(count for _, outcome, count in bins if not outcome)
    target = {True: (n_true + 1) / (n_true + 2), False: 1 / (n_false + 2)}
    slope = intercept = 0.0
    for _ in range(50 if n_true and n_false else 0):
        grad_slope = grad_intercept = hess_cross = 0.0
        # A small damping term keeps the Hessian invertible when all scores are equal.
        hess_slope = hess_intercept = 1e-12 * (n_true + n_false)
        for score, outcome, count in bins:
            probability = (1 + tanh((slope * score + intercept) / 2)) / 2
            error = count * (probability - target[outcome])
            weight = count * probability * (1 - probability)
            grad_slope = grad_slope + error * score
            grad_intercept = grad_intercept + error
            hess_slope = hess_slope + weight * score**2
            hess_intercept = hess_intercept + weight
            hess_cross += weight * score
        determinant = hess_slope * hess_intercept - hess_cross**2
        slope -= (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept -= (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
    return (slope, intercept) if slope > 0 else (1.0, 0.0)
