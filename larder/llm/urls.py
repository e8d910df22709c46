"""Filter URLs with allow/block rules, falling back to a classifier trained on rule-labeled URLs.

The classifier uses the likelihood ratio of two character-level language models, for blocked and
allowed URLs, and is calibrated on held-out URLs. Everything runs as DataFrame operations.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import markov
from larder.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

ORDER = 4
MIN_CONTEXT_COUNT = 2
CALIBRATION_PERCENT = 20
MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """An allow/block rule for a path prefix on a host and its subdomains. `host` must be lowercase."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """A URL classifier whose block probability is sigmoid(slope * (score - midpoint))."""

    models: markov.ModelPair
    slope: float = 1.0
    midpoint: float = 0.0


def host(url: Column) -> Column:
    """Extract the lowercased host, from the first :// up to /, ? or #; empty if there is no ://."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return page_id, url, host, path, and the longest matching rule and its verdict (null if none).

    Block rules take precedence over allow rules of the same length.
    """
    parsed_df = pages_df.select(
        "page_id", "url", host("url").alias("host"), path("url").alias("path")
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule string, verdict string>")
    )
    for rule in sorted(
        rules, key=lambda x: (-len(x.host + x.path), x.verdict != BLOCK)
    ):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_fields = [
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        ]
        best_match = best_match.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(*rule_fields)
        )
    return parsed_df.withColumn("winner", best_match).select(
        *parsed_df.columns, "winner.*"
    )


def fit(labeled_df: DataFrame, order: int = ORDER) -> UrlModel:
    """Train on the rows of `labeled_df` (url, verdict) with a non-null verdict.

    Normalized URLs are deduplicated so that frequently crawled ones do not dominate, and 20% are
    held out for calibration. The sigmoid assumes normally distributed scores in each class, with a
    shared variance and equal priors. If the holdout set lacks a class or its scores do not separate
    the classes, the ratio is left uncalibrated.
    """
    examples_df = labeled_df.where(F.col("verdict").isNotNull()).select(
        _normalize_url(F.col("url")).alias("string"),
        (F.col("verdict") == BLOCK).alias("rejected"),
    )
    examples_df = materialize(examples_df.distinct())
    is_holdout = F.pmod(F.xxhash64("string"), F.lit(100)) < CALIBRATION_PERCENT
    models = markov.train(examples_df.where(~is_holdout), order, MIN_CONTEXT_COUNT)

    holdout_df = (
        examples_df.where(is_holdout)
        .groupBy("string")
        .agg(F.collect_list("rejected").alias("on"))
    )
    scores_df = models.score(holdout_df).select(
        "score", F.explode("on").alias("rejected")
    )
    class_stats = (
        scores_df.groupBy("rejected").agg(F.avg("score"), F.var_pop("score")).collect()
    )
    if len(class_stats) < 2:
        return UrlModel(models)
    (_, allow_mean, allow_variance), (_, block_mean, block_variance) = sorted(
        class_stats
    )
    if block_mean <= allow_mean:
        return UrlModel(models)
    slope = (block_mean - allow_mean) / max(
        (allow_variance + block_variance) / 2, MIN_VARIANCE
    )
    return UrlModel(models, round(slope, 6), round((allow_mean + block_mean) / 2, 6))


def classify_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], model: UrlModel, cutoff: float = 0.5
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, score and block_probability for every input row.

    A matching rule determines the verdict. Otherwise, a URL is blocked if its probability exceeds
    `cutoff`. Null URLs are treated as empty, and an empty model allows everything. Each distinct
    normalized URL is scored only once.
    """
    rule_results_df = apply_rules(pages_df, rules).withColumn(
        "string", _normalize_url(F.col("url"))
    )
    scores_df = materialize(
        model.models.score(rule_results_df.select("string").distinct())
    )
    probability = 1 / (1 + F.exp(model.slope * (model.midpoint - F.col("score"))))
    predicted_verdict = F.when(probability > cutoff, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("verdict", predicted_verdict).alias("verdict")
    return rule_results_df.join(scores_df, "string").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        "score",
        probability.alias("block_probability"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Lowercase ASCII letters and percent-encode the language models' start and end markers."""
    normalized = _ascii_lower(F.coalesce(url, F.lit("")))
    for marker in (markov.BEFORE, markov.AFTER):
        normalized = F.replace(normalized, F.lit(marker), F.lit(f"%{ord(marker):02x}"))
    return normalized
