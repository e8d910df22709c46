"""A pair of character-level language models, implemented with DataFrame operations only.

Each is a variable-order Markov model. Infrequent contexts are pruned, and a character's probability
given a context is interpolated with its probability given the next shorter one. The more distinct
characters follow a context, the more weight the shorter one gets (Witten and Bell, 1991).

Strings may contain any character except the boundary markers BEFORE and AFTER. Counts are stored
in distributed tables, so the alphabet size is unbounded.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import skew_join
from larder.storage.scratch import materialize

BEFORE, AFTER = "\x02", "\x03"
# Both models start from a uniform prior of 1 / ALPHABET_SIZE per character.
ALPHABET_SIZE = 96
CLASS_LABELS = ("rejected", "accepted")


class ModelPair(NamedTuple):
    """N-gram counts for the rejected and accepted classes, with contexts up to length `order`."""

    order: int
    grams: DataFrame
    """`gram` (a context plus the next character) and its count per class."""
    contexts: DataFrame
    """`context` and, per class, its total count and number of distinct following characters."""

    def score(self, strings: DataFrame) -> DataFrame:
        """Return (string, score) for distinct input strings. The score is the log-likelihood ratio
        of rejected to accepted per character, counting the end marker as a character.

        Each distinct n-gram is scored once and then joined back to its occurrences.
        """
        occurrences = strings.select("string", _extract_ngrams(self.order))
        ratios = self._log_ratios(occurrences.select("gram").distinct())
        keyed_ngrams = occurrences.select(F.xxhash64("string").alias("ticket"), "gram")
        # Decimal sums are order-independent, which keeps classifications deterministic across runs.
        mean = F.sum(F.col("ratio").cast("decimal(8, 5)")).cast("double") / F.count("*")
        scores = (
            skew_join(keyed_ngrams, ratios, "gram")
            .groupBy("ticket")
            .agg(mean.alias("score"))
        )
        keyed_strings = strings.withColumn("ticket", F.xxhash64("string"))
        return keyed_strings.join(scores, "ticket").drop("ticket")

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        counts = (
            _explode_context_lengths(
                ngrams.withColumn("whole", F.col("gram")), self.order
            )
            .join(self.contexts, "context", "left")
            .join(self.grams, "gram", "left")
            .fillna(0)
        )
        step = F.struct(
            F.length("gram"), *self.grams.columns[1:], *self.contexts.columns[1:]
        )
        backoff_chains = counts.groupBy("whole").agg(
            F.sort_array(F.collect_list(step)).alias("steps")
        )
        rejected_logp, accepted_logp = (
            F.log(_smoothed_probability(F.col("steps"), label))
            for label in CLASS_LABELS
        )
        return backoff_chains.select(
            F.col("whole").alias("gram"), (rejected_logp - accepted_logp).alias("ratio")
        )


def train(examples: DataFrame, order: int, min_context_count: int) -> ModelPair:
    """Train both models by counting all n-grams in `examples` (string, rejected)."""
    class_filters = {"rejected": F.col("rejected"), "accepted": ~F.col("rejected")}
    max_order_counts = (
        examples.select("rejected", _extract_ngrams(order))
        .groupBy("gram")
        .agg(*(F.count_if(class_filters[label]).alias(label) for label in CLASS_LABELS))
    )
    by_ngram = _explode_context_lengths(max_order_counts, order).groupBy(
        "context", "gram"
    )
    ngrams = materialize(
        by_ngram.agg(*(F.sum(label).alias(label) for label in CLASS_LABELS))
    )
    contexts = ngrams.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in CLASS_LABELS),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
            for label in CLASS_LABELS
        ),
    )
    is_frequent = F.col("rejected_total") + F.col("accepted_total") >= min_context_count
    return ModelPair(
        order, ngrams.drop("context"), materialize(contexts.where(is_frequent))
    )


def _extract_ngrams(order: int) -> Column:
    """Explode `string` into an n-gram of length `order` + 1 per character and end marker."""
    padded = F.concat(F.lit(BEFORE * order), "string", F.lit(AFTER))
    # The final dot consumes a whole character; an empty match would split a surrogate pair.
    pattern = f"(?s)(?=(.{{{order + 1}}}))."
    return F.explode(F.regexp_extract_all(padded, F.lit(pattern))).alias("gram")


def _explode_context_lengths(ngrams: DataFrame, order: int) -> DataFrame:
    """Emit each row once per context length, truncating `gram` and `context` to match."""
    suffixes = [F.substring("gram", -size, size) for size in range(1, order + 2)]
    exploded = ngrams.withColumn("gram", F.explode(F.array(*suffixes)))
    return exploded.withColumn("context", F.left("gram", F.length("gram") - 1))


def _smoothed_probability(steps: Column, label: str) -> Column:
    def interpolate(backoff_prob: Column, step: Column) -> Column:
        total = step[f"{label}_total"]
        num_distinct = step[f"{label}_kinds"]
        return F.coalesce(
            F.try_divide(
                step[label] + num_distinct * backoff_prob, total + num_distinct
            ),
            backoff_prob,
        )

    return F.aggregate(steps, F.lit(1 / ALPHABET_SIZE), interpolate)
