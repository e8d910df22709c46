"""Temperature-based source mixing, implemented with DataFrame operations only.

A source's weight is its token share raised to an exponent, then normalized. An exponent of 1 keeps
the original distribution, and 0 weights all sources equally. The exponent is found by bisection.

Each source is then sampled in epochs until its token budget is met. Documents are hashed into
blocks, each epoch visits the blocks in a new random order, and the last block is truncated at the
budget. A source of n documents has about sqrt(n) blocks, so no task sorts more than about sqrt(n)
rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.llm.corpus import workspace
from larder.storage.scratch import materialize

# Each pass over the sources evaluates all midpoints for this many bisection steps.
BISECTIONS_PER_PASS = 6
SEARCH_PASSES = 4


class MixtureConfig(NamedTuple):
    """Settings for source rebalancing and the token budget."""

    evening: float = 0.9
    """Target entropy of the weights, from the original token distribution (0) to uniform (1)."""
    max_epochs: float = 4.0
    """Maximum number of passes over a source. Takes precedence over the target entropy."""
    budget: float = 1.0
    """Number of tokens to sample, as a multiple of the corpus token count."""
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+"))


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add exponent, weight and budget (in tokens) to `sources` (one row per source, with n_tokens).

    Sources with no tokens are dropped. The sources are never collected into a single process.
    """
    if not (0 <= config.evening <= 1 and 0 < config.budget <= config.max_epochs):
        raise InputError(
            "evening must lie from 0 to 1, and budget above 0 and up to max_epochs"
        )
    sources = sources.where("n_tokens > 0")
    low = 0.0
    high = 1.0
    num_steps = 2**BISECTIONS_PER_PASS
    uniform = proportional = best = None
    for _ in range(SEARCH_PASSES):
        trials = _evaluate_exponents(sources, low, (high - low) / num_steps, num_steps)
        if not trials:
            return sources.withColumns(
                dict.fromkeys(("exponent", "weight", "budget"), F.lit(0.0))
            )
        uniform = uniform or trials[0]
        proportional = proportional or trials[-1]
        target_entropy = proportional.entropy + config.evening * (
            uniform.entropy - proportional.entropy
        )
        token_budget = config.budget * proportional.total
        feasible = [
            trial
            for trial in trials
            if trial.entropy <= target_entropy + 1e-12
            and trial.top_rate * token_budget <= config.max_epochs
        ]
        best = feasible[0] if feasible else trials[-1]
        low = max(best.exponent - (high - low) / num_steps, low)
        high = best.exponent
        if low == high:
            break
    weight = F.pow("n_tokens", best.exponent) / best.total
    return sources.withColumns(
        {
            "exponent": F.lit(best.exponent),
            "weight": weight,
            "budget": F.round(weight * token_budget),
        }
    )


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Sample `docs` (doc_id, source, text), returning one row each time a document is selected.

    The output columns are document (the input row as a struct), n_tokens (`token_count`, by default
    the word count), epoch (zero-based), position (the fraction of the source's budget used before
    the document's block; sorting by it interleaves sources evenly), the source's weight, and the
    exponent. Each source's budget is rounded up to a whole document. The sample is independent of
    input row order.

    A null source is treated as a separate source. A null text or count is 0 tokens; such documents
    are sampled with their blocks, but a source with no tokens is skipped. Duplicate rows are all
    counted, and are sampled or skipped together.
    """
    token_count = word_count(F.col("text")) if token_count is None else token_count
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.xxhash64("source", F.col("source").isNull()).alias("source"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("ticket"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    block_id = F.pmod("ticket", "blocks")
    total_tokens = F.sum("n_tokens").alias("n_tokens")
    with workspace(docs.sparkSession, "mixing") as scratch:
        doc_sizes = scratch.write(keyed_docs.drop("document"))
        num_blocks = F.ceil(F.sqrt(F.count("*"))).alias("blocks")
        sources = materialize(doc_sizes.groupBy("source").agg(total_tokens, num_blocks))
        block_counts = sources.select("source", "blocks")
        doc_sizes = doc_sizes.join(block_counts, "source").withColumn("block", block_id)
        blocks = doc_sizes.groupBy("source", "block").agg(total_tokens)
        epoch_blocks = scratch.write(
            _select_epoch_blocks(
                blocks, compute_source_weights(sources, config), config.seed
            )
        )
        plan = materialize(
            epoch_blocks.join(
                _find_budget_cutoffs(epoch_blocks, doc_sizes),
                ["source", "epoch", "block"],
                "left",
            )
        )
    return (
        keyed_docs.join(block_counts, "source")
        .withColumn("block", block_id)
        .join(plan, ["source", "block"])
        .where(
            F.col("last_ticket").isNull() | (F.col("ticket") <= F.col("last_ticket"))
        )
        .select("document", "n_tokens", "epoch", "position", "weight", "exponent")
    )


def _evaluate_exponents(
    sources: DataFrame, low: float, step_size: float, num_steps: int
) -> list:
    """Return a row per exponent, ascending: total (sum of unnormalized weights), entropy, and
    top_rate (maximum weight per token). The last two decrease as the exponent increases.
    """
    exponent = low + step_size * F.col("step")
    grid = sources.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_steps))))
    raw_weight = F.pow("n_tokens", exponent)
    total = F.sum(raw_weight)
    metrics = grid.groupBy(exponent.alias("exponent")).agg(
        total.alias("total"),
        (F.log(total) - F.sum(raw_weight * F.log(raw_weight)) / total).alias("entropy"),
        (F.max(raw_weight / F.col("n_tokens")) / total).alias("top_rate"),
    )
    return sorted(metrics.collect())


def _select_epoch_blocks(blocks: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Select each epoch's blocks. `room` is the remaining budget if a block only partly fits."""
    budgets = weights.withColumnRenamed("n_tokens", "source_tokens")
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("budget") / F.col("source_tokens")).cast("int")
    )
    sort_key = F.xxhash64(F.lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    end_offset = F.col("epoch") * F.col("source_tokens") + F.sum("n_tokens").over(
        epoch_window
    )
    start_offset = F.col("after") - F.col("n_tokens")
    is_full_epoch = (F.col("epoch") + 1) * F.col("source_tokens") <= F.col("budget")
    return (
        blocks.join(budgets, "source")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("after", end_offset)
        .where(is_full_epoch | (start_offset < F.col("budget")))
        .withColumn("position", start_offset / F.col("budget"))
        .withColumn(
            "room",
            F.when(F.col("after") > F.col("budget"), F.col("budget") - start_offset),
        )
        .select("source", "epoch", "block", "position", "room", "weight", "exponent")
    )


def _find_budget_cutoffs(epoch_blocks: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Find last_ticket: the hash of the last-block document that exhausts each source's budget."""
    keys = ["source", "epoch", "block"]
    partial_block_docs = doc_sizes.join(
        epoch_blocks.where(F.col("room").isNotNull()), ["source", "block"]
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy(*keys).orderBy("ticket"))
    cutoff_candidates = partial_block_docs.withColumn("used", running_total).where(
        F.col("used") >= F.col("room")
    )
    return cutoff_candidates.groupBy(*keys).agg(F.min("ticket").alias("last_ticket"))
