"""Predict a product's aisle from its name.

The model consists of product counts per word and aisle. Subtracting a product's own contribution
gives exactly the model trained on all other products, so a single pass produces leave-one-out
predictions for every product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import skew_join
from larder.storage.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A word votes for an aisle only if at least this share of its products belong to that aisle.
MIN_SHARE = 0.05
# Sentinel token added to every product, to fall back to the largest aisle if no real word votes.
ANY_PRODUCT = ""
# Scale votes to integers so that ties do not depend on floating-point summation order.
VOTE_SCALE = 1e12


def predict(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Return each product's valid assigned aisle, if any, and the aisle predicted from its names.

    A word's vote for an aisle is the square of the aisle's share among the other products with
    that word, so one discriminative word outweighs several ambiguous ones.
    """
    valid_aisles = aisles.select(
        "aisle_id", F.col("aisle_id").alias("valid_id")
    ).distinct()
    product_labels = materialize(
        skew_join(products, valid_aisles, "aisle_id", "left")
        .groupBy("product_id")
        .agg(F.min("valid_id").alias("known_aisle_id"))
    )
    name_tokens = F.regexp_extract_all(F.lower("product_name"), F.lit(WORD_PATTERN), 0)
    word = F.explode(F.array_append(name_tokens, ANY_PRODUCT)).alias("word")
    words = materialize(
        products.select("product_id", word)
        .distinct()
        .join(product_labels, "product_id")
    )

    known_aisle = F.col("known_aisle_id")
    aisle = F.col("aisle_id")
    others_in_aisle = F.col("in_aisle") - known_aisle.eqNullSafe(aisle).cast("int")
    others_with_word = F.col("with_word") - known_aisle.isNotNull().cast("int")
    share = others_in_aisle / (others_with_word + 1)
    is_fallback = F.col("word") == ANY_PRODUCT
    top_aisle = F.min_by(aisle, F.struct("is_fallback", -F.col("votes"), aisle))
    predictions = (
        words.join(materialize(_get_candidate_counts(words)), "word")
        .where((others_in_aisle > 0) & (is_fallback | (share >= MIN_SHARE)))
        .groupBy("product_id", aisle, is_fallback.alias("is_fallback"))
        .agg(F.sum((share * share * VOTE_SCALE).cast("long")).alias("votes"))
        .groupBy("product_id")
        .agg(top_aisle.alias("predicted_aisle_id"))
    )
    return product_labels.join(predictions, "product_id", "left")


def _get_candidate_counts(words: DataFrame) -> DataFrame:
    """Return the (word, aisle) counts that can affect a leave-one-out prediction."""
    counts = (
        words.where(F.col("known_aisle_id").isNotNull())
        .groupBy("word", F.col("known_aisle_id").alias("aisle_id"))
        .agg(F.count("*").alias("in_aisle"))
    )
    word_totals = counts.groupBy("word").agg(F.sum("in_aisle").alias("with_word"))
    counts = skew_join(counts, word_totals, "word")
    is_fallback = F.col("word") == ANY_PRODUCT
    candidates = counts.where(
        ~is_fallback & (F.col("in_aisle") / F.col("with_word") >= MIN_SHARE)
    )
    fallback_aisles = (
        counts.where(is_fallback).orderBy(F.desc("in_aisle"), "aisle_id").limit(2)
    )
    return candidates.unionByName(fallback_aisles)
