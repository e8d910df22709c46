"""Predict which previously purchased products a customer will buy in their next order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.learning.linear import fit_logistic
from larder.learning.purchases import purchase_history
from larder.operators.joins import skew_join
from larder.session import run_concurrently
from larder.storage.scratch import materialize

NUM_FOLDS = 2


def predict(fact: DataFrame, next_baskets: DataFrame) -> DataFrame:
    """Predict the probability that each product a customer has bought is in their next order.

    `label` holds the actual outcome, or null if the next basket is unknown. Customers are hashed
    into folds, and each fold is scored by a logistic regression fitted on the others.
    """
    features = _build_features()
    fold = F.pmod(F.xxhash64("user_id"), F.lit(NUM_FOLDS))
    next_baskets = materialize(next_baskets)
    history = materialize(purchase_history(fact, next_baskets))
    examples = materialize(_add_label_and_totals(history, next_baskets)).withColumns(
        features
    )

    def score_fold(fold_id: int) -> Column:
        train_df = examples.where(F.col("label").isNotNull() & (fold != fold_id))
        return F.when(
            fold == fold_id,
            fit_logistic(train_df, list(features), F.col("order_share")),
        )

    probability = F.coalesce(
        *run_concurrently(fact.sparkSession, score_fold, range(NUM_FOLDS))
    )
    return examples.select(
        "user_id",
        "product_id",
        "times_bought",
        "label",
        probability.alias("probability"),
    )


def _add_label_and_totals(history: DataFrame, next_baskets: DataFrame) -> DataFrame:
    """Add the label and the per-customer and per-product totals to the purchase history."""
    customer_totals = history.groupBy("user_id").agg(
        F.max("last_number").cast("long").alias("latest_number"),
        F.count("*").alias("customer_products"),
        F.sum("times_bought").alias("customer_purchases"),
    )
    product_totals = history.groupBy("product_id").agg(
        F.count("*").alias("product_buyers"),
        F.sum("times_bought").alias("product_purchases"),
    )
    labelled_customers = (
        next_baskets.select("user_id").distinct().withColumn("not_bought", F.lit(0))
    )
    enriched = skew_join(history, product_totals, "product_id")
    return (
        skew_join(
            enriched,
            customer_totals.join(labelled_customers, "user_id", "left"),
            "user_id",
        )
        .withColumn("label", F.coalesce("bought", "not_bought"))
        .drop("bought", "not_bought")
    )


def _build_features() -> dict[str, Column]:
    """Build frequency, recency, and customer and product repeat purchase features, all finite."""
    times_bought = F.col("times_bought")
    order_count = F.greatest("latest_number", times_bought)
    orders_since_first = F.greatest(
        F.col("latest_number") - F.col("first_number") + 1, times_bought
    )
    orders_since_last = F.coalesce(
        F.col("latest_number") - F.col("last_number"), F.lit(0)
    )
    return {
        "log_times": F.log(times_bought),
        "log_orders": F.log(order_count),
        "order_share": times_bought / (order_count + 1),
        "share_since_first": times_bought / (orders_since_first + 1),
        "log_missed": F.log1p(orders_since_last),
        "recency": 1 / (orders_since_last + 1),
        "log_basket_size": F.log1p(F.col("customer_purchases") / order_count),
        "customer_variety": F.col("customer_products") / F.col("customer_purchases"),
        "product_variety": (F.col("product_buyers") + 2)
        / (F.col("product_purchases") + 3),
        "log_buyers": F.log("product_buyers"),
    }
