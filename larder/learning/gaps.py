"""Predict the number of days until a customer's next order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.labels import LONGEST_GAP
from larder.functions.parsing import parse_decimal
from larder.layers import silver
from larder.learning.linear import fit_least_squares
from larder.storage.scratch import materialize

# Pseudocounts used to damp each customer's mean order interval. By combining them, the
# regression learns how much weight to give a short history.
DAMPING_FACTORS = (1, 4)


def predict(bronze_orders: DataFrame) -> DataFrame:
    """Return predicted and actual days until the 'test' order for customers with prior orders.

    The model is trained on order history to predict the interval before the 'train' orders. The
    'test' orders only determine which customers to score and supply the actual values.
    """
    days, eval_set = F.col("days"), F.col("eval_set")
    interval_days = F.when(days.between(0, LONGEST_GAP), days)
    features = _build_features(F.when(silver.is_valid_order(), interval_days))
    customers = materialize(
        bronze_orders.withColumn("days", parse_decimal("days_since_prior_order"))
        .groupBy("user_id")
        .agg(
            F.bool_or(silver.is_valid_order()).alias("has_history"),
            F.bool_or(eval_set == "test").alias("is_due"),
            F.max(F.when(eval_set == "test", interval_days)).alias("actual_days"),
            F.max(F.when(eval_set == "train", interval_days)).alias("label"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .where("has_history")
    )
    damped_mean = F.col("mean_1") + (1 - F.col("trust_1")) * LONGEST_GAP / 2
    prediction = fit_least_squares(
        customers.dropna(subset="label"), list(features), damped_mean
    )
    clipped_prediction = F.least(
        F.greatest(prediction, F.lit(0.0)), F.lit(float(LONGEST_GAP))
    )
    return customers.where("is_due").select(
        "user_id", "actual_days", clipped_prediction.alias("predicted_days")
    )


def _build_features(prior_interval: Column) -> dict[str, Column]:
    """Build aggregate features over a customer's prior order intervals; 0 if there are none."""
    interval_count = F.count(prior_interval)
    total_days = F.coalesce(F.sum(prior_interval), F.lit(0))
    features = {
        "longest_share": F.count_if(prior_interval == LONGEST_GAP)
        / (interval_count + 1),
        "weekly_share": F.count_if(prior_interval % 7 == 0) / (interval_count + 1),
    }
    for damping in DAMPING_FACTORS:
        features[f"mean_{damping}"] = total_days / (interval_count + damping)
        features[f"trust_{damping}"] = interval_count / (interval_count + damping)
    return features
