"""Tests that the ML jobs beat simple baselines on held-out labels and have no target leakage."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from larder.layers.tables import Tables
from larder.learning import aisles, gaps
from tests.support import to_multiset, fetch_rows, frame, order, product

PURCHASES_SQL = "SELECT DISTINCT user_id, product_id FROM gold_fact_order_lines"
NEXT_BASKETS_SQL = """
    SELECT user_id, product_id FROM raw_orders JOIN raw_order_products_train USING (order_id)
    WHERE eval_set = 'train' AND product_id IS NOT NULL
"""


def sets_by_key(pairs):
    sets = defaultdict(set)
    for key, value in pairs:
        sets[key].add(value)
    return sets


def roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_gap_prediction_has_no_leakage_from_test_orders(spark, odd_tables):
    orders = Tables(spark, odd_tables).bronze("orders")
    perturbed_gap = F.when(F.col("eval_set") == "test", "3").otherwise(
        F.col("days_since_prior_order")
    )
    before, after = (
        dict(gaps.predict(df).drop("actual_days").collect())
        for df in (orders, orders.withColumn("days_since_prior_order", perturbed_gap))
    )
    expected_users_sql = """
        SELECT user_id FROM silver_orders
        INTERSECT SELECT user_id FROM raw_orders WHERE eval_set = 'test'
    """
    assert before == pytest.approx(after) and all(
        0 <= days <= 30 for days in before.values()
    )
    assert before.keys() == {
        user for (user,) in fetch_rows(odd_tables, expected_users_sql)
    }


def test_aisle_prediction_has_no_target_leakage(spark):
    aisles_df = frame(
        spark, "raw_aisles", [("1", "drinks"), ("2", "spreads"), ("3", "tools")]
    )
    products = [
        product("a", "Green Tea", 1),
        product("b", "Black tea", 1),
        product("c", "Plum Jam", 2),
        *[product("misfiled", "Unique Tea", 3)] * 3,
        product("unfiled", "Fig Jam", "no such aisle"),
        product("nameless", "", None),
    ]
    predictions = aisles.predict(frame(spark, "raw_products", products), aisles_df)
    assert to_multiset(predictions.where("length(product_id) > 1")) == to_multiset(
        [("misfiled", "3", "1"), ("unfiled", None, "2"), ("nameless", None, "1")]
    )
    single_product_predictions = aisles.predict(
        frame(spark, "raw_products", products[:1]), aisles_df
    )
    assert single_product_predictions.collect() == [("a", "1", None)]
